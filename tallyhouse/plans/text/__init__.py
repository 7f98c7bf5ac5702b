"""Word counts, indexing and search over a corpus of text files.

A *file* is identified by folder and file name. A *document* is identified by file name alone, so
files with the same name in different folders form one document. A *shelf* is a top-level folder.
"""

FILE_KEY_COLUMNS = ["folder", "file_name"]
