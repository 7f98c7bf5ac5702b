"""Write binary shards in parallel and commit them atomically with a manifest.

Tasks use Spark's file writer, so any file system configured for the session works and only one
attempt per task is committed. Files get their final names in a hidden staging directory, the
manifest is added, and a single rename publishes the directory. A failed job leaves no output.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, substring, substring_index

from tallyhouse.storage.files import Location

MANIFEST_FILE = "_manifest.json"
SHARD_CHUNK_SCHEMA = "file string, position long, content binary"


def write_shards(chunks: DataFrame, path: str, properties: dict) -> dict:
    """Concatenate each file's chunks in order, commit the files to `path` and return the manifest.

    `chunks` must match `SHARD_CHUNK_SCHEMA`. All chunks of a file must be in the same partition,
    and each must end with a NUL byte. The manifest contains `properties` and a `files` list with
    the name, length and SHA-256 of each file. `path` must not already exist.
    """
    spark = chunks.sparkSession
    # Strip the trailing NUL: the text writer copies bytes verbatim and re-adds it as `lineSep`.
    content = substring("content", 1, length("content") - 1).cast("string")
    with Location(spark, path).created_atomically() as staging:
        with staging.temporary_child("parts") as parts_dir:
            ordered = chunks.sortWithinPartitions("file", "position").select(
                "file", content
            )
            writer = ordered.write.partitionBy("file").option("maxRecordsPerFile", 0)
            writer.text(str(parts_dir), compression="none", lineSep="\0")
            for part in parts_dir.glob("file=*/part-*"):
                (parts_dir / part).move_to(
                    staging / part.split("/")[0].removeprefix("file=")
                )
        listing = _read_binary_files(spark, staging).select(
            substring_index("path", "/", -1).alias("name"),
            "length",
            sha2("content", 256).alias("sha256"),
        )
        manifest = {
            **properties,
            "files": [file.asDict() for file in sorted(listing.collect())],
        }
        (staging / MANIFEST_FILE).write_text(json.dumps(manifest))
    return manifest


def read_shards(spark: SparkSession, path: str) -> tuple[dict, DataFrame]:
    """Return the manifest and a DataFrame with the `content` of each file.

    Raises ValueError if the file names or lengths do not match the manifest. If the manifest has a
    `sync_marker`, files are streamed as one row per marker-terminated chunk instead.
    """
    directory = Location(spark, path)
    manifest = json.loads((directory / MANIFEST_FILE).read_text())
    files = _read_binary_files(spark, directory)
    actual = files.select(substring_index("path", "/", -1), "length").collect()
    expected = {(file["name"], file["length"]) for file in manifest["files"]}
    if mismatches := expected ^ set(map(tuple, actual)):
        raise ValueError(f"{min(mismatches)[0]} in {path} does not match the manifest")
    if marker := manifest.get("sync_marker"):
        chunks = spark.read.text(directory.escaped, lineSep=marker)
        return manifest, chunks.select(col("value").cast("binary").alias("content"))
    return manifest, files.select("content")


def _read_binary_files(spark: SparkSession, directory: Location) -> DataFrame:
    return spark.read.format("binaryFile").load(directory.escaped)
