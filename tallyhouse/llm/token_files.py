"""Write a tokenized corpus as compact binary files in id order, and read it back.

Token ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one
byte, and the ranks are encoded with Stream VByte. The manifest maps each rank to its id. A file is
a sequence of independently decodable blocks, each ending in the manifest's random sync marker, so
files are splittable. All numbers are little-endian:

    "TKB1", CRC-32 of the body, length of the body (u64), the body, the sync marker
    body: tokens before the block (u64), document count (u64),
          per document its id (i64), a non-null id flag (u8) and its token count (u32),
          control bytes, data bytes

The texts are shuffled once, to range-partition them by id, and are tokenized once.
"""

from __future__ import annotations

import io
import math
import struct
import uuid
import zlib
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from tallyhouse.llm import stream_vbyte
from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.shards import SHARD_CHUNK_SCHEMA, read_shards, write_shards
from tallyhouse.llm.tasks import Batches, map_batches
from tallyhouse.llm.text_encoder import TextEncoder
from tallyhouse.llm.vocabularies import read_vocabulary_file
from tallyhouse.storage.scratch import stored, working_tables

_MAGIC = b"TKB1"
_FRAME_HEADER_FORMAT = "<4sIQ"
_COUNTS_FORMAT = "<QQ"
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_ENCODED_SCHEMA = "range int, offset long, doc_id long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    range_bytes: int = 256 * 2**20,
    file_bytes: int = 32 * 2**20,
) -> dict:
    """Encode each text with a `tokenizers` file, append `end_id`, and write to a new directory.

    Each task encodes about `range_bytes` of text and rolls over to a new file at `file_bytes`.
    Sorted by name, the files contain the documents in ascending `doc_id` order. Returns the manifest.

    A null text is treated as empty and yields only the end id. Null ids sort first, and rows with
    the same id are adjacent, ordered by a hash of their text. Other columns are ignored. A document
    is never split across blocks. Empty input produces a manifest and no data files.
    """
    spark = docs.sparkSession
    definition = read_vocabulary_file(spark, tokenizer_path)
    vocab_size = (
        max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values()) + 1
    )
    id_type = "H" if vocab_size <= 2**16 else "I"
    with working_tables(spark):
        encode = partial(_encode_range, definition, end_id, id_type)
        encoded_df = _encoded_in_order(docs, encode, range_bytes)
        id_of_rank = _ids_by_frequency(encoded_df, id_type, vocab_size)
        rank_of_id = np.zeros(vocab_size, np.uint32)
        rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
        range_starts = _compute_range_offsets(encoded_df)
        marker = f"#{uuid.uuid4().hex}\0"
        pack = partial(
            _pack_blocks, rank_of_id, id_type, range_starts, file_bytes, marker.encode()
        )
        properties = {
            "sync_marker": marker,
            "end_id": end_id,
            "n_tokens": int(range_starts[-1]),
            "id_of_rank": id_of_rank,
        }
        return write_shards(
            map_batches(encoded_df, pack, SHARD_CHUNK_SCHEMA), path, properties
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, token `ids`, and global token offset `start`.

    The ids are packed as little-endian uint32, so a data loader can use the bytes directly.
    """
    manifest, blocks_df = read_shards(spark, path)
    read = partial(_read_blocks, np.array(manifest["id_of_rank"], "<u4"))
    return map_batches(blocks_df, read, "doc_id long, start long, ids binary")


@stored
def _encoded_in_order(docs: DataFrame, encode: Callable, range_bytes: int) -> DataFrame:
    """Range-partition, sort and tokenize the documents into `_ENCODED_SCHEMA` rows.

    Partition boundaries come from sampling, so the result is materialized before any use.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    total_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_partitions = max(
        math.ceil(total_bytes / range_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(sorted_df, encode, _ENCODED_SCHEMA)


def _encode_range(
    definition: bytes, end_id: int, id_type: str, batches: Batches
) -> Batches:
    encoder = TextEncoder(definition, id_type)
    end_token = np.array(end_id, id_type).tobytes()
    token_offset = 0
    for batch in batches:
        ids = [token_ids + end_token for token_ids in encoder.encode(batch["text"])]
        lengths = np.fromiter(map(len, ids), np.int64) // len(end_token)
        yield pa.record_batch(
            {
                "range": np.full(len(ids), TaskContext.get().partitionId(), np.int32),
                "offset": token_offset + lengths.cumsum() - lengths,
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "ids": ids,
            }
        )
        token_offset += lengths.sum()
    encoder.close()


def _concat_token_ids(batch: pa.RecordBatch, id_type: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)


def _ids_by_frequency(
    encoded_df: DataFrame, id_type: str, vocab_size: int
) -> list[int]:
    """Return the observed token ids, most frequent first. Counts are pre-aggregated per task."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                _concat_token_ids(batch, id_type), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals_df = (
        map_batches(encoded_df.select("ids"), count_tokens, "id long, n long")
        .groupBy("id")
        .sum("n")
    )
    ranked = totals_df.toArrow().sort_by(
        [("sum(n)", "descending"), ("id", "ascending")]
    )
    return ranked["id"].to_pylist()


def _compute_range_offsets(encoded_df: DataFrame) -> np.ndarray:
    """Return the starting token offset of each range, followed by the total token count."""
    totals = dict(encoded_df.groupBy("range").sum("n_tokens").collect())
    return np.cumsum(
        [
            0,
            *(
                totals.get(range_id, 0)
                for range_id in range(max(totals, default=0) + 1)
            ),
        ]
    )


def _pack_blocks(
    rank_of_id: np.ndarray,
    id_type: str,
    range_starts: np.ndarray,
    file_bytes: int,
    marker: bytes,
    batches: Batches,
) -> Batches:
    """Pack runs of consecutive documents into blocks. Files are named by their first token offset."""
    file_name, file_size, expected_start = "", 0, None
    for batch in batches:
        starts = range_starts[batch["range"].to_numpy()] + batch["offset"].to_numpy()
        ends = starts + batch["n_tokens"].to_numpy()
        gaps = np.flatnonzero(starts[1:] != ends[:-1]) + 1
        for low, high in zip([0, *gaps], [*gaps, len(batch)]):
            run, start = batch[low:high], int(starts[low])
            if start != expected_start or file_size >= file_bytes:
                file_name = f"tokens-{start:018d}.bin"
                file_size = 0
            block = (
                _pack_block(
                    start, run, rank_of_id.take(_concat_token_ids(run, id_type))
                )
                + marker
            )
            yield pa.record_batch(
                {"file": [file_name], "position": [file_size], "content": [block]}
            )
            file_size = file_size + len(block)
            expected_start = ends[high - 1]


def _pack_block(start: int, batch: pa.RecordBatch, ranks: np.ndarray) -> bytes:
    documents = np.zeros(len(batch), _DOCUMENT_DTYPE)
    documents["id"], documents["has_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_valid(),
    )
    documents["n_tokens"] = batch["n_tokens"]
    body = b"".join(
        (
            struct.pack(_COUNTS_FORMAT, start, len(batch)),
            documents,
            *stream_vbyte.encode(ranks),
        )
    )
    return _pack_frame_header(body) + body


def _pack_frame_header(body: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER_FORMAT, _MAGIC, zlib.crc32(body), len(body))


def _read_blocks(id_of_rank: np.ndarray, batches: Batches) -> Batches:
    for content in (content for batch in batches for content in batch["content"]):
        block = io.BytesIO(content.as_py())
        header = block.read(struct.calcsize(_FRAME_HEADER_FORMAT))
        body = block.read()
        if header != _pack_frame_header(body):
            raise ValueError("a block of a token file is damaged")
        yield _unpack_block(io.BytesIO(body), id_of_rank)


def _unpack_block(body: io.BytesIO, id_of_rank: np.ndarray) -> pa.RecordBatch:
    start, n_documents = struct.unpack(
        _COUNTS_FORMAT, body.read(struct.calcsize(_COUNTS_FORMAT))
    )
    documents = np.frombuffer(
        body.read(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
    )
    offsets = np.append(0, documents["n_tokens"].cumsum(dtype=np.int64))
    control_bytes = body.read(stream_vbyte.control_length(offsets[-1]))
    ids = id_of_rank.take(stream_vbyte.decode(control_bytes, body.read(), offsets[-1]))
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["id"].copy(), mask=~documents["has_id"]),
            "start": start + offsets[:-1],
            "ids": [ids[low:high].tobytes() for low, high in pairwise(offsets)],
        }
    )
