"""Token ids as compact binary files.

A written folder holds three tables:

* ``tokens``: one row per document in ascending ``doc_id`` order, with
  ``part`` (number of its range), ``offset`` (ids before it in that range),
  ``n_tokens``, ``control`` and ``data``;
* ``parts``: the number of ids before each range;
* ``ranks``: the token id behind every frequency rank.

Ids are stored as their frequency rank, so common tokens take one byte.
``data`` holds each rank in 1 to 4 little-endian bytes. ``control`` holds the
widths apart from the data, two bits for each rank (width - 1), four ranks a
byte, lowest bits first. Readers find all widths with one table lookup.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.blocks import text_blocks
from quarry.llm.encoding import encoder
from quarry.llm.staging import new_folder, read_table, stage

BLOCK_BYTES = 1 << 20
# Text that is encoded at once: enough for most words to come again.
TEXT_BYTES = 8 << 20
# Widths of the four ranks that each control byte describes.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


def pack_documents(ranks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control and data bytes of some documents' ranks, and where each document's bytes end.

    Each document begins a new control byte; ranks that fill up its last one have no data.
    """
    values = ranks.astype("<u4")
    code = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control_ends, ends = np.cumsum(-(-counts // 4)), np.cumsum(counts)
    padded = np.zeros(4 * int(control_ends[-1]) if len(counts) else 0, np.uint8)
    padded[np.arange(len(code)) + np.repeat(4 * (control_ends + counts // -4) - (ends - counts), counts)] = code
    control = np.bitwise_or.reduce(padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1)
    used = np.arange(4, dtype=np.uint8) <= code[:, None]
    widths = np.concatenate([[0], np.cumsum(code + np.int64(1))])
    return control.astype(np.uint8), values.view(np.uint8).reshape(-1, 4)[used], control_ends, widths[ends]


def unpack_documents(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """The ranks behind ``pack_documents``'s bytes, one document after another."""
    blocks = -(-counts // 4)
    last = np.cumsum(blocks) * 4
    filled = np.ones(4 * int(blocks.sum()), bool)
    for k in range(1, 4):
        filled[last[4 * blocks - counts >= k] - k] = False
    widths = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[filled]
    begins = np.cumsum(widths) - widths
    stream = np.frombuffer(data, np.uint8)
    ranks = stream[begins].astype(np.uint32)
    for k in range(1, int(widths.max(initial=1))):
        wide = np.flatnonzero(widths > k)
        ranks[wide] |= stream[begins[wide] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of one document's ranks."""
    control, data, _, _ = pack_documents(ranks, np.array([len(ranks)]))
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks behind ``pack_ranks``'s bytes."""
    return unpack_documents(control, data, np.array([count]))


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow column of byte strings that lie one after another in ``data``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def tokenize(texts: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, as wide as the vocabulary needs)
    of every whole text, ``end_id`` last. A null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        end = np.array([end_id], enc.dtype).tobytes()
        for batch in text_blocks(batches, TEXT_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), enc.encode_all(texts, end)], ["doc_id", "ids"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def id_counts(encoded: DataFrame, dtype: str) -> DataFrame:
    """Uses of every token id over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "uses": total[seen]})

    return encoded.select("ids").mapInArrow(run, "id long, uses long").groupBy("id").agg(
        F.sum("uses").alias("uses"))


def write_tokens(texts: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode every text and write the three tables to ``folder``.

    ``texts`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    input row gives one row, repeated ids included; null ids come first. An
    empty input gives empty tables. Only the rank list, which the vocabulary
    bounds, passes through the driver.
    """
    spark = texts.sparkSession
    dtype = encoder(tokenizer_path).dtype.str
    encoded = stage(tokenize(texts, tokenizer_path, end_id), "token-ids", "zstd")
    ranks = [r.id for r in id_counts(encoded, dtype).orderBy(F.desc("uses"), "id").collect()]
    rank_of = np.zeros(max(ranks, default=0) + 1, np.uint32)
    rank_of[ranks] = np.arange(len(ranks))
    shared = spark.sparkContext.broadcast(rank_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for batch in text_blocks(batches, BLOCK_BYTES, "ids"):
            ids = batch.column("ids").to_pylist()
            counts = np.array(list(map(len, ids)), np.int64) // np.dtype(dtype).itemsize
            control, data, control_ends, data_ends = pack_documents(shared.value[np.frombuffer(b"".join(ids), dtype)], counts)
            before = offset + np.cumsum(counts) - counts
            offset += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(counts), pa.int32()), pa.array(before), pa.array(counts),
                 binaries(control, control_ends), binaries(data, data_ends)],
                ["doc_id", "part", "offset", "n_tokens", "control", "data"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(run, f"doc_id {kind}, part int, offset long, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{folder}/tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
     .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
     .write.parquet(f"{folder}/parts"))
    spark.createDataFrame([(r, i) for r, i in enumerate(ranks)], "rank long, id long").coalesce(1).write.parquet(
        f"{folder}/ranks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of ``write_tokens``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits)."""
    pairs = spark.read.parquet(f"{folder}/ranks").collect()
    id_of = np.zeros(len(pairs), "<u4")
    for pair in pairs:
        id_of[pair["rank"]] = pair["id"]
    shared = spark.sparkContext.broadcast(id_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, BLOCK_BYTES, "data"):
            control, data = (b"".join(batch.column(c).to_pylist()) for c in ("control", "data"))
            counts = batch.column("n_tokens").to_numpy()
            ids = shared.value[unpack_documents(control, data, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [binaries(ids.view(np.uint8), 4 * np.cumsum(counts))],
                ["doc_id", "start", "n_tokens", "ids"])

    tokens = spark.read.parquet(f"{folder}/tokens")
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return (tokens.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "control", "data")
            .mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary"))


def encode_round_trip(texts: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write the texts' token files and return what they hold, ids as a CRC-32."""
    folder = new_folder(texts.sparkSession, "token-files")
    write_tokens(texts, folder, tokenizer_path, end_id)
    return read_tokens(texts.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token files of all documents, as read back. The vocabulary defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_round_trip(read_table(spark, tables_dir, "documents"), path)
