"""Exact de-duplication in which only possible copies are shuffled.

The first pass sets three bits of a Bloom filter for every text and notes the
bits that more than one text has set. A text whose bits are not all noted is
unique and passes straight through. The second pass groups the others by their
full SHA-256, so a false alarm of the filter costs a shuffled row, never a
wrong answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import read_table, stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SEGMENT_BITS = 1 << 16


def text_sha256(text) -> F.Column:
    """SHA-256 (binary) of a text without its ASCII white space; null is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


def bit_positions(digests: list[bytes], bits: int) -> np.ndarray:
    """Three filter positions for each digest, taken from its first 24 bytes."""
    words = np.frombuffer(b"".join(d[:24] for d in digests), "<u8").reshape(-1, 3)
    return (words % np.uint64(bits)).astype(np.int64)


def repeated_bits(rows: DataFrame, bits: int) -> np.ndarray:
    """Packed filter of the positions that at least two texts have set.

    Each task sends its distinct positions, a few bytes a text, split by filter
    segment; every segment is merged on its own. The driver receives
    ``bits`` / 8 bytes.
    """
    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [bit_positions(b.column("sha").to_pylist(), bits).ravel() for b in batches if b.num_rows]
        if own:
            at, uses = np.unique(np.concatenate(own), return_counts=True)
            segments, begins = np.unique(at // SEGMENT_BITS, return_index=True)
            offsets = (at % SEGMENT_BITS).astype("<u2")
            yield pa.RecordBatch.from_pydict({
                "segment": segments,
                "once": [x.tobytes() for x in np.split(offsets, begins[1:])],
                "again": [x[u > 1].tobytes() for x, u in
                          zip(np.split(offsets, begins[1:]), np.split(uses, begins[1:]))]})

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        seen = np.bincount(np.frombuffer(b"".join([*group["once"], *group["again"]]), "<u2"),
                           minlength=SEGMENT_BITS)
        return pd.DataFrame({"segment": [key[0]], "filter": [np.packbits(seen > 1).tobytes()]})

    merged = (rows.select("sha").mapInArrow(positions, "segment long, once binary, again binary")
              .groupBy("segment").applyInPandas(merge, "segment long, filter binary"))
    out = np.zeros((bits // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for row in merged.toLocalIterator():
        out[row["segment"]] = np.frombuffer(row["filter"], np.uint8)
    return out.ravel()


def mark_copies(docs: DataFrame, max_filter_bits: int = 1 << 28) -> DataFrame:
    """Every row's group of equal texts and the row of it that stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when they match without ASCII white space; null, empty and blank texts are
    one group. The longest original text stays, then the smallest ``doc_id``
    (null last); of fully repeated rows exactly one stays. Returns one row for
    each input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``sha`` (binary). The filter has 16 bits a row, at most
    ``max_filter_bits`` (32 MB); beyond that more rows are shuffled.
    """
    rows = stage(docs.select("doc_id", text_sha256(F.col("text")).alias("sha"),
                             F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                             F.monotonically_increasing_id().alias("row")), "text-hashes")
    bits = min(max_filter_bits, max(SEGMENT_BITS, 1 << (16 * rows.count()).bit_length()))
    shared = rows.sparkSession.sparkContext.broadcast(repeated_bits(rows, bits))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = bit_positions(batch.column("sha").to_pylist(), bits)
            noted = (shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1)
            yield batch.append_column("possible", pa.array(noted))

    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    tested = stage(rows.mapInArrow(test, f"{ddl}, possible boolean"), "tested-hashes")
    possible = tested.where("possible")
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    # Stored, so that the join below has a plain shuffle that is split where one group is large.
    groups = stage(possible.groupBy("sha").agg(F.count("*").alias("group_size"), best.alias("best")), "copy-groups")
    copies = possible.join(groups, "sha").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"), "sha")
    unique = tested.where("not possible").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha")
    return unique.unionByName(copies)


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all documents, with the hash in lower-case hexadecimal."""
    return mark_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"))
