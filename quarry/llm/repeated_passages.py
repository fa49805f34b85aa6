"""Removal of long passages that occur more than once, by induced suffix sorting.

Every byte that lies in a repeated string of ``length`` bytes is found. As in
induced sorting, only a sample of the suffixes is sorted: in each window of
``length`` bytes the content picks one place, so equal windows pick the same one.
Suffixes whose first bytes occur once drop out. Spark's sort, which spills to
disk, works as the priority queue: it hands each task the sampled suffixes in
order. From these the order of the suffixes that begin further left is induced,
one byte at a time, with the lengths of common prefixes carried along. A window
is repeated where that length reaches its end. Strings of bounded length need no
deeper recursion than this one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import text_blocks
from quarry.llm.staging import read_table, stage

LENGTH = 400
BLOCK_BYTES = 1 << 20
BLOCK_SUFFIXES = 1 << 14
GROUP_SUFFIXES = 1 << 16
FACTOR = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64(31)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes at each place, as a polynomial modulo 2^64."""
    def powers(base: int) -> np.ndarray:
        out = np.full(len(data), base, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(FACTOR))])
    out = (total[size:] - total[:-size]) * powers(pow(FACTOR, -1, 1 << 64))[:len(total) - size]
    return (out ^ (out >> np.uint64(32))) * np.uint64(FACTOR)


def sampled_places(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window the place in it with the smallest hash (the first of equal ones), and that hash."""
    size = length // 6
    span = length - size + 1
    hashes = gram_hashes(data, size)
    keys = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.pad(keys, (0, -len(keys) % span), constant_values=np.iinfo(np.uint64).max).reshape(-1, span)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(hashes) - span + 1
    place = (np.minimum(after[:windows], before[span - 1:span - 1 + windows])
             & np.uint64((1 << 31) - 1)).astype(np.int64)
    return place, hashes[place].view(np.int64)


def sample_suffixes(rows: DataFrame, length: int) -> DataFrame:
    """The sampled places of every text: their ``name`` (equal if they begin
    alike), and the first and last window that picked them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            texts = block.column("text").to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum(list(map(len, texts)))
            number = block.column("row").to_numpy()
            for offset in range(0, len(data) - length + 1, BLOCK_BYTES):
                place, name = sampled_places(data[offset:offset + BLOCK_BYTES + length - 1], length)
                window = np.arange(offset, offset + len(place))
                text = np.searchsorted(ends, window, "right")
                whole = window + length <= ends[text]
                window, text, place, name = (v[whole] for v in (window, text, place + offset, name))
                new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                last = window[np.append(new[1:], len(window)) - 1] if len(new) else new
                begin = (ends - list(map(len, texts)))[text[new]]
                yield pa.RecordBatch.from_pydict({
                    "name": name[new], "row": number[text[new]], "place": place[new] - begin,
                    "first": window[new] - begin, "last": last - begin})

    return rows.select("row", "text").mapInArrow(run, "name long, row long, place long, first long, last long")


def common_prefixes(texts: list[bytes], length: int) -> np.ndarray:
    """How many bytes each text shares with the one before it."""
    own = np.array(list(map(len, texts)))
    padded = np.frombuffer(b"".join(t.ljust(length + 1, b"\0") for t in texts), np.uint8).reshape(-1, length + 1)
    differ = padded[1:] != padded[:-1]
    differ[:, -1] = True
    return np.concatenate([[0], np.minimum(np.argmax(differ, axis=1), np.minimum(own[1:], own[:-1]))])


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Minima of all stretches of 1, 2, 4, ... values."""
    levels = [values]
    while 2 << len(levels) - 1 <= len(values):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def induce(names: np.ndarray, lefts: list[bytes], rights: list[bytes], length: int) -> Iterator[tuple]:
    """Repeated windows around sampled places, given in the order of (name, right).

    ``rights`` begin at the place, ``lefts`` end before it. Yields a distance to
    the left and the numbers of the places for which the window that begins there
    is repeated.
    """
    common = common_prefixes(rights, length)
    common[np.diff(names, prepend=names[0]) != 0] = 0
    minima = range_minima(common)
    reach = np.array(list(map(len, lefts)))
    width = max(1, int(reach.max()))
    before = np.frombuffer(b"".join(t[::-1].ljust(width, b"\0") for t in lefts), np.uint8).reshape(-1, width).T.copy()
    order, group = np.arange(len(names)), np.cumsum(np.diff(names, prepend=names[0]) != 0)
    for distance in range(width + 1):
        if len(order) < 2:
            return
        low, span = order[:-1] + 1, np.diff(order)
        together = np.diff(group) == 0
        shared = np.zeros(len(span), np.int64)
        level = np.frexp(np.maximum(span, 1))[1] - 1
        for step in np.unique(level[together]):
            at = np.flatnonzero(together & (level == step))
            shared[at] = np.minimum(minima[step][low[at]], minima[step][low[at] + span[at] - (1 << step)])
        repeated = shared >= length - distance
        yield distance, order[np.append(repeated, False) | np.append(False, repeated)]
        going = (np.append(together, False) | np.append(False, together)) & (reach[order] > distance)
        order = order[going]
        if distance < width:
            keys = group[going] * 256 + before[distance, order]
            sorting = np.argsort(keys, kind="stable")
            order, keys = order[sorting], keys[sorting]
            group = np.cumsum(np.diff(keys, prepend=0) != 0)


def repeated_in_order(suffixes: DataFrame, length: int) -> DataFrame:
    """Byte ranges covered by repeated windows; ``suffixes`` come sorted, equal names in one partition."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        place, row = table.column("place").to_numpy(), table.column("row").to_numpy()
        found = list(induce(table.column("name").to_numpy(), table.column("left").to_pylist(),
                            table.column("right").to_pylist(), length))
        suffix = np.concatenate([np.zeros(0, np.int64), *(s for _, s in found)])
        begin = place[suffix] - np.repeat([d for d, _ in found], [len(s) for _, s in found]).astype(np.int64)
        order = np.lexsort((begin, suffix))
        suffix, begin = suffix[order], begin[order]
        new = np.flatnonzero((np.diff(suffix, prepend=-1) != 0) | (np.diff(begin, prepend=-2) != 1))
        last = begin[np.append(new[1:], len(begin)) - 1] if len(new) else new
        return pa.RecordBatch.from_pydict({"row": row[suffix[new]], "begin": begin[new], "end": last + length})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for piece in (batch.slice(i, BLOCK_SUFFIXES) for i in range(0, batch.num_rows, BLOCK_SUFFIXES)):
                waiting.append(piece)
                if sum(b.num_rows for b in waiting) >= BLOCK_SUFFIXES:
                    table = pa.Table.from_batches(waiting)
                    names = table.column("name").to_numpy()
                    whole = int(np.searchsorted(names, names[-1]))
                    if whole:
                        yield solve(table.slice(0, whole))
                    waiting = table.slice(whole).to_batches()
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    return suffixes.mapInArrow(run, "row long, begin long, end long")


def repeated_by_digest(windows: DataFrame, length: int) -> DataFrame:
    """The same ranges for names too frequent for one task: windows are counted by their SHA-1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES, "right"):
            for row, place, left, right in zip(*(block.column(c).to_pylist() for c in ("row", "place", "left", "right"))):
                text = left + right
                count = len(text) - length + 1
                yield pa.RecordBatch.from_pydict({
                    "row": [row] * count, "begin": [place - len(left) + i for i in range(count)],
                    "digest": [hashlib.sha1(text[i:i + length]).digest() for i in range(count)]})

    found = stage(windows.mapInArrow(run, "row long, begin long, digest binary"), "window-digests")
    repeated = stage(found.groupBy("digest").count().where("count > 1").select("digest"), "repeated-digests")
    return found.join(repeated, "digest").select("row", "begin", (F.col("begin") + length).alias("end"))


def repeated_ranges(rows: DataFrame, length: int = LENGTH, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Byte ranges (``row``, ``begin``, ``end``) that together cover all strings of
    ``length`` bytes with more than one occurrence in the texts of ``rows``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            out = []
            for row, text, places in zip(*(block.column(c).to_pylist() for c in ("row", "text", "places"))):
                out += [(p["name"], p["uses"], row, p["place"], text[p["first"]:p["place"]],
                         text[p["place"]:p["last"] + length]) for p in places or []]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*out)],
                                                 ["name", "uses", "row", "place", "left", "right"])

    sampled = stage(sample_suffixes(rows, length), "sampled-suffixes", "zstd")
    # Stored, so that the join has a plain shuffle that is split where one name is frequent.
    names = stage(sampled.groupBy("name").agg(F.count("*").alias("uses")).where("uses > 1"), "repeated-names")
    places = sampled.join(names, "name").groupBy("row").agg(
        F.collect_list(F.struct("name", "uses", "place", "first", "last")).alias("places"))
    # The texts are shuffled once: this join and that of the found ranges read the same exchange.
    suffixes = rows.join(places, "row", "left").mapInArrow(
        cut, "name long, uses long, row long, place long, left binary, right binary")
    if names.where(F.col("uses") > group_suffixes).isEmpty():
        frequent = None
    else:
        suffixes = stage(suffixes, "suffix-texts")
        frequent = repeated_by_digest(suffixes.where(F.col("uses") > group_suffixes), length)
        suffixes = suffixes.where(F.col("uses") <= group_suffixes)
    found = repeated_in_order(suffixes.drop("uses").repartition("name").sortWithinPartitions("name", "right"), length)
    return found if frequent is None else found.unionByName(frequent)


def remove_repeated(docs: DataFrame, length: int = LENGTH, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Texts without the passages of ``length`` or more bytes that occur more than once.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are taken
    as UTF-8. A byte is removed if a string of ``length`` bytes that covers it
    also begins anywhere else, in the same text or in another; all occurrences
    go, overlapping ones too, judged on the input. Passages don't cross texts.
    Repeated rows are texts of their own, so both lose what they share. Returns
    one row for each input row, null ids included: ``doc_id``, ``n_bytes``,
    ``spans`` (the removed ranges ``begin`` and ``end`` in bytes, in order) and
    ``kept``, the remaining bytes (which may cut a character). Null texts are empty.

    A string that begins like ``group_suffixes`` others or fewer is found by
    sorting, more frequent ones by counting digests, which no single task does alone.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                             F.coalesce("text", F.lit("")).cast("binary").alias("text")), "texts", "zstd")
    ranges = repeated_ranges(rows, length, group_suffixes).groupBy("row").agg(
        F.collect_list(F.struct("begin", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            spans, kept = [], []
            for text, ranges in zip(block.column("text").to_pylist(), block.column("ranges").to_pylist()):
                own, end = [], 0
                for part in sorted(ranges or [], key=lambda r: r["begin"]):
                    if own and part["begin"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], part["end"])
                    else:
                        own.append(part)
                parts = []
                for part in own:
                    parts.append(text[end:part["begin"]])
                    end = part["end"]
                spans.append(own)
                kept.append(b"".join([*parts, text[end:]]))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(list(map(len, block.column("text").to_pylist())), pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(ranges, "row", "left").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary")


def unique_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages of 400 bytes that occur elsewhere."""
    return remove_repeated(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
