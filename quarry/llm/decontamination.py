"""Benchmark passages in training documents, found through spaced seeds.

A seed is a fixed mask over consecutive words; words under its gaps are
ignored, so a hit survives replaced words. Seeds of the benchmark are hashed
once and looked up at every word of every document. Around a hit, document and
item are compared word by word, and of the stretches with few enough replaced
words the one with most equal words decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.near_dedup import words_of
from quarry.llm.staging import read_table

# Words that count (1) and words that may differ (0). However a quarter of eight
# or more words is replaced, one of these masks still fits.
MASKS = ("10111", "111001", "1001011")
LEAST_WORDS = 8
MATCHED_WORDS = 12
SIMILARITY = 0.75
BLOCK_WORDS = 500_000
TABLE_BITS = 22


def seed_hashes(values: np.ndarray, mask: str) -> np.ndarray:
    """One hash for every place where the mask fits."""
    count = max(0, len(values) - len(mask) + 1)
    out = np.full(count, len(mask), np.uint64)
    for k in (i for i, used in enumerate(mask) if used == "1"):
        out = (out ^ values[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class SeedIndex:
    """Seeds of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.ids, self.values, self.word_value = [], [], {}
        hashes, item, place = [], [], []
        for item_id, text in items:
            words = words_of(text)
            if len(words) < LEAST_WORDS:
                continue
            for word in words:
                if word not in self.word_value:
                    self.word_value[word] = xxhash.xxh3_64_intdigest(word) | 1
            values = np.array([self.word_value[w] for w in words], np.uint64)
            for mask in MASKS:
                found = seed_hashes(values, mask)
                hashes.append(found)
                item.append(np.full(len(found), len(self.ids)))
                place.append(np.arange(len(found)))
            self.ids.append(item_id)
            self.values.append(values)
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        self.item = np.concatenate(item)[order] if item else order
        self.place = np.concatenate(place)[order] if place else order
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - TABLE_BITS)] = True

    def hits(self, values: np.ndarray, begins: np.ndarray) -> set[tuple[int, int, int]]:
        """Text number, item number and where in ``values`` the item would begin."""
        found = set()
        for mask in MASKS:
            own = seed_hashes(values, mask)
            at = np.flatnonzero(self.table[own >> np.uint64(64 - TABLE_BITS)])
            low = np.searchsorted(self.hashes, own[at], "left")
            count = np.searchsorted(self.hashes, own[at], "right") - low
            at = np.repeat(at, count)
            seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            number = np.searchsorted(begins, at, "right") - 1
            found.update(zip(number.tolist(), self.item[seed].tolist(), (at - self.place[seed]).tolist()))
        return found


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The stretch with most equal words among those where their share is at
    least ``SIMILARITY``; it begins and ends with an equal word."""
    weight = np.where(equal, 1.0, -SIMILARITY / (1 - SIMILARITY))
    total = np.concatenate([[0.0], np.cumsum(weight)])
    # For every end the earliest begin from which the weights don't sum below zero.
    begins = np.searchsorted(-np.minimum.accumulate(total), -total)
    count = np.concatenate([[0], np.cumsum(equal)])
    end = int(np.argmax(count - count[begins]))
    begin = int(begins[end])
    return begin + int(np.argmax(equal[begin:])), end


def find_in_batch(index: SeedIndex, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
    """Text number, item number, first word, words and equal words of each passage."""
    gap = max(map(len, MASKS))
    parts, begins, ends, size = [], [], [], 0
    for text in texts:
        words = words_of(text)
        parts += [np.fromiter(map(index.word_value.get, words, repeat(0)), np.uint64, len(words)),
                  np.zeros(gap, np.uint64)]
        begins.append(size)
        ends.append(size + len(words))
        size += len(words) + gap
    values = np.concatenate(parts)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for number, item, begin in index.hits(values, np.array(begins)):
        wanted = index.values[item]
        low, high = max(begin, begins[number]), min(begin + len(wanted), ends[number])
        equal = values[low:high] == wanted[low - begin:high - begin]
        first, last = best_stretch(equal)
        matched = int(equal[first:last].sum())
        if matched >= min(MATCHED_WORDS, int(np.ceil(SIMILARITY * len(wanted)))):
            found = (matched, last - first, low + first - begins[number])
            best[number, item] = max(best.get((number, item), found), found)
    for (number, item), (matched, length, first) in best.items():
        yield number, item, first, length, matched


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents repeat, replaced words allowed.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. A passage counts from 12 equal words
    on (three quarters of the item if that is less) with at least 75 % of its
    words equal. Items under eight words say too little and match nothing, as
    do null and empty texts. Returns the passage with most equal words for each
    document row and item: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``n_equal``.

    The benchmark reaches the tasks in blocks of about ``BLOCK_WORDS`` words,
    one pass over the documents each, so its size is not limited by memory.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text")
    total = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    kinds = [f.dataType.simpleString() for f in (docs.schema["doc_id"], items.schema["item_id"])]
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, n_equal long"
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(SeedIndex([tuple(r) for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(find_in_batch(shared.value, batch.column("text").to_pylist())) if batch.num_rows else []
                if hits:
                    number, item, *spans = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(number)),
                         pa.array([shared.value.ids[i] for i in item], item_type),
                         *(pa.array(s, pa.int64()) for s in spans)],
                        ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the passages."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
