"""Periodic runs: stretches of a text that repeat the same words at a fixed distance.

A run of period q matches itself shifted by q, a diagonal that is at least
``max(12 - q, q)`` words long. So for each band of periods the word k-grams of
the guaranteed length are indexed, equal ones of one text are paired, and every
pair's diagonal is extended to both sides. Repeated words would give endless
pairs. But at the first word of a run, at least one of the two k-grams doesn't
follow an overlapping copy of itself by half its length or less (else the run
would begin earlier), and only such pairs are formed: a few for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import text_blocks

LEAST_WORDS = 12
BLOCK_BYTES = 3 << 19


def repeated_grams(codes: np.ndarray) -> list[np.ndarray]:
    """For k = 1, 2, 4, ... a number for the k-gram at each place, equal for
    equal k-grams; one that occurs once has a negative number of its own."""
    places = np.arange(len(codes) + 1)
    levels, left, right, step = [], codes, np.zeros_like(codes), 0
    at = places[:-1]
    while len(at):
        keys = left[at] * (right.max() + 1) + right[at + step]
        _, number, uses = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = uses[number] > 1
        names = -1 - places
        names[at[repeated]] = number[repeated]
        levels.append(names)
        left = right = names
        step = 1 << len(levels) - 1
        at = at[repeated]
        at = at[at + step < len(codes)]
        at = at[names[at + step] >= 0]
    return levels


def matching_words(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray, backwards: bool) -> np.ndarray:
    """How many words are equal from both places on, or before them; ``first`` < ``second``."""
    total = np.zeros_like(first)
    last = len(levels[0]) - 1
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        if backwards:
            a, b = first - total - step, second - total - step
            equal = (a >= 0) & (levels[level][a] == levels[level][b])
        else:
            a, b = first + total, np.minimum(second + total, last)
            equal = levels[level][a] == levels[level][b]
        total += step * equal
    return total


def seed_pairs(names: np.ndarray, size: int, least_lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Lag and first place of equal k-grams (k = ``size``) from ``least_lag`` to
    under twice that apart, one of them without an overlapping copy close before it."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    keys = names[at] * (3 * len(names)) + at
    opening = at[np.diff(keys, prepend=-len(names)) > size // 2]
    own = names[opening] * (3 * len(names)) + opening
    lags, places = [], []
    for low, high in ((own + least_lag, own + 2 * least_lag), (own - 2 * least_lag + 1, own - least_lag + 1)):
        begin = np.searchsorted(keys, low)
        count = np.searchsorted(keys, high) - begin
        other = at[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]
        one = np.repeat(opening, count)
        lags.append(np.abs(other - one))
        places.append(np.minimum(one, other))
    return np.concatenate(lags), np.concatenate(places)


def runs_of_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every run, ordered by the first two.

    ``codes`` numbers the words of some texts, written one after another; texts
    share no number, so no run crosses their borders.
    """
    levels = repeated_grams(codes)
    found = [np.zeros((3, 0), np.int64)]
    lag = 1
    while 2 * lag <= len(codes):
        level = {1: 3, 2: 3, 4: 2}.get(lag, lag.bit_length() - 1)
        if level < len(levels):
            size = 1 << level
            lags, places = seed_pairs(levels[level], size, lag)
            order = np.lexsort((places, lags))
            lags, places = lags[order], places[order]
            # Each lag is covered as far as the last seed on it reaches; seeds within need no extension.
            covered = (np.diff(lags, prepend=0) == 0) & (np.diff(places, prepend=0) <= size)
            lags, places = lags[~covered], places[~covered]
            begin = places - matching_words(levels, places, places + lags, True)
            length = places - begin + lags + matching_words(levels, places, places + lags, False)
            long = length >= np.maximum(LEAST_WORDS, 2 * lags)
            found.append(np.stack([begin, length, lags])[:, long])
        lag *= 2
    begin, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, begin))
    begin, length, period = begin[order], length[order], period[order]
    # A multiple of the period spans the same words; the smallest stands first.
    new = (np.diff(begin, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    return begin[new], length[new], period[new]


def runs_of_texts(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and its words without the repetitions."""
    words = [text.split() for text in texts]
    ends = np.cumsum([0, *map(len, words)])
    flat = pa.array([w for own in words for w in own], pa.binary())
    code = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends))
    start, length, period = runs_of_words(text_of * (code.max(initial=0) + 1) + code)
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    depth = np.zeros(len(flat) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    dropped = np.cumsum(depth) > 0
    shorter = set(text_of[np.flatnonzero(dropped)].tolist())
    kept = [b" ".join(w for w, gone in zip(own, dropped[ends[i]:ends[i + 1]].tolist()) if not gone)
            if i in shorter else b" ".join(own) for i, own in enumerate(words)]
    spans = pa.StructArray.from_arrays([pa.array(start - ends[text_of[start]]), pa.array(length), pa.array(period)],
                                       ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, ends), pa.int32()), spans), pa.array(kept, pa.binary())


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, and the text without the repetitions.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are divided
    by ASCII white space. A run is a stretch of at least 12 words and at least
    two periods in which words one period apart are equal, as long as it can be,
    with its smallest period. Returns one row for each input row, repeated and
    null ids included: ``doc_id``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start, then period) and ``collapsed``, the text's words
    without those that a run contains after its first period, joined by one
    space. Null, empty and blank texts have no runs and an empty ``collapsed``.

    Texts are taken in blocks of about ``BLOCK_BYTES``; a longer text is one block
    and takes some 200 bytes of memory a word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            runs, collapsed = runs_of_texts(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), runs, collapsed], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line a document: its number of runs, the longest one, and digests of
    all runs and of the collapsed text. Of equally long runs the first counts,
    then the one with the smallest period; without runs these columns are null."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.col1")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.col1 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
