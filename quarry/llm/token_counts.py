"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections on their own miscounts tokens at their borders. Here the
whole document is encoded once and its tokens' character spans are joined to
the sections' spans.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import encoder
from quarry.llm.staging import read_table

RULES = ("first", "most")


def count_by_section(first: np.ndarray, last: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given token spans and the sections' borders.

    Section k reaches from ``bounds[k]`` to ``bounds[k + 1]``. A token that
    crosses a border goes wholly to one section: by ``first`` to the one with
    its first character, by ``most`` to the one with most of its characters, a
    tie going to the earlier.
    """
    sections = len(bounds) - 1
    home = np.searchsorted(bounds, first, "right") - 1
    if rule == "most":
        end = np.searchsorted(bounds, last, "left") - 1
        for t in np.flatnonzero(end > home):
            cuts = np.clip(bounds[home[t]:end[t] + 2], first[t], last[t])
            home[t] += int(np.argmax(np.diff(cuts)))
    return np.bincount(np.clip(home, 0, sections - 1), minlength=sections)


def line_lengths(text: str) -> Column:
    """Characters of each line of a text column, line feeds included."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    return F.transform(lines, lambda line: F.length(line) + 1).alias("lengths")


def count_tokens(docs: DataFrame, tokenizer_path: str, rule: str = "first") -> DataFrame:
    """Token counts for every section of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lengths``, the characters of each
    section in turn; other columns are ignored. Characters beyond the last
    section belong to it. Returns one row for each section: ``doc_id``,
    ``section`` (from 0), ``start``, ``end`` and ``n_tokens``. The counts of a
    document add up to the tokens of its whole text. A null text is empty, and
    a document without sections has one, its whole text. Repeated rows each
    give their own sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in batches:
            bounds, counts = [], []
            for text, lengths in zip(batch.column("text").to_pylist(), batch.column("lengths").to_pylist()):
                text = text or ""
                ends = np.minimum(np.cumsum([n or 0 for n in lengths or [len(text)]]), len(text))
                ends[-1] = len(text)
                edge = np.concatenate([[0], ends])
                counts.append(count_by_section(*enc.spans(text), edge, rule))
                bounds.append(edge)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bounds, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "bounds", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text", "lengths").mapInArrow(
        run, f"doc_id {kind}, bounds array<long>, counts array<long>")
    return counted.select("doc_id", "bounds", F.posexplode("counts").alias("section", "n_tokens")).select(
        "doc_id", "section", F.get("bounds", F.col("section")).alias("start"),
        F.get("bounds", F.col("section") + 1).alias("end"), "n_tokens")


def line_tokens_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of every line of all documents. The vocabulary defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", line_lengths("text"))
    return count_tokens(docs, path)
