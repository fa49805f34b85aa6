"""Ranked lexical search: the documents that best match the words of each query text.

A document's impacts, one for each term, are folded into a sketch: every term
has a slot by its hash, and the slot keeps the largest impact. Looked up for all
queries at once, sketches give upper bounds of scores. Documents are then scored
exactly in descending order of their bounds, until the next bound lies below the
score of the last place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.blocks import text_blocks
from quarry.llm.staging import read_table, stage

SLOTS = 2048
BLOCK_TERMS = 50_000
BLOCK_BYTES = 1 << 20
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# ASCII letters and digits and all bytes of other characters belong to terms.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, with ASCII letters in lower case."""
    return (text or b"").translate(FOLD).split()


def term_uses(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """For every document the number of all its terms, and which terms of the vocabulary it uses how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = max(1, len(shared.value))
        for block in text_blocks(batches, BLOCK_BYTES):
            terms = [terms_of(t) for t in block.column("text").to_pylist()]
            length = np.array(list(map(len, terms)))
            number = pc.index_in(pa.array([t for own in terms for t in own], pa.binary()), value_set=shared.value)
            known = number.is_valid().to_numpy(zero_copy_only=False)
            keys, uses = np.unique(np.repeat(np.arange(len(terms)), length)[known] * kinds
                                   + number.drop_null().to_numpy(), return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(terms) + 1) * kinds), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(length, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(keys % kinds, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(uses, pa.int32()))], ["doc_id", "n_terms", "terms", "uses"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, uses array<int>")


def documents_with_term(used: DataFrame, kinds: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(kinds, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=kinds)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": seen, "docs": total[seen]})

    out = np.zeros(kinds, np.int64)
    for row in used.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(
            F.sum("docs").alias("docs")).collect():
        out[row.term] = row.docs
    return out


class Queries:
    """Some query texts, the weights of their terms and the size of the corpus."""

    def __init__(self, texts: list[bytes | None], vocabulary: list[bytes], frequency: np.ndarray,
                 n_docs: int, all_terms: int):
        number = {term: i for i, term in enumerate(vocabulary)}
        self.n_docs, self.all_terms, self.kinds = n_docs, all_terms, max(1, len(vocabulary))
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1)))
                                for f in frequency.tolist()], np.int64)
        self.slot = np.array([xxhash.xxh3_64_intdigest(t) % SLOTS for t in vocabulary], np.int64)
        own = [np.unique([number[t] for t in terms_of(text)], return_counts=True) for text in texts]
        self.begins = np.cumsum([0, *(len(terms) for terms, _ in own)])
        self.terms = np.concatenate([terms for terms, _ in own]).astype(np.int64)
        self.repeats = np.concatenate([repeats for _, repeats in own]).astype(np.int64)
        self.lookup = np.zeros((SLOTS, len(texts)))
        np.add.at(self.lookup, (self.slot[self.terms], np.repeat(np.arange(len(texts)), np.diff(self.begins))),
                  self.repeats)

    def impacts(self, n_terms: np.ndarray, term: np.ndarray, uses: np.ndarray) -> np.ndarray:
        """What each use of a term in a document of ``n_terms`` adds to a score."""
        size = 25 + 75 * n_terms * self.n_docs // self.all_terms
        return self.weight[term] * (1_000_000_000 * uses // (1000 * uses + 8 * size))

    def scores(self, query: np.ndarray, doc: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Exact scores of pairs; ``keys`` holds ``doc * kinds + term`` of all impacts in order."""
        count = np.diff(self.begins)[query]
        first = np.cumsum(count) - count
        at = np.repeat(self.begins[query] - first, count) + np.arange(count.sum())
        wanted = np.repeat(doc, count) * self.kinds + self.terms[at]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        total = np.cumsum(np.where(keys[place] == wanted, impacts[place] * self.repeats[at], 0))
        return np.diff(total[first + count - 1], prepend=0)


def best_documents(queries: Queries, batches: Iterator[pa.RecordBatch], places: int) -> tuple[np.ndarray, ...]:
    """Score, missing id and id of the best documents of each query, best first; unused places score 0."""
    count = queries.lookup.shape[1]
    score, missing, ids = (np.zeros((count, places), np.int64) for _ in range(3))
    for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
        length = np.diff(batch.column("terms").offsets.to_numpy())
        doc = np.repeat(np.arange(batch.num_rows), length)
        term, uses = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "uses"))
        if not len(term):
            continue
        impacts = queries.impacts(np.repeat(batch.column("n_terms").to_numpy(), length), term, uses)
        keys = doc * queries.kinds + term
        sketch = np.zeros((batch.num_rows, SLOTS))
        np.maximum.at(sketch, (doc, queries.slot[term]), impacts)
        bounds = (sketch @ queries.lookup).T
        order = np.argsort(-bounds, axis=1, kind="stable")
        no_id = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        doc_id = batch.column("doc_id").fill_null(0).to_numpy()
        for first in range(0, batch.num_rows, places):
            chosen = order[:, first:first + places]
            query, column = np.nonzero(np.take_along_axis(bounds, chosen, 1) >= np.maximum(score[:, -1:], 1))
            if not len(query):
                break
            at = chosen[query, column]
            found = [np.zeros(chosen.shape, np.int64) for _ in range(3)]
            for side, values in zip(found, (queries.scores(query, at, keys, impacts), no_id[at], doc_id[at])):
                side[query, column] = values
            score, missing, ids = (np.concatenate(pair, axis=1) for pair in zip((score, missing, ids), found))
            best = np.lexsort((ids, missing, -score), axis=1)[:, :places]
            score, missing, ids = (np.take_along_axis(side, best, 1) for side in (score, missing, ids))
    return score, missing, ids


def search(docs: DataFrame, queries: DataFrame, places: int = 10) -> DataFrame:
    """The ``places`` documents with the highest scores for every query text.

    ``docs`` needs an integer ``doc_id`` and ``text``, ``queries`` ``item_id``
    and ``text``; other columns are ignored. Terms are runs of letters, digits
    and non-ASCII characters. A term counts more the fewer documents hold it, the
    more often the document uses it and the shorter the document is; a term that
    the query repeats counts again. Scores are integers, so they don't depend on
    the order of the data. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``, for documents that score above 0. Equal scores are ranked by
    ``doc_id``, a missing one last. Each input row of ``docs`` is a document,
    repeated rows too; repeated rows of ``queries`` are one query. Null and
    empty texts find nothing and are never found.

    Queries reach the tasks in blocks of about ``BLOCK_TERMS`` terms, one pass
    over the documents each. Every task keeps the best documents of its own part.
    """
    spark = docs.sparkSession
    items = queries.select("item_id", "text").distinct()
    total = items.agg(F.sum(F.regexp_count("text", F.lit(TERM)))).first()[0] or 0
    blocks = total // BLOCK_TERMS + 1
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    kind = items.schema["item_id"].dataType.simpleString()
    ranked = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [(r.item_id, r.text.encode()) for r in rows if r.text and terms_of(r.text.encode())]
        vocabulary = sorted({t for _, text in rows for t in terms_of(text)})
        used = stage(term_uses(docs, pa.array(vocabulary, pa.binary())), "term-uses")
        size = used.where("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
        part = spark.createDataFrame([], f"item int, item_id {kind}, doc_id long, score long")
        if rows and size.docs:
            shared = spark.sparkContext.broadcast((
                Queries([text for _, text in rows], vocabulary, documents_with_term(used, len(vocabulary)),
                        size.docs, size.terms), pa.array([i for i, _ in rows], item_type)))

            def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                wanted, item_ids = shared.value
                score, missing, ids = best_documents(wanted, batches, places)
                item, place = np.nonzero(score)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item, pa.int32()), item_ids.take(pa.array(item)),
                     pa.array(ids[item, place], mask=missing[item, place] > 0), pa.array(score[item, place])],
                    ["item", "item_id", "doc_id", "score"])

            part = used.mapInArrow(run, part.schema)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each item of the benchmark."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
