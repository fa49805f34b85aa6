"""Turns a document corpus into token files, one stage after another.

``STAGES`` names the steps in order. Each takes (spark, docs, sf_dir), where
``docs`` is what the step before it kept and ``sf_dir`` the folder of the side
tables (labels, benchmark). ``run`` writes every stage's result as Parquet in the
shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_passages
from quarry.llm.mixing import cycled_weights, mix_sources
from quarry.llm.near_dedup import near_copies
from quarry.llm.quality import THRESHOLD, quality_scores, train_quality
from quarry.llm.staging import read_table, stage
from quarry.llm.token_files import encode_round_trip


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a number for every row, and the name of that new column.

    Ids may be missing or shared, so decisions about documents are joined by this number.
    """
    name = "row"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return stage(docs.withColumn(name, F.monotonically_increasing_id()), "numbered", "zstd"), name


def without(docs: DataFrame, number: str, dropped: DataFrame) -> DataFrame:
    """The numbered documents whose number isn't among the ``doc_id`` of ``dropped``."""
    gone = stage(dropped.select(F.col("doc_id").alias(number)).distinct(), "dropped")
    return docs.join(gone, number, "left_anti").drop(number)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects, each row by its own text and metadata."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_scores(docs, model)["score"] >= THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, repeated rows included.

    Texts without words are like nothing else and stay.
    """
    rows, number = numbered(docs)
    groups = near_copies(rows.select(F.col(number).alias("doc_id"), "text"))
    return without(rows, number, groups.where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark. Null and empty texts stay."""
    rows, number = numbered(docs)
    found = find_passages(rows.select(F.col(number).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return without(rows, number, found)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their weights.

    Every row has copies of its own, whatever its id. Texts without words are left out.
    """
    rows, number = numbered(docs)
    mixed = mix_sources(rows.select(F.col(number).alias("doc_id"), "text", "source"), cycled_weights(docs))
    copies = mixed.where("copies > 0").select(F.col("doc_id").alias(number), F.expr("sequence(1, int(copies))").alias(f"{number}_copies"))
    return rows.join(copies, number).select(*docs.columns, F.explode(f"{number}_copies")).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the documents into token files and lists what the files hold. Null texts are empty ones."""
    return encode_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
