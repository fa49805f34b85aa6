"""Tables written between the passes of an operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh path in the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and return the stored table.

    Later passes read the files, so a lost executor costs a re-read instead of
    the whole lineage. The files stay in the checkpoint folder, as the returned
    table and everything built on it read them lazily.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
