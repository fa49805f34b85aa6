"""Table snapshots, commits and appends on plain Parquet folders.

Parquet folders have no UPDATE, DELETE or MERGE, and a folder cannot be
overwritten while it is being read. Jobs therefore compute the next snapshot
of a table as a DataFrame and write it here:

* ``commit(root, {name: df})`` writes every table of one change under a new
  version folder ``root/v=<n>/<name>`` and writes the commit marker
  ``root/v=<n>/_commit`` last. Readers only see versions with a marker, so a
  change that touches two tables lands in both or in neither.
* A table that only grows is committed as the rows each version adds;
  ``read_appended(root, name)`` gives those of all committed versions.
* ``append_batch(path, batch_id, df)`` adds rows under
  ``path/batch_id=<id>`` with dynamic partition overwrite, so rerunning the
  same batch rewrites its own rows and never doubles them.

Everything goes through the DataFrame reader and writer, so the same code runs
on local disk, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _committed_versions(spark: SparkSession, root: str, table: str | None = None) -> list[int]:
    """Committed versions in order, or only those that wrote ``table``."""
    try:
        marks = spark.read.schema("version long, tables array<string>").json(f"{root}/v=*/_commit")
    except AnalysisException:
        return []
    if table:
        marks = marks.where(F.array_contains("tables", table))
    return sorted(r.version for r in marks.select("version").distinct().collect())


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = _committed_versions(spark, root)
    return max(versions) if versions else None


def commit(spark: SparkSession, root: str, tables: dict[str, DataFrame],
           partition_by: dict[str, list[str]] | None = None) -> int:
    """Write all ``tables`` as one new version of ``root``; return the version."""
    version = (latest_version(spark, root) or 0) + 1
    base = f"{root}/v={version}"
    for name, df in tables.items():
        writer = df.write.mode("overwrite")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{base}/{name}")
    spark.range(1).select(F.lit(version).cast("long").alias("version"),
                          F.array(*map(F.lit, tables)).alias("tables")) \
        .coalesce(1).write.mode("overwrite").json(f"{base}/_commit")
    return version


def read_committed(spark: SparkSession, root: str, name: str,
                   version: int | None = None) -> DataFrame:
    """Read table ``name`` of a committed version (the latest by default)."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/v={version}/{name}")


def read_appended(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The rows that all committed versions added to table ``name``, or None if no version has it."""
    versions = _committed_versions(spark, root, name)
    return spark.read.parquet(*(f"{root}/v={v}/{name}" for v in versions)) if versions else None


def append_batch(path: str, batch_id: str, df: DataFrame) -> None:
    """Idempotently append ``df`` as batch ``batch_id`` of the table at ``path``."""
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id")
       .parquet(path))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All appended batches of the table at ``path``, or None if there are none."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None
