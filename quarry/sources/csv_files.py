"""CSV exports in which an unquoted ``null`` is a missing value and quoted text is taken as it stands.

Spark's own CSV reader drops the quotes before it looks for nulls, so it can't tell
``null`` from ``"null"``, and it reads a file with line breaks in its fields in one
task. Here lines are read as text, in any number of tasks. A line that begins
inside quotes, which the number of quotes before it tells, belongs to the record
above it. A first pass counts the quotes of each block of the files, a second one
cuts the blocks into records. Only pieces of records that cross a block's border are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.staging import stage
from quarry.operators.quality import ConstraintViolation

NULL = "null"
LEAST_BLOCKS = "spark.sql.files.minPartitionNum"
# A comma and a quoted field, with quotes inside written twice, or a plain one.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the folder ``path``, with the header as the first line of the first file."""
    def written(field: T.StructField) -> Column:
        value = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.StringType):
            value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(value, F.lit(NULL))

    header = df.sparkSession.createDataFrame([(",".join(df.columns),)], "line string").coalesce(1)
    header.union(df.select(F.concat_ws(",", *map(written, df.schema)))).write.text(path)


def quoted_blocks(lines: DataFrame) -> DataFrame:
    """A row for each block of the files: its ``number`` and whether it begins ``inside`` quotes."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return stage(lines.groupBy("file", "block").agg(F.sum("quotes").alias("own")).select(
        "file", "block", F.monotonically_increasing_id().alias("number"),
        (F.coalesce(F.sum("own").over(earlier), F.lit(0)) % 2 == 1).alias("inside")), "csv-blocks")


def cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each ``record`` of lines that come in order.

    What a block has of a record that crosses its border is a ``piece`` instead, with
    the block's ``number`` and whether the record ``opens`` there.
    """
    def joined() -> pa.RecordBatch:
        text, crosses = b"\n".join(waiting), inside or not begun
        return pa.RecordBatch.from_pylist(
            [{"piece": text, "number": number, "opens": begun} if crosses else {"record": text}], schema)

    schema = pa.schema([("record", pa.binary()), ("piece", pa.binary()), ("number", pa.int64()), ("opens", pa.bool_())])
    number, inside, begun, waiting = None, False, True, []
    for batch in batches:
        numbers = batch.column("number").to_numpy()
        odd = batch.column("odd").to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if numbers[start] != number:
                if waiting:
                    yield joined()
                number, inside, waiting = int(numbers[start]), batch.column("inside")[start].as_py(), []
                begun = not inside
            after = (np.cumsum(odd[start:end]) + inside) % 2 == 1
            whole = ~(after | odd[start:end])
            lines = batch.column("value").slice(start, end - start)
            single = lines.filter(pa.array(whole))
            yield pa.RecordBatch.from_arrays([single, *(pa.nulls(len(single), f.type) for f in list(schema)[1:])], schema=schema)
            several = np.flatnonzero(~whole)
            for line, inside in zip(lines.take(pa.array(several)).to_pylist(), after[several].tolist()):
                waiting.append(line)
                if not inside:
                    yield joined()
                    begun, waiting = True, []
    if waiting:
        yield joined()


def typed_field(text: Column, kind: T.DataType) -> tuple[Column, Column]:
    """(value, whether the text fits the type) of one field as it stands in the file."""
    quoted = text.startswith('"')
    inside = text.substr(F.lit(2), F.length(text) - 2)
    plain = F.when(quoted, F.replace(inside, F.lit('""'), F.lit('"'))).otherwise(text)
    missing = ~quoted & (text == NULL)
    if isinstance(kind, T.StringType):
        return F.when(~missing, plain), F.lit(True)
    value = plain.try_cast(kind)
    fits = value.isNotNull()
    if isinstance(kind, T.DecimalType):  # a cast would round digits away
        fits = fits & (value == plain.try_cast("decimal(38,18)"))
    if isinstance(kind, T.DateType):  # a cast would also take a year alone
        fits = fits & plain.rlike(r"^\d{4}-\d\d-\d\d$")
    return F.when(~missing, value), missing | F.coalesce(fits, F.lit(False))


def typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Replaces ``record`` by ``row``, its typed fields, and ``bad``, the text of a record that doesn't fit ``schema``."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD), F.lit(1))
    cut = (records.withColumn("record", F.regexp_replace(F.col("record").cast("string"), "\r$", ""))
           .where(~F.col("record").eqNullSafe(",".join(schema.names))).withColumn("fields", fields))
    good = (F.size("fields") == len(schema)) & (F.array_join("fields", ",") == F.col("record"))
    typed = [typed_field(F.get("fields", F.lit(i)), f.dataType) for i, f in enumerate(schema)]
    for _, fits in typed:
        good = good & fits
    return cut.select(
        *(c for c in records.columns if c != "record"),
        F.struct(*[value.alias(f.name) for (value, _), f in zip(typed, schema)]).alias("row"),
        F.when(F.col("record").isNotNull() & ~F.coalesce(good, F.lit(False)), F.col("record")).alias("bad"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of CSV files with a header of ``schema``'s names.

    Fails before any row is returned if a line has too few or too many fields or a
    value that doesn't fit its column. The typed rows are kept in the checkpoint folder.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        quotes.alias("quotes"))
    # Both passes must find the same blocks, also if executors come or go between them.
    before = spark.conf.get(LEAST_BLOCKS, None)
    spark.conf.set(LEAST_BLOCKS, before or str(spark.sparkContext.defaultParallelism))
    try:
        blocks = quoted_blocks(lines)
        records = lines.join(F.broadcast(blocks), ["file", "block"]).select(
            "number", "inside", (F.col("quotes") % 2 == 1).alias("odd"), F.col("value").cast("binary").alias("value")
        ).mapInArrow(cut_records, "record binary, piece binary, number long, opens boolean")
        # Stored, so that the text is cut and typed once for the check and for the rows.
        cut = stage(typed_records(records, schema), "csv-records")
    finally:
        if before is None:
            spark.conf.unset(LEAST_BLOCKS)
        else:
            spark.conf.set(LEAST_BLOCKS, before)
    # A record's pieces lie between the one that opens it and the next such one of the file.
    place = Window.partitionBy("file").orderBy("block", "opens")
    crossing = (cut.where("piece is not null").select("number", "opens", "piece").join(blocks, "number")
                .withColumn("opened", F.sum(F.col("opens").cast("int")).over(place)).groupBy("file", "opened")
                .agg(F.array_sort(F.collect_list(F.struct("block", "opens", F.col("piece").cast("string").alias("piece")))).alias("pieces"))
                .select(F.array_join("pieces.piece", "\n").alias("record")))
    found = cut.where("piece is null").select("row", "bad").unionByName(typed_records(crossing, schema))
    bad = found.where("bad is not null").select("bad").limit(5).collect()
    if bad:
        raise ConstraintViolation(f"{path}: lines that don't fit the columns {schema.names}: {[r.bad for r in bad]}")
    return found.select("row.*")
