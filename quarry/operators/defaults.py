"""Column defaults for loads in which a sender can leave a value out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OMITTED = "DEFAULT"


def fill_omitted(df: DataFrame, defaults: dict[str, str], marker: str = OMITTED) -> DataFrame:
    """Put each text column's default where its value is ``marker``.

    A null was given on purpose: it stays, and the table's own rules decide about it.
    """
    return df.withColumns({c: F.when(F.col(c) == marker, F.lit(value)).otherwise(F.col(c))
                           for c, value in defaults.items()})
