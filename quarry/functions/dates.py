"""Date and time column transforms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text layouts: a date, with or without a time of day.
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def parse_timestamp(col: Column) -> Column:
    """Wall-clock timestamp from text in an accepted layout; null for other text.

    No time zone takes part, so hours that a zone skips are kept as written.
    """
    return F.when(col.rlike(TIMESTAMP_LAYOUT), col.try_cast("timestamp_ntz"))


def completed_years(birth: Column, as_of: dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of``."""
    return F.timestamp_diff("YEAR", birth.cast("timestamp_ntz"),
                            F.lit(dt.datetime.combine(as_of, dt.time())))


def age_band(birth: Column, as_of: dt.date) -> Column:
    """Age band 20, 30, 40 or 100 (exclusive upper bounds); unknown birth goes to 100."""
    age = completed_years(birth, as_of)
    return (F.when(age.isNull(), 100).when(age < 20, 20).when(age < 30, 30)
             .when(age < 40, 40).otherwise(100).cast("int"))
