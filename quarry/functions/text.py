"""String column transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_descriptor(auto: Column) -> Column:
    """Split ``'Brand Model words, colour'`` into a struct.

    Fields: ``brand`` (text before the first space), ``model`` (between that
    space and the first comma), ``color`` (after the first comma, one leading
    space removed) and ``valid`` (there is a space before the first comma).
    Invalid or null descriptors give null parts and ``valid = false``.
    Nothing is trimmed or case-folded.
    """
    sp = F.instr(auto, " ")
    cm = F.instr(auto, ",")
    valid = F.coalesce((sp > 0) & (cm > 0) & (sp < cm), F.lit(False))
    brand = auto.substr(F.lit(1), sp - 1)
    model = auto.substr(sp + 1, cm - sp - 1)
    rest = auto.substr(cm + 1, F.length(auto))
    color = F.when(rest.startswith(" "), rest.substr(F.lit(2), F.length(rest))).otherwise(rest)
    return F.struct(
        F.when(valid, brand).alias("brand"),
        F.when(valid, model).alias("model"),
        F.when(valid, color).alias("color"),
        valid.alias("valid"),
    )
