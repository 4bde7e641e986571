"""Reading only the part of a sorted table in which some keys can lie."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most ranges that one scan is given; more keys than these tell apart share one range.
MOST_RANGES = 200


def near_keys(table: DataFrame, column: str, keys: DataFrame, width: int = 10) -> DataFrame:
    """``table`` without rows whose ``column`` lies outside the ranges of ``keys``, a table of one text column.

    Keys that begin with the same ``width`` characters (the filer or agent in an accession) make up
    one range. The ranges are filters of the scan, which skips row groups and pages of a table that is
    sorted by the column. All rows with one of the keys stay; some others do as well.
    """
    key = F.col(keys.columns[0])
    ends = F.min(key).alias("low"), F.max(key).alias("high")
    groups = keys.groupBy(F.substring(key, 1, width)).agg(*ends).limit(MOST_RANGES + 1).collect()
    if len(groups) > MOST_RANGES:
        groups = [keys.agg(*ends).first()]
    inside = [F.col(column).between(g.low, g.high) for g in groups if g.low is not None]
    return table.where(reduce(lambda a, b: a | b, inside, F.lit(False)) if inside else F.lit(False))
