"""The first rows of each group, without bringing a group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def first_rows(df: DataFrame, group: str, order: list[Column], most: int, rows: int, place: str = "place") -> DataFrame:
    """Up to ``most`` rows of each ``group`` in the given order, numbered from 1 in the column ``place``.

    The first rows of a group are among the first of each of its parts.  ``rows`` is about how many rows
    ``df`` has; parts hold some hundred thousand of them.
    """
    parts = rows // 200_000 + 1
    if parts > 1:
        part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
        within = Window.partitionBy(group, "part_no").orderBy(*order)
        df = (df.withColumn("part_no", part).withColumn(place, F.row_number().over(within))
              .where(F.col(place) <= most).drop("part_no", place))
    return df.withColumn(place, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(place) <= most)
