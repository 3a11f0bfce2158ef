"""Release rows about people only where enough people share their description."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coarsen_until_shared(
    df: DataFrame, person: str, levels: Sequence[Sequence[str]], least: int = 5, level: str = "level"
) -> DataFrame:
    """Rows whose description at some level is shared by ``least`` distinct people, with the number of that level.

    ``levels`` lists the columns that describe a row, the finest level first.  A row gets
    the first level that is good enough, and each level counts only the people of rows
    that no finer one has released.  Null counts as a value in a description, but not
    as a person.  Rows that no level releases are left out.

    Only descriptions and counts are joined back, so a description that holds most of
    the rows is never gathered in one task.
    """
    placed = df.withColumn(level, F.lit(None).cast("int"))
    for number, columns in enumerate(levels):
        names = [f"_shared_{i}" for i in range(len(columns))]
        shared = (
            placed.where(F.col(level).isNull())
            .groupBy(*[F.col(c).alias(n) for c, n in zip(columns, names)])
            .agg(F.count_distinct(person).alias("_people"))
            .where(F.col("_people") >= least)
        )
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(columns, names)])
        released = F.when(F.col("_people").isNotNull(), F.lit(number))
        placed = (
            placed.join(shared, same, "left")
            .withColumn(level, F.coalesce(F.col(level), released))
            .drop(*names, "_people")
        )
    return placed.where(F.col(level).isNotNull())
