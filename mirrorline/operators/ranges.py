"""Split a table by a key into ranges of about equal row counts, however the keys are spread.

Ranges of equal width leave most rows to one task where ids come in clusters, and text keys have no width at all.
Here rows are counted by key, and the counts are added up in key order on all executors.  Only a few thousand partial sums reach the
driver, which joins neighbours until a range is full.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorline.workspace import new_run_dir

_PIECES = 64


class KeyRange(NamedTuple):
    """The least and greatest key that occur in a range, and its number of rows."""

    lower: Any
    upper: Any
    rows: int


def balanced_ranges(rows: DataFrame, key: str, parts: int, count: str | None = None) -> list[KeyRange]:
    """Fewer than ``2 * parts`` ranges in key order, of at most a ``parts``-th of the rows each, or of a single key.

    Rows with equal keys share a range, and ranges don't overlap.  Null keys are left out.  ``count`` names a column that says for how many
    rows each row stands, for keys that were counted before.  Text is ordered by code point.
    """
    weight = F.sum(F.col(count)) if count else F.count(F.lit(1))
    counts = rows.select(F.col(_q(key)).alias("k"), *([F.col(_q(count)).alias(count)] if count else [])).where("k is not null")
    ordered = counts.groupBy("k").agg(weight.cast("long").alias("n")).repartitionByRange("k").withColumn("task", F.spark_partition_id())
    # Written once, so that all further steps see the same tasks.
    path = new_run_dir(rows.sparkSession, "key_counts")
    ordered.write.parquet(path)
    ordered = rows.sparkSession.read.schema(ordered.schema).parquet(path)
    sums = ordered.groupBy("task").agg(F.sum("n").alias("in_task"))
    total = sums.agg(F.sum("in_task")).first()[0]
    if not total:
        return []
    earlier = sums.select("task", (F.sum("in_task").over(Window.orderBy("task")) - F.col("in_task")).alias("earlier"))
    so_far = F.sum("n").over(Window.partitionBy("task").orderBy("k")) - F.col("n") + F.col("earlier")
    most = max(1, total // parts)
    width = max(1, most // _PIECES)
    # A key of over one width is the last of its piece, so it can stand alone.
    placed = ordered.join(F.broadcast(earlier), "task").select("k", "n", F.floor(so_far / width).alias("piece"), (F.col("n") > width).alias("alone"))
    pieces = placed.groupBy("piece", "alone").agg(F.min("k"), F.max("k"), F.sum("n")).orderBy("piece", "alone").collect()
    found: list[KeyRange] = []
    for _, _, lower, upper, n in pieces:
        if found and found[-1].rows + n <= most:
            found[-1] = KeyRange(found[-1].lower, upper, found[-1].rows + n)
        else:
            found.append(KeyRange(lower, upper, n))
    return found


def range_number(key: Column, cuts: Sequence[Any]) -> Column:
    """The number of the range that holds ``key``: how many of the ascending ``cuts`` are not above it; null for null.

    ``cuts`` are the least keys of all ranges but the first, so keys that appear later find a range too.
    """
    if not cuts:
        return F.when(key.isNotNull(), 0)
    return F.when(key.isNotNull(), F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= key)))


def read_by_ranges(rows: DataFrame, key: str, ranges: Sequence[KeyRange]) -> DataFrame:
    """Every row once, read range by range, with ``range_no``; those without a key come last.

    Each range is a scan of its own whose filter reaches the source.
    """
    column = F.col(_q(key))
    cuts = [r.lower for r in ranges[1:]]
    reads = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        bounds = [column.isNotNull()] + ([column >= F.lit(low)] if low is not None else []) + ([column < F.lit(high)] if high is not None else [])
        reads.append(rows.where(reduce(Column.__and__, bounds)))
    reads.append(rows.where(column.isNull()))
    return reduce(DataFrame.unionAll, [part.withColumn("range_no", F.lit(i)) for i, part in enumerate(reads)])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
