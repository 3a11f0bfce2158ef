"""As-of join: give each fact the version of its entity that was valid at the fact's time.

Facts and versions are put on one time line per key and read in order.  A key's
time line is cut into fixed buckets, so a key with a large share of the facts
(a control specimen measured in every run) is spread over as many tasks as it
has buckets; the version valid at a bucket's start is carried into it as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def _bucket(time: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / F.lit(seconds)).cast("bigint")


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_time: str,
    version_key: str,
    order: Sequence[str],
    bucket_seconds: int = HOUR,
    version_column: str = "version",
) -> DataFrame:
    """Every row of ``facts`` with a struct ``version_column`` of the version valid at ``fact_time``.

    ``order`` names the columns that order versions, the first being the time
    from which a version holds.  The valid version is the greatest one of the
    same key that starts at or before the fact; the struct holds ``order`` and then the
    other columns of ``versions``.  It is null if there is none, or if the
    fact's key or time is null.  Repeated versions do not multiply facts.
    """
    start = order[0]
    usable = versions.where(F.col(version_key).isNotNull() & F.col(start).isNotNull())
    rest = [c for c in versions.columns if c not in order]
    line = usable.select(
        F.col(version_key).alias("_key"),
        _bucket(start, bucket_seconds).alias("_bucket"),
        F.col(start).alias("_at"),
        F.struct(*order, *rest).alias("_version"),
    )
    fact_line = facts.select(
        F.col(fact_key).alias("_key"),
        _bucket(fact_time, bucket_seconds).alias("_bucket"),
        F.col(fact_time).alias("_at"),
        F.struct(*[F.col(f"`{c}`") for c in facts.columns]).alias("_fact"),
    )
    # One row per key and bucket in use: what the earlier buckets hand over.
    ends = line.groupBy("_key", "_bucket").agg(F.max("_version").alias("_last"))
    used = fact_line.where(F.col("_key").isNotNull() & F.col("_at").isNotNull()).select("_key", "_bucket").distinct()
    per_bucket = ends.unionByName(used, allowMissingColumns=True).groupBy("_key", "_bucket").agg(
        F.max("_last").alias("_last")
    )
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_key", "_bucket", F.max("_last").over(earlier).alias("_version")).where(
        F.col("_version").isNotNull()
    )
    events = (
        line.withColumn("_rank", F.lit(1))
        .unionByName(carried.withColumn("_rank", F.lit(0)), allowMissingColumns=True)
        .unionByName(fact_line.withColumn("_rank", F.lit(2)), allowMissingColumns=True)
    )
    # Carried versions have no time and sort first; a version sorts before facts of the same instant.
    so_far = Window.partitionBy("_key", "_bucket").orderBy(F.asc_nulls_first("_at"), "_rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valid = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.max("_version").over(so_far))
    return events.withColumn("_valid", valid).where(F.col("_rank") == 2).select(
        "_fact.*", F.col("_valid").alias(version_column)
    )
