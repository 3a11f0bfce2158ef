"""Distinct keys per day as small stored sketches that can be united, intersected and subtracted.

A day's sketch has a bounded size however many keys it stands for.  Any two spans of
days can be compared from the sketches alone, so the change feed is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.functions.time import utc_date

# 2^14 hashes, at most 128 KiB a day: a standard error of 0.8 % of the keys in both spans together.
SKETCH_SIZE = 14


def daily_key_sketches(changes: DataFrame, key: str = "id", at: str = "committed_at") -> DataFrame:
    """``(day, keys)``: one theta sketch of the distinct non-null keys per UTC day."""
    keyed = changes.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    return keyed.groupBy(utc_date(at).alias("day")).agg(F.theta_sketch_agg(key, SKETCH_SIZE).alias("keys"))


def _counts(first: Column, second: Column) -> list[Column]:
    """Keys of the first sketch, those also in the second, and those not in it; a null second one is empty."""
    whole = F.theta_sketch_estimate(first)
    return [
        whole.alias("changed"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection(first, second)), F.lit(0)).alias("changed_again"),
        F.coalesce(F.theta_sketch_estimate(F.theta_difference(first, second)), whole).alias("not_again"),
    ]


def overlap_of_spans(sketches: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """One row: keys changed in the first span of days, and how many of them changed in the second or did not.

    A span is its first and last day, both included, such as ``("2025-01-01", "2025-01-31")``.
    """
    def keys_of(span: tuple[str, str]) -> Column:
        inside = F.col("day").between(F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date"))
        return F.theta_union_agg(F.when(inside, F.col("keys")), SKETCH_SIZE)

    return sketches.agg(keys_of(first).alias("a"), keys_of(second).alias("b")).select(*_counts(F.col("a"), F.col("b")))


def overlap_with_next_month(sketches: DataFrame) -> DataFrame:
    """Per month with changes: keys changed in it, and how many of them changed in the next month or did not."""
    months = sketches.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.theta_union_agg("keys", SKETCH_SIZE).alias("a")
    )
    following = months.select(F.add_months("month", -1).alias("month"), F.col("a").alias("b"))
    return months.join(following, "month", "left").select("month", *_counts(F.col("a"), F.col("b")))
