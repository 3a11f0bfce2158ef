"""Row versions with validity intervals, kept from full snapshots of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.functions.time import utc_instant
from mirrorline.operators import tables as tb

FROM, TO = "valid_from", "valid_to"


def first_history(snapshot: DataFrame, at: Column) -> DataFrame:
    """The history after its first snapshot: every row is a version that is still open."""
    return snapshot.withColumn(FROM, at).withColumn(TO, F.lit(None).cast("timestamp"))


def fold_snapshot(history: DataFrame, snapshot: DataFrame, at: Column, key: str = "id") -> DataFrame:
    """``history`` after one more snapshot, taken at ``at``.

    A row that changed closes its version and opens a new one; a row that is gone closes
    it; a row that is new, or back again, opens one.  Values are compared exactly and null
    equals null, so folding in the same snapshot again changes nothing.  ``key`` is unique
    in a snapshot.  Closed versions are passed on without a shuffle.
    """
    columns = snapshot.columns
    held = history.where(F.col(TO).isNull()).select(F.col(key).alias("_k"), F.struct(*columns, FROM, TO).alias("old"))
    now = snapshot.select(F.col(key).alias("_key"), F.struct(*columns).alias("new"))
    same = reduce(lambda a, b: a & b, [F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")) for c in columns])

    def version(side: str, start: Column, end: Column) -> Column:
        return F.struct(*[F.col(f"{side}.`{c}`").alias(c) for c in columns], start.alias(FROM), end.alias(TO))

    still_open = F.lit(None).cast("timestamp")
    kept = version("old", F.col(f"old.{FROM}"), still_open)
    closed = version("old", F.col(f"old.{FROM}"), at)
    opened = version("new", at, still_open)
    versions = (
        F.when(F.col("old").isNull(), F.array(opened))
        .when(F.col("new").isNull(), F.array(closed))
        .when(same, F.array(kept))
        .otherwise(F.array(closed, opened))
    )
    folded = held.join(now, F.col("_k").eqNullSafe(F.col("_key")), "full").select(F.inline(versions))
    return history.where(F.col(TO).isNotNull()).select(*folded.columns).unionByName(folded)


def add_snapshot(snapshot: DataFrame, namespace: str, name: str, at: str, key: str = "id") -> None:
    """Fold a snapshot into the stored history ``namespace.name``, which the first one creates.

    ``at`` is a UTC time such as ``2025-07-01``.  A snapshot older than the newest one in the
    history raises ``ValueError``, since its versions could no longer be put in order.
    """
    spark = snapshot.sparkSession
    taken = utc_instant(at)
    if not tb.table_exists(spark, namespace, name):
        tb.replace_table(first_history(snapshot, taken), namespace, name)
        return
    history = spark.table(tb.ident(namespace, name))
    if history.agg(F.max(F.greatest(FROM, TO)) > taken).first()[0]:
        raise ValueError(f"{name} already holds a snapshot newer than {at}")
    tb.replace_table(fold_snapshot(history, snapshot, taken, key), namespace, name)


def snapshot_at(history: DataFrame, at: str) -> DataFrame:
    """The rows valid at a UTC time: those of the newest snapshot taken by then."""
    t = utc_instant(at)
    valid = (F.col(FROM) <= t) & (F.col(TO).isNull() | (F.col(TO) > t))
    return history.where(valid).drop(FROM, TO)
