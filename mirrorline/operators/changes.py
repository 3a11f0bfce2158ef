"""Change-feed operators: replay removal, quarantine, compaction, application, history.

A change feed is a table of row images keyed by a business key (``id``), each
change carrying an operation (``I``/``U``/``D``), a commit instant and a commit
sequence number (``change_id``).  Delivery is at-least-once and out of order,
so every operator here orders changes by ``(committed_at, change_id)`` and
never by arrival.

Hot keys are expected (a control record may receive a large share of all
changes).  Compaction therefore uses a hash aggregate with map-side partial
aggregation, which collapses a hot key inside each input partition before the
shuffle, rather than a window that would send every change of the hot key to
one task.  Per-key sequences (history) are range-partitioned on the key *and*
the ordering columns, so one key's changes can span several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorline.workspace import cut_lineage

DEFAULT_ORDER = ("committed_at", "change_id")
VALID_OPS = ("I", "U", "D")


def drop_replays(changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """One row per change: replays share ``change_id`` and are identical, so any copy serves."""
    return changes.dropDuplicates([change_id])


def split_bad_changes(
    changes: DataFrame,
    key: str = "id",
    op: str = "op",
    change_id: str = "change_id",
    ops: Sequence[str] = VALID_OPS,
) -> tuple[DataFrame, DataFrame]:
    """Split a change feed into ``(valid, bad)``.

    A change is bad when its key is null (reason ``null_key``) or its operation
    is not one of ``ops`` (reason ``unknown_op``); a null key takes precedence.
    ``bad`` holds every input column plus ``reason``.
    """
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(~F.coalesce(F.col(op).isin(*ops), F.lit(False)), F.lit("unknown_op"))
    )
    tagged = changes.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def quarantine_changes(
    changes: DataFrame, namespace: str, name: str = "quarantine", change_id: str = "change_id", **split_args
) -> DataFrame:
    """Write unusable changes (one row per change, with the reason) to ``namespace.name``; return the valid ones.

    Only the bad rows, a small share of the feed, are deduplicated and written;
    the valid rows are passed on lazily (replays included), so the next step
    reads the feed once more instead of a full copy being stored.
    """
    from mirrorline.operators import tables as tb

    valid, bad = split_bad_changes(changes, change_id=change_id, **split_args)
    tb.replace_table(drop_replays(bad, change_id), namespace, name)
    return valid


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The whole row of the latest change per key, latest meaning greatest ``order`` tuple.

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic.  Runs as one aggregate over a struct of the row: partial
    aggregation reduces a hot key to one row per input partition before the
    shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_latest")
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(*[F.col(f"_latest.{c}").alias(c) if c not in keys else F.col(c) for c in df.columns])


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str = "id",
    op: str = "op",
    order: Sequence[str] = DEFAULT_ORDER,
) -> DataFrame:
    """Bring a keyed snapshot up to date with a (valid, replay-free) change feed.

    For each key only its latest change counts: ``D`` removes the key, ``I`` or
    ``U`` sets the row to the change's after-image, nulls included, whether or
    not the key was in the snapshot.  Keys without changes keep their snapshot
    row.  The output has the snapshot's columns, which the changes must carry.
    Applying the same feed again gives the same result.
    """
    cols = snapshot.columns
    latest = latest_per_key(changes.select(key, op, *order, *[c for c in cols if c != key]), [key], order)
    s = snapshot.select(*[F.col(c).alias(f"s_{i}") for i, c in enumerate(cols)])
    c = latest.select(F.col(op).alias("_op"), *[F.col(x).alias(f"c_{i}") for i, x in enumerate(cols)])
    ki = cols.index(key)
    joined = s.join(c, F.col(f"s_{ki}") == F.col(f"c_{ki}"), "full")
    changed = F.col("_op").isNotNull()
    out = joined.where(~changed | (F.col("_op") != F.lit("D")))
    return out.select(
        *[F.when(changed, F.col(f"c_{i}")).otherwise(F.col(f"s_{i}")).alias(x) for i, x in enumerate(cols)]
    )


def history(
    changes: DataFrame,
    key: str = "id",
    order: Sequence[str] = DEFAULT_ORDER,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``valid_to``: the first ordering column of the key's next change (null for the last).

    The next change is found on data range-partitioned by ``(key, *order)``, so
    a key with very many changes is spread over several tasks; the one change
    per partition boundary whose successor lies in the next partition is
    resolved with a join against the first row of every partition (one row per
    partition, a bounded broadcast).
    """
    spark = changes.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first_order = order[0]
    # Materialised once so both uses below see the same partition numbers.
    ranged = cut_lineage(changes.repartitionByRange(n, key, *order).withColumn("_pid", F.spark_partition_id()))
    within = Window.partitionBy("_pid").orderBy(*[F.col(c) for c in (key, *order)])
    with_next = ranged.withColumn("_nk", F.lead(key).over(within)).withColumn(
        "_nv", F.lead(first_order).over(within)
    ).withColumn("_last", F.lead(F.lit(1)).over(within).isNull())
    firsts = ranged.groupBy("_pid").agg(F.min(F.struct(key, *order)).alias("_first"))
    following = firsts.select(
        "_pid", F.lead("_first").over(Window.orderBy("_pid")).alias("_following")
    )
    joined = with_next.join(F.broadcast(following), "_pid", "left")
    valid_to = (
        F.when(~F.col("_last"), F.when(F.col("_nk") == F.col(key), F.col("_nv")))
        .when(F.col(f"_following.{key}") == F.col(key), F.col(f"_following.{first_order}"))
    )
    return joined.withColumn("valid_to", valid_to).drop("_pid", "_nk", "_nv", "_last", "_following")
