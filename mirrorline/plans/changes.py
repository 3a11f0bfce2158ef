"""Jobs over the specimen change feed (``specimen_changes``) and its replica.

The feed is at-least-once (replays repeat a ``change_id``), arrives out of
commit order, and a few rows lack a key.  Jobs that apply changes quarantine
unusable rows, drop replays, and order changes by ``(committed_at, change_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorline.functions.time import seconds_between, utc_date, utc_instant
from mirrorline.operators import changes as ch
from mirrorline.operators import merge, overlap
from mirrorline.operators import tables as tb
from mirrorline.sources.files import read_table
from mirrorline.workspace import new_namespace

IMAGE_COLUMNS = ["id", "accession", "site_id", "status", "assay_code", "volume_ml", "notes", "updated_at"]
CHANGE_COLUMNS = [
    "change_id", "batch_id", "op", "committed_at", "received_at", "id", "accession", "site_id",
    "status", "assay_code", "volume_ml", "notes", "updated_at",
]
AS_OF = "2025-07-01 00:00:00"
LATE_SECONDS = 3600


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimen_changes").select(*CHANGE_COLUMNS)


def _keyed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay-free changes with a non-null key."""
    return ch.drop_replays(_changes(spark, data_dir).where(F.col("id").isNotNull()))


def drop_change_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct change, null keys included."""
    return ch.drop_replays(_changes(spark, data_dir))


DROP_CHANGE_REPLAYS_SQL = "SELECT DISTINCT * FROM specimen_changes"


def quarantine_bad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable changes, with a reason, to a quarantine table and return it.

    The valid changes come back from the same call as a lazy DataFrame, ready
    for the apply step; they are not copied anywhere.
    """
    ns = new_namespace(spark, "change_quarantine")
    ch.quarantine_changes(_changes(spark, data_dir), ns)
    return spark.table(tb.ident(ns, "quarantine")).select("change_id", "reason")


QUARANTINE_BAD_CHANGES_SQL = """
SELECT DISTINCT change_id,
  CASE WHEN id IS NULL THEN 'null_key' ELSE 'unknown_op' END AS reason
FROM specimen_changes
WHERE id IS NULL OR op IS NULL OR op NOT IN ('I', 'U', 'D')
"""


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest change row of each key, whatever its operation."""
    return ch.latest_per_key(_changes(spark, data_dir).where(F.col("id").isNotNull()), ["id"])


LATEST_CHANGE_PER_KEY_SQL = """
SELECT DISTINCT * FROM specimen_changes WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC, change_id DESC) = 1
"""


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with at least two distinct changes: a direct merge of the raw feed would be ambiguous."""
    counts = _keyed_changes(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    return counts.where(F.col("changes") >= 2)


DUPLICATE_SOURCE_KEYS_SQL = """
SELECT id, count(DISTINCT change_id) AS changes FROM specimen_changes
WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT change_id) >= 2
"""


def _apply(spark: SparkSession, data_dir: str, as_of: str | None = None, namespace: str | None = None) -> DataFrame:
    """The specimen replica after applying the change feed (up to ``as_of`` when given).

    Replays are identical rows, so taking the latest change per id drops them too.  The bad side is a
    pushed-down filter over a tiny share of the feed (written to a quarantine
    table when a ``namespace`` is given), so the full feed is shuffled once,
    for the valid changes only.
    """
    snapshot = read_table(spark, data_dir, "specimen").select(*IMAGE_COLUMNS)
    changes = _changes(spark, data_dir)
    if as_of is not None:
        changes = changes.where(F.col("committed_at") <= utc_instant(as_of))
    if namespace is not None:
        valid = ch.quarantine_changes(changes, namespace)
    else:
        valid, _ = ch.split_bad_changes(changes)
    return ch.apply_changes(snapshot, valid)


def apply_specimen_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole change feed to a specimen replica and read the replica back.

    Unusable rows go to a quarantine table in the same namespace.
    """
    ns = new_namespace(spark, "specimen_replica")
    tb.replace_table(_apply(spark, data_dir, namespace=ns), ns, "specimen")
    return spark.table(tb.ident(ns, "specimen"))


_APPLY_SQL_TEMPLATE = """
WITH c AS (
  SELECT DISTINCT * FROM specimen_changes WHERE id IS NOT NULL {where}),
latest AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC, change_id DESC) = 1)
SELECT s.id, s.accession, s.site_id, s.status, s.assay_code, s.volume_ml, s.notes, s.updated_at
FROM specimen s WHERE s.id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, accession, site_id, status, assay_code, volume_ml, notes, updated_at
FROM latest WHERE op IN ('I', 'U')
"""

APPLY_SPECIMEN_CHANGES_SQL = _APPLY_SQL_TEMPLATE.format(where="")


def specimen_at(spark: SparkSession, data_dir: str, at: str) -> DataFrame:
    """The replica as it stood at a UTC time: snapshot plus changes committed by then."""
    return _apply(spark, data_dir, as_of=at)


def specimen_at_sql(at: str) -> str:
    """The result of :func:`specimen_at` in SQL."""
    return _APPLY_SQL_TEMPLATE.format(where=f"AND committed_at <= TIMESTAMPTZ '{at}+00'")


def specimen_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica as it stood at 2025-07-01 00:00 UTC."""
    return specimen_at(spark, data_dir, AS_OF)


SPECIMEN_AS_OF_SQL = specimen_at_sql(AS_OF)


def specimen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history: each change valid from its commit until the key's next commit."""
    changes = _keyed_changes(spark, data_dir).select("id", "change_id", "committed_at", "op", "status")
    with_next = ch.history(changes, key="id")
    return with_next.select(
        "id",
        "change_id",
        F.col("committed_at").alias("valid_from"),
        "valid_to",
        (F.col("op") == F.lit("D")).alias("is_deleted"),
        "status",
    )


SPECIMEN_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT id, change_id, committed_at, op, status FROM specimen_changes WHERE id IS NOT NULL)
SELECT id, change_id, committed_at AS valid_from,
  lead(committed_at) OVER (PARTITION BY id ORDER BY committed_at, change_id) AS valid_to,
  op = 'D' AS is_deleted, status
FROM c
"""


def _lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_change_replays(spark, data_dir).withColumn(
        "lag_seconds", seconds_between("committed_at", "received_at")
    )


def change_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC commit day: changes, changes over an hour late, and the greatest lag."""
    lagged = _lagged(spark, data_dir)
    return lagged.groupBy(utc_date("committed_at").alias("commit_date")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("lag_seconds") > LATE_SECONDS, F.lit(1))).alias("late_changes"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


CHANGE_LAG_BY_DAY_SQL = """
WITH c AS (SELECT DISTINCT change_id, committed_at,
             epoch_us(received_at) / 1e6 - epoch_us(committed_at) / 1e6 AS lag FROM specimen_changes)
SELECT CAST(committed_at AS DATE) AS commit_date, count(*) AS changes,
       count(*) FILTER (WHERE lag > 3600) AS late_changes, max(lag) AS max_lag_seconds
FROM c GROUP BY 1
"""


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived more than an hour after their commit, with the lag."""
    lagged = _lagged(spark, data_dir)
    return lagged.where(F.col("lag_seconds") > LATE_SECONDS).select("change_id", "id", "lag_seconds")


LATE_CHANGE_REPORT_SQL = """
SELECT DISTINCT change_id, id, epoch_us(received_at) / 1e6 - epoch_us(committed_at) / 1e6 AS lag_seconds
FROM specimen_changes WHERE epoch_us(received_at) - epoch_us(committed_at) > CAST(3600000000 AS BIGINT)
"""


def change_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes per operation in aligned one-hour windows of commit time."""
    deduped = drop_change_replays(spark, data_dir)
    counted = deduped.groupBy(F.window("committed_at", "1 hour").alias("w"), "op").agg(
        F.count(F.lit(1)).alias("changes")
    )
    return counted.select(F.col("w.start").alias("window_start"), "op", "changes")


CHANGE_VOLUME_HOURLY_SQL = """
SELECT date_trunc('hour', committed_at) AS window_start, op, count(DISTINCT change_id) AS changes
FROM specimen_changes GROUP BY 1, 2
"""


def top_changed_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most changed keys; ties go to the smaller key."""
    counts = _keyed_changes(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.desc("changes"), F.asc("id")).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("id"))))
    return ranked.select("rank", "id", "changes")


TOP_CHANGED_SPECIMENS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, id) AS INTEGER) AS rank, id, changes
FROM (SELECT id, count(DISTINCT change_id) AS changes FROM specimen_changes WHERE id IS NOT NULL GROUP BY id)
ORDER BY changes DESC, id LIMIT 10
"""


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival lag per operation.

    ``percentile_approx`` keeps a mergeable sketch per group, so the job is one
    partially aggregated pass; accuracy 10,000 bounds the rank error at n/10,000.
    """
    lagged = _lagged(spark, data_dir)
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], 10_000)
    agg = lagged.groupBy("op").agg(q.alias("q"))
    return agg.select(
        "op",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_heavy_hitter_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding at least 1% of all distinct changes, with their counts.

    Counts come from one partially aggregated pass, so a hot key is summed
    inside each input partition before the shuffle.  The total is a scalar
    subquery; the threshold keeps every key at or above 1% and none below it.
    """
    keyed = _keyed_changes(spark, data_dir)
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("approx_changes"))
    return counts.where(F.col("approx_changes") >= F.lit(0.01) * total)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest insert/update per key into the specimen replica (deletes not applied)."""
    target = read_table(spark, data_dir, "specimen").select(*IMAGE_COLUMNS)
    return merge.upsert(target, _upsert_source(spark, data_dir), ["id"])


def _upsert_source(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = ch.latest_per_key(_changes(spark, data_dir).where(F.col("id").isNotNull()), ["id"])
    return latest.where(F.col("op").isin("I", "U")).select(*IMAGE_COLUMNS)


_UPSERT_SOURCE_SQL = """
src AS (
  SELECT * FROM (SELECT DISTINCT * FROM specimen_changes WHERE id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC, change_id DESC) = 1)
"""

UPSERT_BY_KEY_SQL = f"""
WITH {_UPSERT_SOURCE_SQL}
SELECT s.id, s.accession, s.site_id, s.status, s.assay_code, s.volume_ml, s.notes, s.updated_at
FROM specimen s WHERE s.id NOT IN (SELECT id FROM src WHERE op IN ('I', 'U'))
UNION ALL
SELECT id, accession, site_id, status, assay_code, volume_ml, notes, updated_at FROM src WHERE op IN ('I', 'U')
"""


def update_matched_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest insert/update per key to existing specimen rows only."""
    target = read_table(spark, data_dir, "specimen").select(*IMAGE_COLUMNS)
    return merge.update_matched(target, _upsert_source(spark, data_dir), ["id"])


UPDATE_MATCHED_ONLY_SQL = f"""
WITH {_UPSERT_SOURCE_SQL}
SELECT s.id, s.accession, s.site_id, s.status, s.assay_code, s.volume_ml, s.notes, s.updated_at
FROM specimen s WHERE s.id NOT IN (SELECT id FROM src WHERE op IN ('I', 'U'))
UNION ALL
SELECT c.id, c.accession, c.site_id, c.status, c.assay_code, c.volume_ml, c.notes, c.updated_at
FROM src c JOIN specimen s ON s.id = c.id WHERE c.op IN ('I', 'U')
"""


def row_diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between the specimen snapshot and the applied replica."""
    old = read_table(spark, data_dir, "specimen").select(*IMAGE_COLUMNS)
    new = _apply(spark, data_dir)
    return diff_by_key(old, new, "id")


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``(key, change)`` for keys only in ``new`` (added), only in ``old`` (removed), or differing."""
    cols = [c for c in old.columns if c != key]
    o = old.select(F.col(key), F.struct(*cols).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(F.col(key), F.struct(*cols).alias("_new"), F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed"))
    )
    return j.select(key, change.alias("change")).where(F.col("change").isNotNull())


ROW_DIFF_SNAPSHOTS_SQL = f"""
WITH new AS ({APPLY_SPECIMEN_CHANGES_SQL}),
old AS (SELECT id, accession, site_id, status, assay_code, volume_ml, notes, updated_at FROM specimen)
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.accession IS DISTINCT FROM n.accession OR o.site_id IS DISTINCT FROM n.site_id
   OR o.status IS DISTINCT FROM n.status OR o.assay_code IS DISTINCT FROM n.assay_code
   OR o.volume_ml IS DISTINCT FROM n.volume_ml OR o.notes IS DISTINCT FROM n.notes
   OR o.updated_at IS DISTINCT FROM n.updated_at
"""


def change_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: distinct changes by op, replays, keyless rows, and the commit span.

    A batch whose replays or keyless rows jump, or whose commit span widens,
    points at a problem in the capture process before it reaches the replica.
    """
    raw = _changes(spark, data_dir)
    per_change = raw.groupBy("batch_id", "change_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("op").alias("op"), F.first("id").alias("id"),
        F.first("committed_at").alias("committed_at"),
    )
    return per_change.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "I", 1)).alias("inserts"),
        F.count(F.when(F.col("op") == "U", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "D", 1)).alias("deletes"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("replayed_rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("keyless_changes"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
    )


CHANGE_BATCH_SUMMARY_SQL = """
WITH c AS (SELECT batch_id, change_id, count(*) AS copies, any_value(op) AS op, any_value(id) AS id,
                  any_value(committed_at) AS committed_at
           FROM specimen_changes GROUP BY batch_id, change_id)
SELECT batch_id, count(*) AS changes,
  count(*) FILTER (WHERE op = 'I') AS inserts, count(*) FILTER (WHERE op = 'U') AS updates,
  count(*) FILTER (WHERE op = 'D') AS deletes, sum(copies) - count(*) AS replayed_rows,
  count(*) FILTER (WHERE id IS NULL) AS keyless_changes,
  min(committed_at) AS first_commit, max(committed_at) AS last_commit
FROM c GROUP BY batch_id
"""


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours specimens spend in each status, from the versioned change history.

    Each closed interval of the history (a change followed by a later change of
    the same specimen) counts for the status its change set, with status text
    trimmed and lower-cased; deletions and the still-open last interval are left out.
    """
    hist = specimen_history(spark, data_dir).where(~F.col("is_deleted") & F.col("valid_to").isNotNull())
    hours = seconds_between("valid_from", "valid_to") / F.lit(3600.0)
    return hist.groupBy(F.lower(F.trim(F.col("status"))).alias("status")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


STATUS_DWELL_TIMES_SQL = f"""
WITH h AS ({SPECIMEN_HISTORY_SQL})
SELECT lower(trim(status)) AS status, count(*) AS intervals,
  avg((epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6) AS avg_hours,
  max((epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6) AS max_hours
FROM h WHERE NOT is_deleted AND valid_to IS NOT NULL GROUP BY 1
"""


def changed_specimen_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens changed per month, and how many of them changed again in the next month or did not.

    The feed is read once, into one stored sketch per day; the counts come from the
    sketches alone and are within a few percent of the exact ones.
    """
    ns = new_namespace(spark, "change_sketches")
    tb.replace_table(overlap.daily_key_sketches(read_table(spark, data_dir, "specimen_changes")), ns, "changed_by_day")
    return overlap.overlap_with_next_month(spark.table(tb.ident(ns, "changed_by_day")))
