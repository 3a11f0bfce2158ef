"""Structured Streaming jobs over a change feed and a results feed.

All queries keep their progress in a checkpoint folder, so a stopped query
resumes where it left off: file-source offsets and sink commits are recorded
together, and sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that is idempotent per batch id.

* :func:`start_dedupe` passes each change on once.  Instead of keeping every
  change id in streaming state (which grows without bound) or expiring it with
  a watermark (which would drop rows arriving later than the watermark), each
  batch is checked against the sink itself, of which it opens only the commit
  days it touches.
* :func:`start_hourly_counts` counts distinct changes per op in hourly windows
  and emits each window once the watermark closes it; at the end of a bounded
  input, :func:`hourly_counts` adds the windows still open, read from the
  query's state store.  The state holds every change id within the watermark, so
  large feeds need the RocksDB state store.
* :func:`start_results_append` appends a results feed to a table, exactly once.
* :func:`start_replica_apply` keeps a keyed replica current.  Each micro-batch
  is compacted to the latest change per key and appended as a versioned delta;
  the replica is the greatest ``(committed_at, change_id)`` per key over a base
  and its deltas, with deletions kept as tombstones.  A batch never rewrites the
  base; :meth:`ReplicaApplier.compact` does, when the replica's owner schedules it.
  Replays and late arrivals lose to newer versions, and re-running a batch after a
  failure yields the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mirrorline.functions.time import utc_date
from mirrorline.operators import tables as tb
from mirrorline.operators.changes import DEFAULT_ORDER, latest_per_key, split_bad_changes
from mirrorline.operators.lookup import shuffle_partitions

DEFAULT_WATERMARK = "7 days"
# Partition columns of the deduplicated sink.
COMMIT_DAY = "_commit_day"
STREAM_BATCH = "_stream_batch"
# Folder name that Spark gives to a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# A commit day with more rows in a batch than this is written in several files.
ROWS_PER_FILE = 500_000


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``path`` (one subfolder or file per arrival)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def publish_sink(spark: SparkSession, sink_path: str, namespace: str, name: str) -> None:
    """Name a file-sink folder as ``namespace.name``.

    The name is a view over the folder path, so reads go through the sink's
    commit log and never see files of an uncommitted batch.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {tb.ident(namespace, name)} AS SELECT * FROM parquet.`{sink_path}`")


class DedupeWriter:
    """``foreachBatch`` writer that appends each change to a sink only if it is not there yet.

    The sink is partitioned by UTC commit day and by batch id.  A batch is
    deduplicated within itself, then anti-joined with the sink rows of just the
    commit days it touches, so late replays are caught no matter how late they
    arrive and no row is ever dropped for lateness.  Folders of other days are neither
    listed nor read.  A day's rows are brought together before they are written, so the number
    of files follows the days and rows of a batch, not its tasks.  Each batch overwrites only its own ``batch_id`` partitions, so
    re-running a batch after a failure writes the same rows again instead of adding copies.
    """

    def __init__(self, sink_path: str, change_id: str = "change_id", event_time: str = "committed_at"):
        self.sink_path = sink_path
        self.change_id = change_id
        self.event_time = event_time

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = batch.columns
        fresh = batch.dropDuplicates([self.change_id]).withColumn(COMMIT_DAY, utc_date(self.event_time))
        days = dict(batch.groupBy(utc_date(self.event_time)).agg(F.count(F.lit(1))).collect())
        seen = self._existing(spark, list(days), batch_id)
        if seen is not None:
            fresh = fresh.join(seen, self.change_id, "left_anti")
        (
            fresh.select(*columns, COMMIT_DAY, F.lit(batch_id).alias(STREAM_BATCH))
            .repartition(shuffle_partitions(spark), COMMIT_DAY, self._file_of_day(days))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(COMMIT_DAY, STREAM_BATCH)
            .parquet(self.sink_path)
        )

    def _file_of_day(self, days: dict) -> Column:
        """Which of its day's files a row goes to; only crowded days have more than one."""
        number = F.lit(0)
        for day, rows in days.items():
            if rows > ROWS_PER_FILE:
                part = F.pmod(F.xxhash64(self.change_id), F.lit(rows // ROWS_PER_FILE + 1))
                number = F.when(F.col(COMMIT_DAY).eqNullSafe(F.lit(day).cast("date")), part).otherwise(number)
        return number

    def _existing(self, spark: SparkSession, days: list, batch_id: int) -> DataFrame | None:
        if not days:
            return None
        folders = ",".join(sorted(NULL_FOLDER if d is None else d.isoformat() for d in days))
        try:
            sink = spark.read.option("basePath", self.sink_path).parquet(f"{self.sink_path}/{COMMIT_DAY}={{{folders}}}")
        except AnalysisException as exc:
            if _is_missing(exc):
                return None
            raise
        return sink.where(F.col(STREAM_BATCH) != batch_id).select(self.change_id)


def read_deduped(spark: SparkSession, sink_path: str) -> DataFrame:
    """The changes a :class:`DedupeWriter` has passed on, without its partition columns."""
    return spark.read.parquet(sink_path).drop(COMMIT_DAY, STREAM_BATCH)


def start_dedupe(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    change_id: str = "change_id",
    event_time: str = "committed_at",
    available_now: bool = True,
) -> StreamingQuery:
    """Pass each distinct change on once to a Parquet sink, across restarts and however late it arrives."""
    writer = stream.writeStream.foreachBatch(DedupeWriter(sink_path, change_id, event_time))
    return _start(writer, checkpoint, available_now)


def start_hourly_counts(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    change_id: str = "change_id",
    event_time: str = "committed_at",
    op: str = "op",
    watermark: str = DEFAULT_WATERMARK,
    available_now: bool = True,
) -> StreamingQuery:
    """Count distinct changes per op in aligned one-hour windows; each closed window is written once."""
    deduped = stream.withWatermark(event_time, watermark).dropDuplicates([change_id, event_time])
    counts = deduped.groupBy(F.window(event_time, "1 hour").alias("window"), op).agg(
        F.count(F.lit(1)).alias("changes")
    )
    out = counts.select(F.col("window.start").alias("window_start"), op, "changes")
    writer = out.writeStream.format("parquet").option("path", sink_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation state of a stopped hourly-count query."""
    meta = spark.read.format("state-metadata").load(checkpoint).collect()
    for row in meta:
        state = spark.read.format("statestore").option("operatorId", row["operatorId"]).load(checkpoint)
        key_fields = state.schema["key"].dataType.fieldNames()
        if "window" in key_fields:
            count_field = state.schema["value"].dataType.fieldNames()[0]
            return state.select(
                F.col("key.window.start").alias("window_start"),
                F.col("key.op").alias("op"),
                F.col(f"value.{count_field}").cast("bigint").alias("changes"),
            )
    raise ValueError(f"no windowed aggregation state under {checkpoint}")


def hourly_counts(spark: SparkSession, sink_path: str, checkpoint: str) -> DataFrame:
    """Final hourly counts once the input has ended: closed windows from the sink plus open ones."""
    closed = spark.read.parquet(sink_path).select("window_start", "op", "changes")
    return closed.unionByName(open_windows(spark, checkpoint))


def start_results_append(
    stream: DataFrame, target_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every input row to a Parquet table folder, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").option("path", target_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


class ReplicaApplier:
    """``foreachBatch`` writer that keeps a keyed replica current, merging on read.

    Every key's row carries the version ``(committed_at, change_id)`` of the
    change that set it and a deletion flag (a tombstone, so an older change
    arriving after a delete cannot bring the key back).  A micro-batch is
    compacted to its latest change per key and *appended* as a delta, so the
    work per batch follows the batch size, not the replica size.  The replica
    is the greatest version per key over the current base and the deltas since.
    Deltas go to folders named by batch id, so re-running a batch after a
    failure rewrites the same files.

    Reading slows as deltas pile up.  Call :meth:`compact` now and then, from any
    session and also while the stream runs, to fold them into a new base.

    ``namespace.<name>__state`` shows the resolved rows with versions and
    tombstones; ``namespace.<name>`` the live rows.  Quarantined rows are
    written per batch under the namespace's ``_quarantine`` folder.
    """

    def __init__(
        self,
        namespace: str,
        name: str,
        columns: Sequence[str],
        change_schema: T.StructType,
        key: str = "id",
        op: str = "op",
        order: Sequence[str] = DEFAULT_ORDER,
    ):
        self.namespace = namespace
        self.name = name
        self.columns = list(columns)
        self.key = key
        self.op = op
        self.order = list(order)
        self.version_type = T.StructType([T.StructField(c, change_schema[c].dataType) for c in self.order])

    @property
    def state_name(self) -> str:
        return f"{self.name}__state"

    def initialize(self, snapshot: DataFrame) -> None:
        """Make the snapshot the first base (no version: any change wins) unless a base exists."""
        spark = snapshot.sparkSession
        if tb.table_exists(spark, self.namespace, self.state_name):
            return
        version = F.lit(None).cast(self.version_type)
        base = snapshot.select(*self.columns).withColumn("_version", version).withColumn("_deleted", F.lit(False))
        self._add_base(base, through=-1)
        # An empty delta, so that the published view always finds the folder.
        self._write_delta(base.limit(0), batch_id=-1)
        self._publish(spark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_bad_changes(batch, key=self.key, op=self.op)
        ns_dir = tb.namespace_location(batch.sparkSession, self.namespace)
        bad.dropDuplicates(["change_id"]).write.mode("overwrite").parquet(
            f"{ns_dir}/_quarantine/{self.name}/batch={batch_id}"
        )
        # Replays are identical rows; compaction keeps one row per key either way.
        latest = latest_per_key(valid.select(self.op, *self.order, *self.columns), [self.key], self.order)
        delta = latest.select(
            *self.columns,
            F.struct(*self.order).alias("_version"),
            (F.col(self.op) == F.lit("D")).alias("_deleted"),
        )
        # The published view reads the folder of deltas, so it shows this one from here on.
        self._write_delta(delta, batch_id)

    def compact(self, spark: SparkSession) -> int:
        """Fold the deltas into a new base; return the id of the last batch it covers.

        The newest delta is left out, since its batch may still be running or be run
        again after a failure.  Older files stay, for readers that still use them.
        """
        _, through = self._current_base(spark)
        newest = spark.read.parquet(f"{self._root(spark)}/delta").agg(F.max("batch")).collect()[0][0]
        last = through if newest is None else max(through, int(newest) - 1)
        if last > through:
            rows = spark.sql(self._resolved_sql(spark, up_to=last)).select(*self._state_columns)
            self._add_base(rows, through=last)
            self._publish(spark)
        return last

    @property
    def _state_columns(self) -> list[str]:
        return [*self.columns, "_version", "_deleted"]

    def _root(self, spark: SparkSession) -> str:
        return f"{tb.namespace_location(spark, self.namespace)}/_state/{self.name}"

    def _write_delta(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self._root(rows.sparkSession)}/delta/batch={batch_id}")

    def _add_base(self, rows: DataFrame, through: int) -> None:
        """Write a base, and only then note it as complete."""
        spark = rows.sparkSession
        path = f"{self._root(spark)}/base/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        note = spark.createDataFrame([(through, path)], "through bigint, path string")
        note.coalesce(1).write.mode("append").parquet(f"{self._root(spark)}/bases")

    def _current_base(self, spark: SparkSession) -> tuple[str, int]:
        """Folder of the newest complete base and the last batch it covers."""
        notes = spark.read.parquet(f"{self._root(spark)}/bases")
        row = notes.orderBy(F.desc("through"), "path").limit(1).collect()[0]
        return row["path"], row["through"]

    def _resolved_sql(self, spark: SparkSession, up_to: int | None = None) -> str:
        """Query for the greatest version per key over the base and later deltas (base rows have no version)."""
        base, through = self._current_base(spark)
        cols = ", ".join(f"`{c}`" for c in self._state_columns)
        until = "" if up_to is None else f" AND batch <= {up_to}"
        union = (
            f"SELECT {cols} FROM parquet.`{base}` UNION ALL "
            f"SELECT {cols} FROM parquet.`{self._root(spark)}/delta` WHERE batch > {through}{until}"
        )
        rest = [c for c in self._state_columns if c not in (self.key, "_version")]
        packed = ", ".join(["'_version', `_version`"] + [f"'{c}', `{c}`" for c in rest])
        picked = ", ".join(f"_m.`{c}` AS `{c}`" for c in ["_version", *rest])
        return (
            f"SELECT `{self.key}`, {picked} FROM ("
            f"SELECT `{self.key}`, max(named_struct({packed})) AS _m FROM ({union}) GROUP BY `{self.key}`)"
        )

    def _publish(self, spark: SparkSession) -> None:
        state = tb.ident(self.namespace, self.state_name)
        spark.sql(f"CREATE OR REPLACE VIEW {state} AS {self._resolved_sql(spark)}")
        live = ", ".join(f"`{c}`" for c in self.columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW {tb.ident(self.namespace, self.name)} AS "
            f"SELECT {live} FROM {state} WHERE NOT `_deleted`"
        )


def _is_missing(exc: AnalysisException) -> bool:
    return exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def start_replica_apply(
    stream: DataFrame, applier: ReplicaApplier, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``applier`` on every micro-batch of a change stream."""
    writer = stream.writeStream.foreachBatch(applier)
    return _start(writer, checkpoint, available_now)
