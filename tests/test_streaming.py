"""Streaming jobs on small made-up change files, stopped and restarted part way."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mirrorline.operators import tables as tb
from mirrorline.streaming import changes as st
from mirrorline.workspace import new_namespace, new_run_dir

SCHEMA = (
    "change_id long, batch_id long, op string, committed_at timestamp, received_at timestamp, id long, "
    "accession string, site_id int, status string, assay_code string, volume_ml double, notes string, "
    "updated_at timestamp"
)
IMAGE = ["id", "accession", "site_id", "status", "assay_code", "volume_ml", "notes", "updated_at"]
T0 = datetime(2025, 3, 1, 10, 0, 0)


def change(cid, op, minutes, key, status, arrive_after=1):
    at = T0 + timedelta(minutes=minutes)
    image = (f"A{key}", 1, status, "P", 1.0, None, at) if op != "D" else (None,) * 7
    return (cid, 0, op, at, at + timedelta(minutes=arrive_after), key, *image)


# Made-up feed in arrival order: a replay, a late older change, a delete that an
# older update must not undo, a null key, and changes spread over three hours.
ARRIVALS = [
    [change(1, "U", 0, 1, "a"), change(2, "U", 5, 2, "b"), change(3, "I", 65, 50, "new")],
    [change(5, "U", 70, 1, "latest"), change(2, "U", 5, 2, "b"), change(6, "D", 80, 2, None)],
    [change(4, "U", 30, 1, "older-arrives-late", arrive_after=120), change(7, "U", 40, 2, "stale")],
    [change(8, "U", 130, None, "no-key"), change(9, "U", 150, 3, "c")],
]
SNAPSHOT = [(k, f"A{k}", 1, "orig", "P", 1.0, None, T0) for k in (1, 2, 3, 4)]


def _release(spark, inbox, i):
    spark.createDataFrame(ARRIVALS[i], SCHEMA).coalesce(1).write.parquet(f"{inbox}/part-{i:04d}")


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.mark.parametrize("compacted", [False, True])
def test_replica_stream_survives_restart_and_late_changes(spark, compacted):
    root = new_run_dir(spark, "stream-test")
    inbox, ckpt = f"{root}/inbox", f"{root}/ckpt"
    ns = new_namespace(spark, "stream_test")
    schema = spark.createDataFrame([], SCHEMA).schema
    applier = st.ReplicaApplier(ns, "specimen", IMAGE, schema)
    applier.initialize(spark.createDataFrame(SNAPSHOT, spark.createDataFrame([], SCHEMA).select(*IMAGE).schema))
    for i in range(2):
        _release(spark, inbox, i)
    _run(st.start_replica_apply(st.file_stream(spark, f"{inbox}/*", schema, 1), applier, ckpt))
    if compacted:
        # The newest batch may be run again after a failure, so it is not folded in yet.
        assert applier.compact(spark) == 0
        assert applier.compact(spark) == 0
    for i in range(2, 4):
        _release(spark, inbox, i)
    _run(st.start_replica_apply(st.file_stream(spark, f"{inbox}/*", schema, 1), applier, ckpt))
    if compacted:
        assert applier.compact(spark) == 2
    got = {r["id"]: r["status"] for r in spark.table(tb.ident(ns, "specimen")).collect()}
    assert got == {1: "latest", 3: "c", 4: "orig", 50: "new"}
    state = {r["id"]: r["_deleted"] for r in spark.table(tb.ident(ns, "specimen__state")).collect()}
    assert state[2] is True  # the delete is kept as a tombstone


def test_dedupe_batch_opens_only_its_own_days(spark):
    sink = f"{new_run_dir(spark, 'dedupe-days')}/out"
    writer = st.DedupeWriter(sink)
    # Made-up changes on two days, and one without a commit time.
    schema = "change_id long, committed_at timestamp"
    first = [(1, T0), (2, T0 + timedelta(days=1)), (3, None)]
    writer(spark.createDataFrame(first, schema), 0)
    seen = writer._existing(spark, [T0.date()], 1)
    assert len(seen.inputFiles()) == 1 and [r[0] for r in seen.collect()] == [1]
    assert writer._existing(spark, [T0.date() - timedelta(days=9)], 1) is None
    writer(spark.createDataFrame([*first, (4, None)], schema), 1)
    writer(spark.createDataFrame([*first, (4, None)], schema), 1)  # the same batch, run again
    assert sorted(r["change_id"] for r in st.read_deduped(spark, sink).collect()) == [1, 2, 3, 4]


def test_dedupe_writes_a_file_per_day_and_more_for_crowded_days(spark, monkeypatch):
    monkeypatch.setattr(st, "ROWS_PER_FILE", 50, raising=False)
    # Made-up changes: 20 on each of ten days, and 200 on another.
    rows = [(i, T0 + timedelta(days=i % 10)) for i in range(200)] + [(i, T0 - timedelta(days=1)) for i in range(200, 400)]
    sink = f"{new_run_dir(spark, 'dedupe-files')}/out"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        st.DedupeWriter(sink)(spark.createDataFrame(rows, "change_id long, committed_at timestamp"), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = st.read_deduped(spark, sink)
    files = [f.split(f"{st.COMMIT_DAY}=")[1][:10] for f in written.inputFiles()]
    crowded = files.count("2025-02-28")
    assert len(files) - crowded == 10 and 1 < crowded <= 5
    assert sorted(r["change_id"] for r in written.collect()) == list(range(400))


def test_dedupe_stream_emits_each_change_once(spark):
    root = new_run_dir(spark, "dedupe-test")
    inbox, sink, ckpt = f"{root}/inbox", f"{root}/out", f"{root}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    _release(spark, inbox, 0)
    _release(spark, inbox, 1)
    _run(st.start_dedupe(st.file_stream(spark, f"{inbox}/*", schema), sink, ckpt))
    _release(spark, inbox, 2)
    _release(spark, inbox, 3)
    _run(st.start_dedupe(st.file_stream(spark, f"{inbox}/*", schema), sink, ckpt))
    ids = [r["change_id"] for r in st.read_deduped(spark, sink).collect()]
    assert sorted(ids) == list(range(1, 10))


def test_hourly_counts_include_windows_still_open(spark):
    root = new_run_dir(spark, "hourly-test")
    inbox, sink, ckpt = f"{root}/inbox", f"{root}/out", f"{root}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    for i in range(4):
        _release(spark, inbox, i)
    _run(st.start_hourly_counts(st.file_stream(spark, f"{inbox}/*", schema, 1), sink, ckpt))
    got = {(r["window_start"], r["op"]): r["changes"] for r in st.hourly_counts(spark, sink, ckpt).collect()}
    expected = {}
    seen = set()
    for batch in ARRIVALS:
        for row in batch:
            if row[0] in seen:
                continue
            seen.add(row[0])
            hour = row[3].replace(minute=0, second=0)
            expected[(hour, row[2])] = expected.get((hour, row[2]), 0) + 1
    assert got == expected


def test_results_append_is_exactly_once(spark):
    root = new_run_dir(spark, "append-test")
    inbox, target, ckpt = f"{root}/inbox", f"{root}/target", f"{root}/ckpt"
    rows = [(i, f"r{i % 3}") for i in range(30)] + [(1, "r1")]
    df = spark.createDataFrame(rows, "result_id long, analyte string")
    df.where(F.col("result_id") < 15).coalesce(1).write.parquet(f"{inbox}/a")
    _run(st.start_results_append(st.file_stream(spark, f"{inbox}/*", df.schema), target, ckpt))
    df.where(F.col("result_id") >= 15).coalesce(1).write.parquet(f"{inbox}/b")
    _run(st.start_results_append(st.file_stream(spark, f"{inbox}/*", df.schema), target, ckpt))
    _run(st.start_results_append(st.file_stream(spark, f"{inbox}/*", df.schema), target, ckpt))
    back = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert back == sorted(rows)


def test_published_sink_ignores_uncommitted_files(spark):
    root = new_run_dir(spark, "sink-test")
    inbox, target, ckpt = f"{root}/inbox", f"{root}/target", f"{root}/ckpt"
    df = spark.createDataFrame([(i, "a") for i in range(5)], "result_id long, analyte string")
    df.coalesce(1).write.parquet(f"{inbox}/a")
    _run(st.start_results_append(st.file_stream(spark, f"{inbox}/*", df.schema), target, ckpt))
    # A stray file, as a failed batch could leave behind, is not in the sink's commit log.
    df.coalesce(1).write.mode("append").parquet(target)
    ns = new_namespace(spark, "sink_test")
    st.publish_sink(spark, target, ns, "results")
    assert spark.table(tb.ident(ns, "results")).count() == 5
