"""Shared working storage for jobs: checkpoints, staged tables and run folders.

Every job that has to cut lineage or stage data writes under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes staged data with it.  Only when the
setting is missing and Spark runs in local mode (tests, notebooks on a laptop)
does the library pick a private temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  If neither is set, local mode gets a fresh temporary folder, which
    is also registered as the checkpoint folder; a cluster raises instead, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CONF_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; jobs need a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="mirrorline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder for one run of one job."""
    return f"{work_dir(spark)}/{_slug(label)}-{uuid.uuid4().hex[:12]}"


def new_namespace(spark: SparkSession, label: str) -> str:
    """Create a fresh, empty target database stored under the shared work folder."""
    name = f"{_slug(label)}_{uuid.uuid4().hex[:12]}"
    location = f"{work_dir(spark)}/namespaces/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame over it.

    Iterative jobs call this once per round so that plans stay short and a lost
    executor only costs the current round.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _slug(label: str) -> str:
    return re.sub(r"[^a-z0-9_]+", "_", label.lower()).strip("_") or "run"
