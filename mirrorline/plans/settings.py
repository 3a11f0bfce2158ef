"""Jobs over layered cluster settings (``cluster_config``).

Settings come in layers (1 defaults, 2 environment, 3 user); within a layer a
key may be repeated, and the later line wins.  Keys are case-sensitive and
values are copied exactly: a null value is an explicit null and wins like any
other value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.changes import latest_per_key
from mirrorline.operators.merge import update_matched
from mirrorline.sources.files import read_table

KEYS = ["cluster_name", "key"]


def effective_settings(config: DataFrame) -> DataFrame:
    """Fold layers in order: per (cluster, key) the row with the greatest (layer, line_no) wins whole."""
    latest = latest_per_key(config.select(*KEYS, "layer", "line_no", "value"), KEYS, order=("layer", "line_no"))
    return latest.select(*KEYS, "value", "layer")


def build_cluster_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One effective value per (cluster, key); the last layer's last line wins, even a null."""
    return effective_settings(read_table(spark, data_dir, "cluster_config"))


BUILD_CLUSTER_SETTINGS_SQL = """
SELECT cluster_name, key, value, layer FROM cluster_config
QUALIFY row_number() OVER (PARTITION BY cluster_name, key ORDER BY layer DESC, line_no DESC) = 1
"""


def patch_base_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite base-layer values named by the user layer; unknown keys ignored, row count kept."""
    config = read_table(spark, data_dir, "cluster_config")
    base = config.where(F.col("layer") == 1).select("config_id", *KEYS, "value")
    patch_rows = config.where(F.col("layer") == 3).select(*KEYS, "line_no", "value")
    patch = latest_per_key(patch_rows, KEYS, order=("line_no",)).select(*KEYS, "value")
    return update_matched(base, patch, KEYS, columns=["value"])


PATCH_BASE_SETTINGS_SQL = """
WITH p AS (SELECT cluster_name, key, value FROM cluster_config WHERE layer = 3
           QUALIFY row_number() OVER (PARTITION BY cluster_name, key ORDER BY line_no DESC) = 1)
SELECT b.config_id, b.cluster_name, b.key, CASE WHEN p.key IS NOT NULL THEN p.value ELSE b.value END AS value
FROM cluster_config b LEFT JOIN p ON b.cluster_name = p.cluster_name AND b.key = p.key
WHERE b.layer = 1
"""


def config_override_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys set in several layers with differing values, and which layer wins."""
    config = read_table(spark, data_dir, "cluster_config")
    per_layer = latest_per_key(config.select(*KEYS, "layer", "line_no", "value"), KEYS + ["layer"], order=("line_no",))
    agg = per_layer.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("layers"),
        F.max(F.struct("layer", "value")).alias("_final"),
        F.count_distinct(F.coalesce(F.col("value"), F.lit("\u0000null"))).alias("_values"),
        F.max(F.col("value").isNull().cast("int")).alias("_has_null"),
        F.min(F.col("value").isNull().cast("int")).alias("_all_null"),
    )
    differing = (F.col("_values") > 1) | ((F.col("_has_null") == 1) & (F.col("_all_null") == 0))
    return agg.where((F.col("layers") >= 2) & differing).select(
        *KEYS, "layers", F.col("_final.layer").alias("final_layer"), F.col("_final.value").alias("final_value")
    )


CONFIG_OVERRIDE_REPORT_SQL = """
WITH l AS (SELECT cluster_name, key, layer, value FROM cluster_config
           QUALIFY row_number() OVER (PARTITION BY cluster_name, key, layer ORDER BY line_no DESC) = 1)
SELECT cluster_name, key, CAST(count(*) AS INTEGER) AS layers, max(layer) AS final_layer,
       arg_max_null(value, layer) AS final_value
FROM l GROUP BY cluster_name, key
HAVING count(*) >= 2 AND (count(DISTINCT value) > 1 OR (count(value) > 0 AND count(value) < count(*)))
"""
