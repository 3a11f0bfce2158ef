"""Jobs over raw cluster instance listings (``instance_listing.body`` JSON).

Bodies are parsed with a declared schema (no inference pass over the data).
Null, malformed or truncated bodies and bodies without an ``Instances`` array
give no instances; a field that is JSON null or missing reads as null, while an
empty string stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorline.sources.files import read_table

INSTANCE = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("Ec2InstanceId", T.StringType()),
        T.StructField("PrivateIpAddress", T.StringType()),
        T.StructField("Status", T.StructType([T.StructField("State", T.StringType())])),
        T.StructField("InstanceGroupId", T.StringType()),
        T.StructField("PublicDnsName", T.StringType()),
    ]
)
LISTING = T.StructType([T.StructField("Instances", T.ArrayType(INSTANCE))])


def readable_listings(listings: DataFrame) -> DataFrame:
    """Listings whose body is a valid JSON object with an ``Instances`` array, parsed as ``_doc``."""
    valid = F.json_object_keys("body").isNotNull() & F.json_array_length(
        F.get_json_object("body", "$.Instances")
    ).isNotNull()
    return listings.where(valid).withColumn("_doc", F.from_json("body", LISTING))


def explode_instances(listings: DataFrame) -> DataFrame:
    """One row per listed instance with its listing's id and cluster."""
    parsed = readable_listings(listings)
    inst = parsed.select("listing_id", "cluster_name", "fetched_at", F.explode("_doc.Instances").alias("i"))
    return inst.select(
        "listing_id",
        "cluster_name",
        "fetched_at",
        F.col("i.Id").alias("instance_id"),
        F.col("i.PrivateIpAddress").alias("private_ip"),
        F.col("i.PublicDnsName").alias("public_dns"),
        F.col("i.Status.State").alias("state"),
    )


def list_cluster_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per instance per readable listing: id, address, host name and state as written."""
    rows = explode_instances(read_table(spark, data_dir, "instance_listing"))
    return rows.select("listing_id", "cluster_name", "instance_id", "private_ip", "public_dns", "state")


LIST_CLUSTER_INSTANCES_SQL = """
WITH l AS (SELECT listing_id, cluster_name, body FROM instance_listing
           WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Instances') = 'ARRAY'),
e AS (SELECT listing_id, cluster_name, unnest(json_extract(body, '$.Instances[*]')) AS i FROM l)
SELECT listing_id, cluster_name, json_extract_string(i, '$.Id') AS instance_id,
  json_extract_string(i, '$.PrivateIpAddress') AS private_ip,
  json_extract_string(i, '$.PublicDnsName') AS public_dns,
  json_extract_string(i, '$.Status.State') AS state
FROM e
"""


def instance_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances per normalized state in each cluster's most recent readable listing."""
    listings = readable_listings(read_table(spark, data_dir, "instance_listing"))
    newest = listings.groupBy("cluster_name").agg(F.max(F.struct("fetched_at", "listing_id")).alias("_n"))
    chosen = listings.join(
        newest.select("cluster_name", F.col("_n.listing_id").alias("listing_id")), ["cluster_name", "listing_id"], "left_semi"
    )
    inst = chosen.select("cluster_name", F.explode("_doc.Instances").alias("i"))
    return inst.groupBy("cluster_name", F.upper(F.trim(F.col("i.Status.State"))).alias("state")).agg(
        F.count(F.lit(1)).alias("instances")
    )


INSTANCE_STATE_COUNTS_SQL = """
WITH l AS (SELECT listing_id, cluster_name, fetched_at, body FROM instance_listing
           WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Instances') = 'ARRAY'
           QUALIFY row_number() OVER (PARTITION BY cluster_name ORDER BY fetched_at DESC, listing_id DESC) = 1),
e AS (SELECT cluster_name, unnest(json_extract(body, '$.Instances[*]')) AS i FROM l)
SELECT cluster_name, upper(trim(json_extract_string(i, '$.Status.State'))) AS state, count(*) AS instances
FROM e GROUP BY 1, 2
"""
