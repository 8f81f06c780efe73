"""Spark session settings for the warehouse jobs.

The jobs are plain DataFrame code, so any session works.  ``build_session``
only bundles the settings the jobs are tuned for: ANSI arithmetic (money never
silently overflows), adaptive execution with skew-join splitting (hot customers
and the hot product), and a shuffle width that the caller sizes to the cluster.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: Settings every warehouse session should carry, whatever the cluster size.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "storeledger",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which stored namespaces (raw, staging, marts) live.

    ``spark.sql.warehouse.dir`` is the cluster's shared table location; file
    URIs are turned into plain paths so that local runs also work.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    return os.path.join(root, "storeledger")
