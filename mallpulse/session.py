"""Spark session settings suited to the retail jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes, coalesces small
# shuffle partitions and splits skewed ones (the hot product and customer).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "mallpulse", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
