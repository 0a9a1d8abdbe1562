"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# A job or micro-batch overflows Spark's default codegen cache of 100 classes, forcing recompilation on every run.
# Artifact isolation is disabled: with one session per process, the compiler needs no session-specific class loader.
_CODEGEN_CACHE_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in UTC. If ``master`` is omitted, it comes from the cluster configuration."""
    builder = (
        SparkSession.builder.appName("playtally")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_CODEGEN_CACHE_SETTINGS | dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
