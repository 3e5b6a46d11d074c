"""SparkSession setup for the CLI and for running the library locally."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A planning run generates several hundred classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local session sized for ``cores`` if given."""
    conf = dict(_COMMON_SPARK_CONF)
    if cores:
        conf |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "1m",
            # Every broadcast and small aggregation allocates at least one memory page, which defaults to 64 MB.
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName("shelfcast")
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )
