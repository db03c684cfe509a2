"""Create a SparkSession and run independent actions on it concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Micro-batches and iterations repeat the same plans, so they should hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8


def get_spark_session(
    app_name: str = "staylens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; other config comes from ``spark-submit``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one job use the executors left idle while another finishes its last tasks. Waits for
    all actions to complete before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
