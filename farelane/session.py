"""Helpers for building the Spark session and running independent Spark jobs concurrently."""

import contextvars
import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings never affect results; they only reduce skew and heap usage on large runs.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Build Hadoop settings for ``s3a://`` paths from S3_ENDPOINT, S3_ACCESS_KEY and S3_SECRET_KEY.

    Without keys, Hadoop's default credential provider chain applies. A custom endpoint uses path-style
    access, as self-hosted stores expect.
    """
    options = {}
    if endpoint := environment.get("S3_ENDPOINT"):
        options["endpoint"] = endpoint
        options["path.style.access"] = "true"
        options["connection.ssl.enabled"] = str(
            not endpoint.startswith("http://")
        ).lower()
    if access_key := environment.get("S3_ACCESS_KEY"):
        options["access.key"] = access_key
        options["secret.key"] = environment["S3_SECRET_KEY"]
    return {f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items()}


def build_session(
    app_name: str = "farelane",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's settings. On a cluster, let spark-submit set ``master``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged_settings = {
        **SETTINGS,
        **object_store_settings(os.environ),
        **(settings or {}),
    }
    return builder.config(map=merged_settings).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so one job's straggler tasks don't leave the cluster idle.

    Return results in submission order. If any job fails, the first error is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
