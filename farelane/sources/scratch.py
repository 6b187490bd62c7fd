"""Intermediate tables stored in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.files import Location

# Unlike Spark's default codec, zstd also compresses non-repeating values such as hexadecimal IDs.
HIGH_COMPRESSION_CODEC = "zstd"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str | None], str] = {}
_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share the same disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _application_folder(spark: SparkSession) -> Location:
    """This application's own folder under ``spark.checkpoint.dir``, removed when it ends."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        if not checkpoint_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = Location(spark, checkpoint_dir or tempfile.gettempdir()).new_folder(
            "farelane"
        )
        folder.remove_on_exit()
        _application_folders[cache_key] = folder.uri
    return Location(spark, _application_folders[cache_key])


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path, deleted when the active ``scratch_scope`` (or else the application) exits."""
    return (_scope.get() or _application_folder(spark)).new_folder(purpose).uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams don't accumulate them."""
    folder = _application_folder(spark).new_folder("scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, read_with: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates lineage like a checkpoint, but also allows column pruning and gives the planner accurate
    size statistics for broadcast decisions. ``dense`` enables higher compression, which uses less disk
    but is somewhat slower.
    """
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=HIGH_COMPRESSION_CODEC if dense else None)
    return (read_with or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark eagerly delete the resulting shuffle files.

    A job with several large passes then needs disk space only for the largest pass, not for their sum.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
