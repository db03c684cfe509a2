"""Scratch storage for intermediate results that survives executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from staylens.storage.filesystem import SharedPath, escape_glob, generate_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A local session falls back to a temporary directory. On a cluster, other nodes could not access
    that directory, so the setting is required.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
    return context.getCheckpointDir()


def require_shared_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``ValueError`` unless executor writes to ``folder`` are visible to the driver."""
    num_tasks = spark.sparkContext.defaultParallelism
    probe_path = f"{folder}/{generate_unique_name('probe')}"
    if (
        write_table(spark.range(num_tasks, numPartitions=num_tasks), probe_path).count()
        != num_tasks
    ):
        raise ValueError(
            f"{folder} is local to each machine; change {SHARED_FOLDER_SETTING}"
        )


@functools.lru_cache(maxsize=8)
def _application_folder(context: SparkContext, parent: str) -> str:
    spark = SparkSession.active()
    folder = SharedPath(
        spark, f"{parent.rstrip('/')}/{generate_unique_name('staylens')}"
    )
    folder.make_temporary_folder()
    if folder.qualified().startswith("file:") and not context.master.startswith(
        "local"
    ):
        require_shared_folder(spark, str(folder))
    return str(folder)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, cleaned up when the application exits."""
    return f"{_application_folder(spark.sparkContext, get_shared_folder(spark))}/{generate_unique_name(purpose)}"


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. The path must not exist."""
    rows.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table, truncating its lineage.

    Unlike a checkpoint, the table gives the optimizer its actual size and allows column pruning.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


class Passes:
    """Manages the scratch tables of a multi-pass computation, deleting them once no longer needed.

    Exiting the ``with`` block deletes all tables except those passed to ``keep``. A pass's shuffle
    files are cleaned up once its table is written, so only one pass's are on disk at a time.
    """

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folders: dict[DataFrame, SharedPath] = {}

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.free(*self._folders)

    def add(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows`` as a scratch table, then delete the earlier table ``replacing``."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, self._purpose)
        with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
            table = write_table(rows, path)
        self._folders[table] = SharedPath(spark, path)
        if replacing in self._folders:
            self.free(replacing)
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table that the result depends on from cleanup on exit."""
        del self._folders[table]
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete scratch tables of this computation that will not be read again."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for the actions inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame shared by several outputs until exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
