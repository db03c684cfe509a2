"""Checkpoint tables that let a long-running job resume after an interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylens.storage.filesystem import SharedPath, escape_glob, generate_unique_name

INPUT_MARKER = "_INPUT"
FINISHED_MARKER = "_FINISHED"


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


class RunFolder:
    """A directory with one table per step. It must be new or from a run on the same ``source``."""

    def __init__(self, spark: SparkSession, path: str, source: str):
        self._spark = spark
        self._root = SharedPath(spark, path)
        marker = self._root.child(INPUT_MARKER)
        source = SharedPath(spark, source).qualified()
        if not marker.exists():
            self._root.make_folder()
            marker.create_text(source)
        elif marker.read_text() != source:
            raise FileExistsError(f"{path} holds a run on {marker.read_text()}")

    def table(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        write: Callable[[DataFrame, str], None] = _write_parquet,
    ) -> DataFrame:
        """Read a step's table, computing and writing it first if no run has completed it.

        Partial output from an interrupted run is moved to ``_unfinished-*``; nothing is deleted.
        """
        table_dir = self._root.child(name)
        marker = table_dir.child(FINISHED_MARKER)
        if not marker.exists():
            if table_dir.exists():
                table_dir.move_to(
                    table_dir.sibling(generate_unique_name("_unfinished"))
                )
            df = compute()
            write(df, str(table_dir))
            marker.create_text(df.schema.toDDL())
        return self._spark.read.schema(marker.read_text()).parquet(
            escape_glob(str(table_dir))
        )
