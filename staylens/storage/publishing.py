"""Publish a summary: CSV files, a lossless Parquet copy, and finally a commit marker with its rules.

The Parquet copy is needed because CSV trims names and cannot distinguish empty strings from nulls.
Readers of the CSV folder skip the copy and the marker, as their names start with an underscore.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.rules import CountingRules
from staylens.storage.filesystem import SharedPath, escape_glob, generate_unique_name
from staylens.storage.summary_csv import summary_schema, write_summary_csv

EXACT_ROWS_PATH = "_exact/rows"
PUBLISHED_MARKER = "_PUBLISHED"


def publish_summary(
    summary: DataFrame, folder: SharedPath, rules: CountingRules
) -> None:
    """Stage a summary, move it to ``folder`` (which must not exist) and write the commit marker.

    On an object store a move is a non-atomic copy and can fail partway. A lock next to the folder
    then identifies the partial output as belonging to this job.
    """
    lock = _lock_path(folder)
    is_first_attempt = not lock.exists()
    with folder.staged() as staging_path:
        write_summary_csv(summary, str(staging_path))
        summary.write.parquet(str(staging_path.child(EXACT_ROWS_PATH)))
        if is_first_attempt:
            lock.make_folder()
    folder.child(PUBLISHED_MARKER).create_text(rules.to_json())
    if is_first_attempt:
        lock.remove()


def is_published(folder: SharedPath) -> bool:
    """Check whether the folder holds a complete summary."""
    return folder.child(PUBLISHED_MARKER).exists()


def prepare_publish_target(folder: SharedPath) -> None:
    """Move aside partial output from an interrupted publish. Raise for any other existing folder."""
    if folder.exists() and _lock_path(folder).exists() and not is_published(folder):
        folder.move_to(folder.sibling(generate_unique_name("_unfinished")))
    folder.require_absent()


def read_published_rules(folder: SharedPath) -> CountingRules:
    """Read the counting rules used to compute a published summary."""
    if not is_published(folder):
        raise FileNotFoundError(f"{folder} holds no complete summary")
    return CountingRules.from_json(folder.child(PUBLISHED_MARKER).read_text())


def read_published_summary(spark: SparkSession, folder: SharedPath) -> DataFrame:
    """Read a published summary from its lossless Parquet copy."""
    schema = summary_schema(read_published_rules(folder).scheme)
    return spark.read.schema(schema).parquet(
        escape_glob(str(folder.child(EXACT_ROWS_PATH)))
    )


def _lock_path(folder: SharedPath) -> SharedPath:
    return folder.sibling(f".publishing-{folder.name}")
