import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from staylens.operators.components import connected_components
from staylens.storage import workspace
from staylens.storage.filesystem import SharedPath
from staylens.storage.summary_csv import (
    read_summary_csv,
    summary_schema,
    write_summary_csv,
)
from staylens.storage.table_store import Changes, Table, TableStore
from staylens.storage.workspace import (
    Passes,
    materialize,
    require_shared_folder,
    get_shared_folder,
)
from tests.support import make_dataframe, rows_of

TOTALS = Table("totals", lambda df: df.groupBy("key").agg(F.sum("n").alias("n")))
LOG = Table("log")


def counts(spark, *rows):
    return make_dataframe(spark, rows, "key string, n bigint")


def test_reopened_store_retains_aggregated_rows_and_bookmarks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        Changes({TOTALS: counts(spark, ("a", 1)), LOG: counts(spark, ("old", 1))})
    )
    store.commit(
        Changes({TOTALS: counts(spark, ("a", 2), ("b", 5))}, bookmarks={"at": 2})
    )
    store.commit(Changes({}, replace={LOG: counts(spark, ("new", 1))}))

    reopened = TableStore(spark, str(tmp_path))
    assert (reopened.version, reopened.bookmark("at")) == (3, 2)
    assert rows_of(reopened.read(TOTALS)) == [("a", 3), ("b", 5)]
    assert rows_of(reopened.read(LOG)) == [("new", 1)]
    before, increment = map(rows_of, reopened.read_last_change(TOTALS))
    assert (before, increment) == ([("a", 1)], [("a", 2), ("b", 5)])


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(Changes({TOTALS: counts(spark, ("a", 1))}))
    failing_df = spark.range(1).select(raise_error("stop").cast("string").alias("key"))
    with pytest.raises(PySparkException):
        store.commit(
            Changes(
                {TOTALS: counts(spark, ("a", 1)), LOG: failing_df}, bookmarks={"at": 9}
            )
        )
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert rows_of(reader.read(TOTALS)) == [("a", 1)]
        assert not reader.has(LOG) and reader.bookmark("at") is None


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    writer.commit(Changes({TOTALS: counts(spark, ("a", 1))}))
    with pytest.raises(FileExistsError):
        stale_writer.commit(Changes({TOTALS: counts(spark, ("a", 7))}))


def test_compaction_limits_active_directories(spark, tmp_path):
    for _ in range(16):
        store = TableStore(spark, str(tmp_path), merge_fan_in=2)
        store.commit(Changes({TOTALS: counts(spark, ("a", 1))}))
    assert rows_of(store.read(TOTALS)) == [("a", 16)]
    assert len(store.folders_in_use()) == 5
    assert all(Path(folder).is_dir() for folder in store.folders_in_use())


def test_dropping_old_partitions_bounds_disk_usage(spark, tmp_path):
    ledger = Table("ledger", divided_by="n")
    store = TableStore(spark, str(tmp_path))
    orphan_dir = tmp_path / "data/from-an-earlier-run"
    orphan_dir.mkdir(parents=True)
    file_counts = []
    for batch in range(30):
        month = batch // 4
        expired_partitions = {ledger: range(month - 2)}
        store.commit(
            Changes({ledger: counts(spark, ("a", month))}, drop=expired_partitions)
        )
        file_counts.append(len(list(tmp_path.rglob("*.parquet"))))
    assert max(file_counts[20:]) <= max(file_counts[:20]) < 15
    assert dict(store.read(ledger).groupBy("n").count().collect()) == {5: 4, 6: 4, 7: 2}
    assert store.read(ledger, divisions=[99]).isEmpty()
    assert store.unused_folders() == [str(orphan_dir)]


def test_staging_directory_is_not_published_on_failure(spark, tmp_path):
    target = SharedPath(spark, str(tmp_path / "out"))
    with pytest.raises(RuntimeError), target.staged() as staging_dir:
        staging_dir.make_folder()
        raise RuntimeError("stop")
    assert not target.exists()


def test_materialize_writes_to_shared_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_directory_check_rejects_executor_local_storage(
    spark, tmp_path, monkeypatch
):
    require_shared_folder(spark, str(tmp_path))
    monkeypatch.setattr(workspace, "write_table", lambda df, path: df.limit(0))
    with pytest.raises(ValueError, match="local to each machine"):
        require_shared_folder(spark, str(tmp_path))


def get_table_dir(table) -> Path:
    return Path(table.inputFiles()[0].removeprefix("file:")).parent


def test_intermediate_results_are_deleted_on_replacement_or_exit(spark):
    with Passes("test") as passes:
        first_df = passes.add(spark.range(3))
        temp_df = passes.add(spark.range(1))
        second_df = passes.keep(
            passes.add(first_df.filter("id > 0"), replacing=first_df)
        )
        assert not get_table_dir(first_df).exists() and get_table_dir(temp_df).exists()
    assert not get_table_dir(temp_df).exists()
    assert rows_of(second_df) == [(1,), (2,)]


def test_connected_components_retains_only_final_iteration(spark):
    scratch_dir = get_table_dir(materialize(spark.range(1), "test")).parent
    existing_paths = set(scratch_dir.iterdir())
    components_df = connected_components(
        spark.range(20).selectExpr("id", "id + 1"), edges_per_block=2
    )
    assert set(scratch_dir.iterdir()) - existing_paths == {get_table_dir(components_df)}


def test_csv_round_trip_preserves_names_except_surrounding_whitespace(spark, tmp_path):
    # Synthetic names with delimiters, quotes, escapes, and control and non-ASCII characters.
    rng, alphabet = random.Random(2), 'a;;""\\\\ \t\r\x00#\'é🌴 ﻿'
    names = ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(5000)]
    rows = [
        ("now", i, name, *[1] * 7, "SHORT_STAY")
        for i, name in enumerate([*names, None])
    ]
    write_summary_csv(
        make_dataframe(spark, rows, summary_schema()).repartition(3),
        str(tmp_path / "out"),
    )

    trim_chars = "".join(map(chr, range(0x21)))
    expected = {i: (name or "").strip(trim_chars) or None for _, i, name, *_ in rows}
    actual_rows = read_summary_csv(spark, str(tmp_path / "out")).collect()
    assert {row.hotel_id: row.hotel_name for row in actual_rows} == expected
    assert {row[3:] for row in actual_rows} == {rows[0][3:]}
