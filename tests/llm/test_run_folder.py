import pytest

from staylens.llm.run_folder import RunFolder


def test_resumed_run_skips_completed_steps(spark, tmp_path):
    def write_then_fail(df, path):
        df.write.parquet(path)
        raise InterruptedError

    failed_run = RunFolder(spark, str(tmp_path / "run"), "/crawl")
    failed_run.table("first", lambda: spark.range(3))
    with pytest.raises(InterruptedError):
        failed_run.table("second", lambda: spark.range(1), write_then_fail)

    resumed_run = RunFolder(spark, str(tmp_path / "run"), "/crawl/")
    assert (
        resumed_run.table("first", lambda: pytest.fail("computed twice")).count() == 3
    )
    assert resumed_run.table("second", lambda: spark.range(5)).count() == 5
    assert len(list(tmp_path.glob("run/_unfinished-*"))) == 1


def test_rejects_mismatched_input_and_non_run_directory(spark, tmp_path):
    RunFolder(spark, str(tmp_path / "run"), "/crawl")
    with pytest.raises(FileExistsError, match="a run on file:/crawl"):
        RunFolder(spark, str(tmp_path / "run"), "/books")
    with pytest.raises(FileExistsError, match="already exists"):
        RunFolder(spark, str(tmp_path), "/crawl")
