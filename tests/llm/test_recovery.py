"""Test that operators return the same rows after shuffle output is lost, as on executor failure.

The email addresses in the test data are synthetic.
"""

import random
import threading
from contextlib import contextmanager

import numpy as np
import pytest

from staylens.llm import queries
from tests.llm.support import DOCUMENTS_SCHEMA, random_text
from tests.support import make_dataframe

# Spark aborts a stage after four failed attempts.
FAILURE_COUNT = 3


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map outputs up to FAILURE_COUNT times while downstream stages need them."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    failures = []
    tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()

    def has_map_output() -> bool:
        shuffle_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
        return any(
            map(tracker.getNumAvailableOutputs, sorted(map(int, shuffle_ids))[-4:])
        )

    def inject_failures():
        while len(failures) < FAILURE_COUNT and not stop_event.wait(0.03):
            if has_map_output():
                tracker.removeOutputsOnExecutor(executor_id)
                failures.append(True)
                stop_event.wait(0.4)

    tracker.removeOutputsOnExecutor(executor_id)
    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield failures
    finally:
        stop_event.set()
        thread.join()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("recovery")
    texts = [f"{random_text(rng, 60)} user{n}@example.org" for n in range(150)]
    docs = [
        (n % 350, f"{texts[n % 150]} {n % 4}", "en", "abc"[n % 3], 0)
        for n in range(400)
    ]
    noise = np.random.default_rng(0).normal(size=(400, 16))
    vectors = list(enumerate((noise[np.arange(400) % 150] + 0.05 * noise).tolist()))
    tables = {
        "documents": make_dataframe(spark, docs, DOCUMENTS_SCHEMA),
        "embeddings": make_dataframe(
            spark, vectors, "vec_id bigint, embedding array<double>"
        ),
    }
    for name, df in tables.items():
        df.repartition(4).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.near_duplicate_groups,
        queries.shard_manifest,
        queries.embedding_duplicates,
        queries.pii_surrogates,
        queries.packed_pieces,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, folder, query):
    expected = sorted(query(spark, folder).collect())
    with losing_shuffle_output(spark) as failures:
        actual = sorted(query(spark, folder).collect())
    assert failures and actual == expected
