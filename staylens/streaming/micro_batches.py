"""Apply micro-batches to a table store with exactly-once semantics.

These jobs accept arbitrarily late corrections, so no watermark could bound Spark's own state store,
which would also duplicate the table they already maintain. They use that table as state instead.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.rules import CountingRules
from staylens.storage.filesystem import SharedPath
from staylens.storage.table_store import Changes, TableStore

CommitFn = Callable[[Changes], None]


def start_micro_batch_query(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, CommitFn], None],
    interval: str | None = None,
    rules: CountingRules | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, commit)`` for each micro-batch.

    The query triggers every ``interval`` or, without one, runs until it has caught up.

    ``process_batch`` must commit exactly once. The batch id and the checkpoint's query id are
    committed with its changes. If the job stops after that commit but before Spark checkpoints it,
    the replayed batch is skipped. An earlier batch id or a different query id means the checkpoint
    was lost, and the query fails rather than risk incorrect counts. Jobs that count bookings pass
    their ``rules``, which must match those of the store's earlier batches.
    """
    checkpoint = SharedPath(store.spark, f"{store.root}/checkpoint")
    settings = {"rules": rules.to_json()} if rules else {}
    if rules and (stored_rules := store.bookmark("rules")):
        rules.require_same(CountingRules.from_json(stored_rules), store.root)

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.child("metadata").read_text())["id"]
        last_batch_id = store.bookmark("batch_id", -1)
        if batch_id < last_batch_id or store.bookmark("query_id", query_id) != query_id:
            raise RuntimeError(
                f"the checkpoint in {store.root} is behind the stored tables"
            )
        if batch_id > last_batch_id:
            bookmarks = {**settings, "batch_id": batch_id, "query_id": query_id}
            process_batch(
                batch_df,
                lambda changes: store.commit(changes.with_bookmarks(**bookmarks)),
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", str(checkpoint)).trigger(
        **trigger
    )
    return writer.foreachBatch(apply_once).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
