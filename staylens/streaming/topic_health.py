"""Daily health metrics for the hotel and weather topics: messages, rejects and distinct hotels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import utc_day
from staylens.inputs import Inputs
from staylens.records.hotels import screen_hotels
from staylens.records.screening import Screened
from staylens.records.weather import screen_weather
from staylens.storage.table_store import Changes, Table, TableStore
from staylens.storage.workspace import cached, new_scratch_path
from staylens.streaming.micro_batches import CommitFn, start_micro_batch_query

DAY_KEY = ["source", "sent_day"]
REPORTER_KEY = [*DAY_KEY, "hotel_id"]
METRIC_COLUMNS = ("message_cnt", "rejected_cnt", "hotel_cnt")


def _sum_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )


DAILY_METRICS = Table("daily_figures", _sum_metrics)
REPORTERS = Table("reporters")


def start_topic_health_stream(
    hotel_messages: DataFrame,
    weather_messages: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``DAILY_METRICS`` per topic and UTC send date, including late data.

    Distinct hotel counts are exact without storing a set per day: ``REPORTERS`` has one row per
    topic, day and hotel, and a hotel is counted only in the micro-batch that inserts its row.
    """

    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        with cached(_aggregate_reporters(batch_df, store)) as reporters:
            metrics = reporters.selectExpr(
                *DAY_KEY,
                "message_cnt",
                "if(hotel_id IS NULL, message_cnt, 0) AS rejected_cnt",
                "if(is_newcomer, 1, 0) AS hotel_cnt",
            )
            new_reporters = reporters.filter("is_newcomer").select(*REPORTER_KEY)
            commit(
                Changes(
                    {DAILY_METRICS: _sum_metrics(metrics), REPORTERS: new_reporters}
                )
            )

    hotel_events = _to_message_events("hotel", screen_hotels(hotel_messages))
    weather_events = _to_message_events("weather", screen_weather(weather_messages))
    return start_micro_batch_query(
        hotel_events.unionByName(weather_events), store, process_batch, trigger_interval
    )


def _to_message_events(source: str, screened: Screened) -> DataFrame:
    """Return one row per message, with a null ``hotel_id`` for rejected messages."""
    return screened.rows.select(
        lit(source).alias("source"),
        utc_day("msg_time").alias("sent_day"),
        when(isnull("reason"), col("hotel_id")).alias("hotel_id"),
    )


def _aggregate_reporters(batch_df: DataFrame, store: TableStore) -> DataFrame:
    """Count a batch's messages per topic, day and hotel, and flag hotels not yet seen that day."""
    reporters = batch_df.groupBy(*REPORTER_KEY).agg(count("*").alias("message_cnt"))
    is_new_reporter = isnotnull("hotel_id")
    if store.has(REPORTERS):
        # Filter to the batch's few days to skip older files and avoid shuffling other days.
        batch_days = reporters.select(*DAY_KEY).distinct()
        is_recent = col("sent_day") >= batch_days.agg(F.min("sent_day")).scalar()
        known_reporters = (
            store.read(REPORTERS)
            .filter(is_recent)
            .join(batch_days, DAY_KEY, "left_semi")
        )
        reporters = reporters.join(
            known_reporters.withColumn("is_known", lit(True)), REPORTER_KEY, "left"
        )
        is_new_reporter &= isnull("is_known")
    return reporters.select(
        *REPORTER_KEY, "message_cnt", is_new_reporter.alias("is_newcomer")
    )


def stream_topic_health(
    spark: SparkSession, data_dir: str | Inputs, store_dir: str | None = None
) -> DataFrame:
    """Process all available messages in both topics and return metrics per topic and send date."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "topic-health"))
    inputs = Inputs.from_tables(spark, data_dir)
    streams = inputs.hotel_topic.stream(), inputs.weather_topic.stream()
    start_topic_health_stream(*streams, store).awaitTermination()
    return store.read(DAILY_METRICS)
