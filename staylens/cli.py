"""Run the hotel-stay jobs.

BOOKINGS is a folder of CSV files partitioned by year=YYYY, or a table path ending in .parquet.
A TOPIC is kafka://HOST:PORT/NAME[?OPTION=VALUE&...], or the path of a Parquet copy.
merge-delivery, follow-files and follow-bookings also accept --weather store:FOLDER, the table
maintained by load-weather, which avoids reading the whole topic.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from time import sleep
from typing import get_args
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from staylens.catalog import REPORTS, STORED_TABLES, REPORTS_BY_CATEGORY
from staylens.functions.rules import CountingRules
from staylens.functions.temperature import FREEZING_POINT
from staylens.inputs import Inputs
from staylens.jobs.backfill import backfill
from staylens.jobs.named_exports import summarise_export
from staylens.jobs.replay import replay_weather
from staylens.jobs.stored_summary import (
    merge_delivery,
    initialise_summary,
    stored_counts,
)
from staylens.jobs.topic_archive import archive_topics
from staylens.jobs.upserts import (
    READINGS,
    load_hotels_incrementally,
    load_weather_incrementally,
)
from staylens.jobs.yearly_summary import RunOptions, StrictRunError, run_summary
from staylens.operators.months import write_partitioned_by_month
from staylens.plans.summary.hotel_summary import (
    PREVIEW_ROWS,
    get_top_hotels,
    compute_control_totals,
)
from staylens.records.weather import latest_readings, screen_weather
from staylens.schemas import BOOKING_FEED_SCHEMA
from staylens.session import get_spark_session
from staylens.sources.booking_files import BookingFiles
from staylens.sources.named_files import NamedBookingFiles
from staylens.sources.tables import BookingTable, stream_table
from staylens.sources.topics import KafkaTopic, StoredTopic, Topic
from staylens.storage.filesystem import SharedPath
from staylens.storage.publishing import read_published_summary, read_published_rules
from staylens.storage.table_store import TableStore
from staylens.streaming.amendments import start_amendments_stream
from staylens.streaming.arriving_bookings import (
    start_booking_files_stream,
    start_running_summary_stream,
)
from staylens.streaming.closing_summary import Lateness, run_closing_summary
from staylens.streaming.latest_tables import start_hotels_stream, start_weather_stream
from staylens.streaming.live_summary import start_summary_stream
from staylens.streaming.micro_batches import await_queries
from staylens.streaming.topic_health import start_topic_health_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

OPTIONS = {
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of the reports below",
    },
    "table": {
        "choices": sorted(STORED_TABLES),
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
    "--data": {"help": "folder with the input tables, in place of the three sources"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "PARAMETER=VALUE",
        "help": "a parameter of the report, such as year=2017 or a folder that is to last",
    },
    "--by-header-names": {"action": "store_true", "help": "find CSV columns by name"},
    "--feed": {
        "required": True,
        "metavar": "TABLE",
        "help": "Parquet table of booking versions",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result as Parquet instead of printing it",
    },
    "--year": {"required": True, "type": int},
    "--bookings": {"required": True},
    "--hotels": {"required": True, "metavar": "TOPIC"},
    "--weather": {"required": True, "metavar": "TOPIC"},
    "--output": {"required": True, "metavar": "FOLDER"},
    "--quarantine": {"metavar": "FOLDER", "help": "new folder for rejected input"},
    "--warm-above": {"type": float, "default": FREEZING_POINT, "metavar": "DEGREES"},
    "--strict": {"action": "store_true", "help": "publish only if all input is sound"},
    "--totals": {"action": "store_true", "help": "also print the control totals"},
    "--store": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the job keeps its tables",
    },
    "--opening": {
        "metavar": "FOLDER",
        "help": "published summary that a new store starts from",
    },
    "--delivery": {
        "required": True,
        "metavar": "NAME",
        "help": "what tells this delivery apart",
    },
    "--interval": {"help": "keep running, with a batch every '1 minute' or the like"},
    "--close-after": {
        "type": int,
        "metavar": "DAYS",
        "help": "close days, to bound the state",
    },
}
SOURCE_OPTIONS = ("--bookings", "--hotels", "--weather")


def _open_topic(spark: SparkSession, uri: str) -> Topic:
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return StoredTopic(spark, uri)
    return KafkaTopic(
        spark, parts.netloc, parts.path.lstrip("/"), dict(parse_qsl(parts.query))
    )


def _bookings(spark: SparkSession, path: str) -> BookingTable | BookingFiles:
    is_table = path.rstrip("/").endswith(".parquet")
    return BookingTable(spark, path) if is_table else BookingFiles(spark, path)


def _build_inputs(spark: SparkSession, args: Arguments, *years: int) -> Inputs:
    topics = _open_topic(spark, args.hotels), _open_topic(spark, args.weather)
    open_source = (
        NamedBookingFiles if getattr(args, "by_header_names", False) else _bookings
    )
    return Inputs(open_source(spark, args.bookings), *topics, years)


def _build_counting_rules(args: Arguments) -> CountingRules:
    return CountingRules(warm_above=args.warm_above)


def _read_latest_weather(spark: SparkSession, uri: str) -> DataFrame:
    scheme, _, folder = uri.partition(":")
    if scheme == "store":
        return TableStore(spark, folder).read(READINGS)
    return latest_readings(screen_weather(_open_topic(spark, uri).read()).accepted)


def _open_summary_store(spark: SparkSession, args: Arguments) -> TableStore:
    store = TableStore(spark, args.store)
    if args.opening:
        seed_path = SharedPath(spark, args.opening)
        initialise_summary(
            store,
            read_published_summary(spark, seed_path),
            read_published_rules(seed_path),
        )
    return store


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(PREVIEW_ROWS)


def _summary(spark: SparkSession, args: Arguments) -> None:
    """publish one year's summary"""
    inputs = _build_inputs(spark, args, args.year)
    options = RunOptions(
        warm_above=args.warm_above, strict=args.strict, quarantine_dir=args.quarantine
    )
    run = run_summary(inputs, args.output, options)
    get_top_hotels(run.summary, PREVIEW_ROWS).show(PREVIEW_ROWS)
    run.offence_report().select("cause", "offenders").show()
    if args.totals:
        compute_control_totals(inputs).show()
    print(f"Published {args.output}; rejected input is in {run.quarantine_dir}")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """publish summaries for all unpublished years"""
    quarantine_root = args.quarantine or f"{args.output}/_quarantine"
    inputs = _build_inputs(spark, args)
    summary_df = backfill(
        inputs,
        args.output,
        quarantine_root=quarantine_root,
        rules=_build_counting_rules(args),
    )
    summary_df.groupBy("folder_year").count().show()


def _summarise_export(spark: SparkSession, args: Arguments) -> None:
    """publish yearly summaries from an export of any layout, resolving columns by name"""
    topics = _open_topic(spark, args.hotels), _open_topic(spark, args.weather)
    summary_df = summarise_export(
        spark, args.bookings, *topics, args.output, _build_counting_rules(args)
    )
    summary_df.groupBy("folder_year").count().show()


def _archive_topics(spark: SparkSession, args: Arguments) -> None:
    """archive new messages from both topics"""
    topics = {
        "hotel": _open_topic(spark, args.hotels),
        "weather": _open_topic(spark, args.weather),
    }
    archive_topics(TableStore(spark, args.store), topics)


def _merge_delivery(spark: SparkSession, args: Arguments) -> None:
    """add a delivery of booking files to a stored summary"""
    store = _open_summary_store(spark, args)
    delivery_df = BookingFiles(spark, args.bookings).read(args.year)
    merge_delivery(
        store, args.delivery, delivery_df, _read_latest_weather(spark, args.weather)
    )
    get_top_hotels(stored_counts(store), PREVIEW_ROWS).show(PREVIEW_ROWS)


def _load_hotels(spark: SparkSession, args: Arguments) -> None:
    """upsert new hotel messages into a stored table"""
    load_hotels_incrementally(
        TableStore(spark, args.store), _open_topic(spark, args.hotels)
    )


def _load_weather(spark: SparkSession, args: Arguments) -> None:
    """upsert new weather messages into a stored table"""
    load_weather_incrementally(
        TableStore(spark, args.store), _open_topic(spark, args.weather)
    )


def _replay_weather(spark: SparkSession, args: Arguments) -> None:
    """mend the rejects of load-weather and merge them into its table"""
    replay_weather(TableStore(spark, args.store))


def _follow_hotels(spark: SparkSession, args: Arguments) -> None:
    """stream the hotel topic into a table of current records"""
    messages_df = _open_topic(spark, args.hotels).stream()
    await_queries(
        start_hotels_stream(messages_df, TableStore(spark, args.store), args.interval)
    )


def _follow_weather(spark: SparkSession, args: Arguments) -> None:
    """stream the weather topic into a table of current readings"""
    messages_df = _open_topic(spark, args.weather).stream()
    await_queries(
        start_weather_stream(messages_df, TableStore(spark, args.store), args.interval)
    )


def _follow_health(spark: SparkSession, args: Arguments) -> None:
    """stream both topics into daily health metrics"""
    streams = (
        _open_topic(spark, args.hotels).stream(),
        _open_topic(spark, args.weather).stream(),
    )
    await_queries(
        start_topic_health_stream(
            *streams, TableStore(spark, args.store), args.interval
        )
    )


def _follow_files(spark: SparkSession, args: Arguments) -> None:
    """stream booking files into a table of warm check-ins"""
    weather = write_partitioned_by_month(_read_latest_weather(spark, args.weather))
    raw_df = BookingFiles(spark, args.bookings).stream()
    await_queries(
        start_booking_files_stream(
            raw_df, weather, args.output, args.interval, _build_counting_rules(args)
        )
    )


def _follow_bookings(spark: SparkSession, args: Arguments) -> None:
    """stream bookings into a stored summary"""
    weather = write_partitioned_by_month(_read_latest_weather(spark, args.weather))
    bookings_df = _bookings(spark, args.bookings).stream()
    await_queries(
        start_running_summary_stream(
            bookings_df, weather, _open_summary_store(spark, args), args.interval
        )
    )


def _follow_summary(spark: SparkSession, args: Arguments) -> None:
    """stream bookings and weather into yearly summaries, applying corrections"""
    streams = (
        _bookings(spark, args.bookings).stream(),
        _open_topic(spark, args.weather).stream(),
    )
    store = TableStore(spark, args.store)
    if args.close_after is None:
        await_queries(
            start_summary_stream(
                *streams, store, args.interval, _build_counting_rules(args)
            )
        )
        return
    interval_sql = "SELECT double(timestamp_seconds(0) + cast(? AS interval))"
    interval_seconds = (
        args.interval and spark.sql(interval_sql, args=[args.interval]).first()[0]
    )
    while True:
        run_closing_summary(
            *streams, store, Lateness(args.close_after), _build_counting_rules(args)
        )
        if interval_seconds is None:
            return
        sleep(interval_seconds)


def _follow_amendments(spark: SparkSession, args: Arguments) -> None:
    """stream booking versions into yearly summaries that count each booking once"""
    weather = write_partitioned_by_month(_read_latest_weather(spark, args.weather))
    feed_df = stream_table(spark, args.feed, BOOKING_FEED_SCHEMA)
    store = TableStore(spark, args.store)
    await_queries(
        start_amendments_stream(
            feed_df, weather, store, args.interval, _build_counting_rules(args)
        )
    )


def _unused_folders(spark: SparkSession, args: Arguments) -> None:
    """list a store's unused folders from earlier runs that can be deleted"""
    for folder in TableStore(spark, args.store).unused_folders():
        print(folder)


def _export(spark: SparkSession, args: Arguments) -> None:
    """export the current snapshot of a stored table"""
    _write_or_show(STORED_TABLES[args.table](TableStore(spark, args.store)), args.save)


def _report(spark: SparkSession, args: Arguments) -> None:
    """run a report on a folder of input tables, or on bookings and topics"""
    if bool(args.data) == bool(args.bookings or args.hotels or args.weather):
        raise ValueError("give either --data or the sources that the report reads")
    report = REPORTS[args.name]
    report_kwargs = dict(
        _parse_report_parameter(report, assignment) for assignment in args.set
    )
    _write_or_show(
        report(spark, args.data or _build_inputs(spark, args), **report_kwargs),
        args.save,
    )


def _parse_report_parameter(
    report: Callable[..., DataFrame], assignment: str
) -> tuple[str, object]:
    """Parse PARAMETER=VALUE as a string, ISO datetime or JSON, based on the type annotation."""
    name, _, value = assignment.partition("=")
    parameters = dict(list(inspect.signature(report).parameters.items())[2:])
    if name not in parameters:
        raise ValueError(
            f"{report.__name__} takes {', '.join(parameters) or 'no parameter'}"
        )
    allowed_types = {
        parameters[name].annotation,
        *get_args(parameters[name].annotation),
    }
    if str in allowed_types:
        return name, value
    return name, (
        datetime.fromisoformat(value)
        if datetime in allowed_types
        else json.loads(value)
    )


COUNTING_STREAM_OPTIONS = ("--weather", "--warm-above", "--interval")
PUBLISH_OPTIONS = (*SOURCE_OPTIONS, "--output", "--warm-above")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "summary": (
        _summary,
        (
            "--year",
            *PUBLISH_OPTIONS,
            "--quarantine",
            "--by-header-names",
            "--strict",
            "--totals",
        ),
    ),
    "backfill": (_backfill, (*PUBLISH_OPTIONS, "--quarantine")),
    "summarise-export": (_summarise_export, PUBLISH_OPTIONS),
    "merge-delivery": (
        _merge_delivery,
        ("--year", "--bookings", "--weather", "--delivery", "--store", "--opening"),
    ),
    "load-hotels": (_load_hotels, ("--hotels", "--store")),
    "load-weather": (_load_weather, ("--weather", "--store")),
    "replay-weather": (_replay_weather, ("--store",)),
    "follow-hotels": (_follow_hotels, ("--hotels", "--store", "--interval")),
    "follow-weather": (_follow_weather, ("--weather", "--store", "--interval")),
    "follow-health": (
        _follow_health,
        ("--hotels", "--weather", "--store", "--interval"),
    ),
    "follow-files": (
        _follow_files,
        ("--bookings", *COUNTING_STREAM_OPTIONS, "--output"),
    ),
    "follow-bookings": (
        _follow_bookings,
        ("--bookings", "--weather", "--store", "--opening", "--interval"),
    ),
    "follow-summary": (
        _follow_summary,
        ("--bookings", *COUNTING_STREAM_OPTIONS, "--store", "--close-after"),
    ),
    "follow-amendments": (
        _follow_amendments,
        ("--feed", *COUNTING_STREAM_OPTIONS, "--store"),
    ),
    "archive-topics": (_archive_topics, ("--hotels", "--weather", "--store")),
    "export": (_export, ("table", "--store", "--save")),
    "unused-folders": (_unused_folders, ("--store",)),
    "report": (
        _report,
        ("name", "--data", *SOURCE_OPTIONS, "--by-header-names", "--set", "--save"),
    ),
}


def _format_report_list() -> str:
    """List all reports by category, each with the first line of its docstring."""
    lines = []
    for category, reports in REPORTS_BY_CATEGORY.items():
        lines.append(f"\n{category}:")
        for report in reports:
            lines.append(f"  {report.__name__}\n      {report.__doc__.splitlines()[0]}")
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser("staylens", description=__doc__, **parser_kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in COMMANDS.items():
        epilog = _format_report_list() if command is _report else None
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, epilog=epilog, **parser_kwargs
        )
        command_parser.set_defaults(command=command)
        for option in options:
            is_optional = command is _report and option in SOURCE_OPTIONS
            overrides = {"required": False, "default": ""} if is_optional else {}
            command_parser.add_argument(option, **OPTIONS[option] | overrides)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit code 1 on failed validation, existing output or missing input."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(spark or get_spark_session(), args)
    except (StrictRunError, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"staylens: {error}", file=sys.stderr)
        return 1
    return 0
