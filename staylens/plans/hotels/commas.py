"""Audit and recover hotel records corrupted by unescaped commas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from staylens.functions.text import field, join_fields
from staylens.inputs import Inputs
from staylens.operators.lookup import look_up
from staylens.records.hotels import HOTEL_FIELDS
from staylens.records.screening import Screened
from staylens.schemas import POSITION_COLUMNS
from staylens.storage.workspace import materialize

COUNTRY_FIELD = 3
TAIL_FIELDS = 3


def audit_comma_repairs(validated: Screened) -> DataFrame:
    """Report the repair outcome and any dropped text for each accepted record with extra commas."""
    outcome = (
        when(~col("repaired"), "not_repaired")
        .when(col("field_cnt") == len(HOTEL_FIELDS) + 1, "joined")
        .otherwise("text_lost")
    )
    dropped_text = join_fields("fields", 6, col("field_cnt") - 4)
    return (
        validated.accepted_with("fields")
        .withColumn("field_cnt", size("fields"))
        .filter(col("field_cnt") > len(HOTEL_FIELDS))
        .withColumn("outcome", outcome)
        .withColumn("lost_text", when(col("outcome") == "text_lost", dropped_text))
        .select(
            *POSITION_COLUMNS,
            "hotel_id",
            "field_cnt",
            "outcome",
            "address",
            "geohash",
            "lost_text",
        )
    )


def hotel_address_repair(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Audit which addresses were rejoined, which lost text and which were not repaired."""
    return audit_comma_repairs(Inputs.from_tables(spark, data_dir).screened_hotels)


def recover_fields(validated: Screened) -> DataFrame:
    """Recover the original fields of accepted records shifted or split by embedded commas.

    Coordinates and geohash are the trailing fields. The name ends at the country field, whose
    position is inferred from the topic's well-formed records. ``evidence`` is ``known_city`` if they
    contain that country and city, ``known_country`` if only the country, and otherwise ``layout``,
    which assumes that an embedded comma is followed by a space. Recovery is lossless.
    """
    records = validated.accepted_with(
        "fields", "tail_longitude", "tail_latitude"
    ).filter("tail_longitude IS NOT NULL AND tail_latitude IS NOT NULL")
    records = materialize(
        records.select(
            *POSITION_COLUMNS, "hotel_id", "fields", "tail_longitude", "tail_latitude"
        ),
        "records",
    ).withColumn("last_text", size("fields") - TAIL_FIELDS)

    country_pos = col("country_at")
    last_text_pos = col("last_text")
    after_city = F.slice("fields", country_pos + 2, last_text_pos - country_pos - 1)
    next_field_pos = array_position(
        transform(after_city, lambda f: f.startswith(" ")), False
    )
    city_part_count = when(col("evidence") != "known_city", next_field_pos.cast("int"))
    return (
        records.join(_infer_country_positions(records), list(POSITION_COLUMNS))
        .filter((size("fields") > len(HOTEL_FIELDS)) | (country_pos != COUNTRY_FIELD))
        .withColumn("city_end", country_pos + greatest(city_part_count, lit(1)))
        .select(
            *POSITION_COLUMNS,
            "hotel_id",
            join_fields("fields", 2, country_pos - 1).alias("name"),
            try_element_at("fields", country_pos).alias("country"),
            join_fields("fields", country_pos + 1, col("city_end")).alias("city"),
            join_fields("fields", col("city_end") + 1, last_text_pos).alias("address"),
            col("tail_longitude").alias("longitude"),
            col("tail_latitude").alias("latitude"),
            field("fields", -1).alias("geohash"),
            "evidence",
        )
    )


def _infer_country_positions(records: DataFrame) -> DataFrame:
    """Return the most likely position of each record's country field, with its ``evidence``."""
    candidate_positions = sequence(lit(COUNTRY_FIELD), col("last_text") - 1)
    candidates = records.withColumn(
        "country_at", explode(candidate_positions)
    ).selectExpr(
        *POSITION_COLUMNS,
        "country_at",
        f"size(fields) = {len(HOTEL_FIELDS)} AND country_at = {COUNTRY_FIELD} AS is_in_place",
        "NOT startswith(get(fields, country_at - 1), ' ') AS opens_field",
        "lower(trim(get(fields, country_at - 1))) AS country",
        "lower(trim(get(fields, country_at))) AS city",
    )
    known_locations = (
        candidates.filter("is_in_place AND opens_field")
        .select("country", "city")
        .distinct()
    )
    countries = (
        known_locations.select("country")
        .distinct()
        .withColumn("known_country", lit(True))
    )
    cities = known_locations.withColumn("known_city", lit(True))
    flagged = look_up(candidates, cities, ["country", "city"], "left")
    flagged = look_up(flagged, countries, ["country"], "left")
    rank_key = struct("known_city", "known_country", "opens_field", -col("country_at"))
    evidence = (
        when(col("known_city"), "known_city")
        .when(col("known_country"), "known_country")
        .otherwise("layout")
    )
    return flagged.groupBy(*POSITION_COLUMNS).agg(
        max_by("country_at", rank_key).alias("country_at"),
        max_by(evidence, rank_key).alias("evidence"),
    )


def hotel_field_recovery(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Recover the name, country, city, address and coordinates of records with unescaped commas."""
    return recover_fields(Inputs.from_tables(spark, data_dir).screened_hotels)
