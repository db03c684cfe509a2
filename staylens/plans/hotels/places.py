"""Validate hotel locations and cluster hotels into physical properties and districts."""

import string
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    translate,
    trim,
    when,
)

from staylens.functions.geo import geohash_of, is_geohash, is_located, point_in_space
from staylens.functions.stays import STANDARD_SCHEME
from staylens.inputs import DEFAULT_YEAR, Inputs
from staylens.operators.components import connected_components, with_component
from staylens.operators.lookup import look_up, never_broadcast
from staylens.operators.proximity import cluster_by_proximity
from staylens.plans.counting import (
    count_warm_bookings,
    with_hotel_names,
    with_most_popular,
)
from staylens.session import run_concurrently
from staylens.storage.workspace import materialize

WALKING_DISTANCE_KM = 0.5


def check_geohashes(hotels: DataFrame) -> DataFrame:
    """Compare each hotel's stored geohash with the one computed from its coordinates."""
    status = (
        when(isnull("expected_geohash"), "not_located")
        .when(~is_geohash(), "malformed")
        .when(col("geohash") != col("expected_geohash"), "mismatch")
        .otherwise("ok")
    )
    expected = hotels.select(
        "hotel_id", "geohash", geohash_of().alias("expected_geohash")
    )
    return expected.withColumn("status", status)


def hotel_geohash_check(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Detect swapped, shifted and misparsed coordinates by checking them against the geohash."""
    return check_geohashes(Inputs.from_tables(spark, data_dir).hotels)


def cluster_duplicate_listings(hotels: DataFrame) -> DataFrame:
    """Cluster listings of the same property; return each hotel's cluster id (lowest id) and size.

    Listings match on name (trimmed, ASCII-lowercased) and geohash, or on identical coordinates.
    Each is linked only to the lowest id with the same match key, so a key shared by n hotels
    produces n edges rather than n squared.
    """
    normalized_name = translate(
        trim("name"), string.ascii_uppercase, string.ascii_lowercase
    )
    has_name_key = (normalized_name != "") & (col("geohash") != "")
    # Names contain no commas, so both keys are unambiguous. Adding zero normalizes -0 to 0.
    match_keys = array(
        when(has_name_key, concat_ws(",", lit("name"), normalized_name, "geohash")),
        when(
            is_located(), expr("concat_ws(',', 'spot', longitude + 0D, latitude + 0D)")
        ),
    )
    listings = materialize(
        hotels.select("hotel_id", match_keys.alias("traits")), "listings"
    )
    listing_keys = listings.select(
        "hotel_id", explode(array_compact("traits")).alias("trait")
    )
    shared_keys = (
        listing_keys.groupBy("trait")
        .agg(F.min("hotel_id").alias("lowest_id"), count("*").alias("holder_cnt"))
        .filter("holder_cnt > 1")
    )
    edges = look_up(listing_keys, shared_keys, ["trait"]).select(
        "hotel_id", "lowest_id"
    )
    components = connected_components(edges)
    sizes = components.groupBy(col("root").alias("cluster_id")).agg(
        count("*").alias("others")
    )
    clustered = with_component(
        listings.select("hotel_id"), "hotel_id", components, "cluster_id"
    )
    return look_up(clustered, sizes, ["cluster_id"], "left").selectExpr(
        "hotel_id", "cluster_id", "coalesce(others, 0) + 1 AS cluster_size"
    )


def hotel_duplicate_clusters(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Cluster hotel ids that refer to the same property, including transitive matches."""
    return cluster_duplicate_listings(Inputs.from_tables(spark, data_dir).hotels)


def summarise_properties(hotel_counts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Aggregate counts by property, using the id and name of the listing with the lowest id.

    ``listing_cnt`` counts the listings that contributed bookings. A hotel without a record is
    treated as a separate property.
    """
    property_counts = (
        hotel_counts.join(cluster_duplicate_listings(hotels), "hotel_id", "left")
        .groupBy(coalesce("cluster_id", "hotel_id").alias("hotel_id"))
        .agg(count("*").alias("listing_cnt"), *STANDARD_SCHEME.sums())
    )
    summary = with_hotel_names(with_most_popular(property_counts), hotels)
    return summary.withColumnRenamed("hotel_id", "house_id")


def summary_by_house(
    spark: SparkSession, data_dir: str | Inputs, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Summarise a year, merging listings of the same property into one row."""
    inputs = Inputs.from_tables(spark, data_dir, year)
    hotels = materialize(inputs.hotels, "hotels")
    return summarise_properties(
        count_warm_bookings(inputs.bookings, inputs.weather), hotels
    )


def districts(hotels: DataFrame, walking_km: float = WALKING_DISTANCE_KM) -> DataFrame:
    """Cluster geolocated hotels by walking distance; ``district_id`` is the cluster's lowest id."""
    points = hotels.filter(is_located()).select(
        col("hotel_id").alias("id"), point_in_space().alias("point")
    )
    clusters = cluster_by_proximity(materialize(points, "points"), walking_km)
    return clusters.toDF("hotel_id", "district_id")


def summarise_districts(membership: DataFrame, hotel_counts: DataFrame) -> DataFrame:
    """Return each district's hotel count, warm booking counts and most popular stay class, if any."""
    totals = (
        membership.join(never_broadcast(hotel_counts), "hotel_id", "left")
        .groupBy("district_id")
        .agg(count("*").alias("hotel_cnt"), *STANDARD_SCHEME.sums())
        .fillna(0)
    )
    return with_most_popular(totals).select(
        "district_id", "hotel_cnt", "all_cnt", "child_cnt", "most_popular"
    )


def hotel_districts(
    spark: SparkSession, data_dir: str | Inputs, walking_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Summarise stays by district: a connected component of hotels within walking distance."""
    inputs = Inputs.from_tables(spark, data_dir)
    membership, counts = run_concurrently(
        spark,
        partial(districts, inputs.hotels, walking_km),
        partial(
            materialize,
            count_warm_bookings(inputs.bookings, inputs.weather),
            "hotel-counts",
        ),
    )
    return summarise_districts(membership, counts)
