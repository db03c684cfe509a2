"""Cluster hotels into segments by their stay class distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from staylens.functions.stays import STANDARD_SCHEME
from staylens.inputs import Inputs
from staylens.operators.kmeans import run_kmeans
from staylens.plans.counting import count_warm_bookings
from staylens.storage.workspace import materialize

MIN_BOOKINGS = 20
CONVERGENCE_TOLERANCE = 0.0005


def segment_hotels(
    hotel_counts: DataFrame, min_bookings: int = MIN_BOOKINGS
) -> DataFrame:
    """Return the ``segment`` and centroid ``distance`` of hotels with at least ``min_bookings``.

    K-means is initialized by grouping hotels by their most popular class, so it needs no random
    seed and the within-cluster variance is no higher than that of the initial grouping.
    """
    classes = STANDARD_SCHEME.classes
    shares = array(*(col(stay.count_column) / col("all_cnt") for stay in classes))
    hotel_features = hotel_counts.filter(col("all_cnt") >= min_bookings).select(
        "hotel_id",
        "all_cnt",
        shares.alias("mix"),
        STANDARD_SCHEME.most_popular().alias("favourite"),
    )
    segmented = run_kmeans(
        materialize(hotel_features, "mixes"),
        features="mix",
        width=len(classes),
        grouping="favourite",
        k=len(classes),
        tolerance=CONVERGENCE_TOLERANCE,
    )
    return segmented.selectExpr("hotel_id", "all_cnt", "cluster AS segment", "distance")


def hotel_segments(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Cluster hotels into up to five segments using warm-weather bookings from all years."""
    inputs = Inputs.from_tables(spark, data_dir)
    return segment_hotels(count_warm_bookings(inputs.bookings, inputs.weather))
