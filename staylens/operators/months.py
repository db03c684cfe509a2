"""Partition daily hotel tables by month, so that small batches read only the months they need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace

from staylens.functions.dates import intended_date
from staylens.functions.reuse import built_once
from staylens.storage.workspace import new_scratch_path, write_table

MONTH = "month"
INVALID_MONTH = 0


@built_once
def month_of(day_text: str) -> Column:
    """Return a date string's month as a yyyymm integer, or ``INVALID_MONTH`` if unparseable."""
    year_month = replace(intended_date(day_text).cast("string").substr(1, 7), lit("-"))
    return coalesce(year_month.cast("int"), lit(INVALID_MONTH))


def collect_distinct_months(df: DataFrame, day_text: str = "checkin") -> list[int]:
    """Collect the distinct months to the driver; there are fewer than 120,000 possible values."""
    return [month for (month,) in df.select(month_of(day_text)).distinct().collect()]


def write_partitioned_by_month(weather: DataFrame) -> DataFrame:
    """Write the current readings to a scratch table partitioned by month."""
    readings = weather.select(
        "hotel_id", "day_text", "avg_tmp", month_of("day_text").alias(MONTH)
    )
    path = new_scratch_path(weather.sparkSession, "weather")
    return write_table(readings.hint("rebalance", MONTH), path, MONTH)


def prune_weather_partitions(checkins: DataFrame, weather: DataFrame) -> DataFrame:
    """Prune ``weather``, if partitioned by month, to the months in the cached ``checkins``."""
    if MONTH not in weather.columns:
        return weather
    return weather.filter(col(MONTH).isin(collect_distinct_months(checkins)))
