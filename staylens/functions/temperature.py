"""Column predicates for daily mean temperature in degrees Celsius.

Spark orders NaN above every number, so ``avg_tmp > 0`` alone would treat a NaN reading as warm.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan

from staylens.functions.reuse import built_once

FREEZING_POINT = 0.0
MAX_PLAUSIBLE_TEMPERATURE = 90.0


@built_once
def is_warm(name: str = "avg_tmp", above: float = FREEZING_POINT) -> Column:
    """Return whether the reading is strictly above the threshold; false for null or NaN."""
    reading = col(name)
    return reading.isNotNull() & (reading > above) & ~isnan(reading)


@built_once
def is_finite(name: str = "avg_tmp") -> Column:
    """Return whether the reading is neither NaN nor infinite."""
    return F.abs(name) < math.inf


@built_once
def is_plausible(name: str = "avg_tmp") -> Column:
    """Return whether the reading is physically plausible, ruling out sentinels such as -999.9."""
    return F.abs(name) <= MAX_PLAUSIBLE_TEMPERATURE
