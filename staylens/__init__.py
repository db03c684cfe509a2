"""Hotel-stay analytics on Spark: builds summaries from bookings, hotel records and weather data."""

from staylens.functions.stays import STANDARD_SCHEME, StayClass, StayScheme
from staylens.inputs import Inputs

__all__ = ["STANDARD_SCHEME", "Inputs", "StayClass", "StayScheme"]
