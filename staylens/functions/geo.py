"""Coordinates, geohashes and distances on a spherical Earth.

Distances are compared as chord lengths between 3D Cartesian points. Chord length is monotonic in
great-circle distance and needs no special handling at the antimeridian or the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    cos,
    floor,
    getbit,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    substring,
    when,
)

from staylens.functions.reuse import built_once

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# The geohash base-32 alphabet, and the precision used by hotel records.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
GEOHASH_LENGTH = 4
BITS_PER_DIGIT = 5


@built_once
def is_located(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Check that both coordinates are in range. NaN counts as out of range."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)


@built_once
def is_geohash(name: str = "geohash", length: int = GEOHASH_LENGTH) -> Column:
    """Check that a string is a lowercase, unpadded geohash of the given length."""
    return col(name).rlike(rf"\A[{GEOHASH_DIGITS}]{{{length}}}\z")


def _coordinate_bits(coord_col: str, span: float, num_bits: int) -> list[Column]:
    """Return the bits of a coordinate's grid cell index, most significant first."""
    num_cells = 2**num_bits
    # Divide before adding the offset so values just below a cell boundary don't round across it.
    cell_index = least(
        floor(col(coord_col) / (span / num_cells)) + num_cells // 2, lit(num_cells - 1)
    )
    return [getbit(cell_index, lit(bit)) for bit in reversed(range(num_bits))]


@built_once
def geohash_of(
    longitude: str = "longitude",
    latitude: str = "latitude",
    length: int = GEOHASH_LENGTH,
) -> Column:
    """Encode coordinates as a geohash, returning null if they are invalid.

    Points on a cell boundary are assigned to the cell to the east or north.
    """
    num_bits = length * BITS_PER_DIGIT
    lon_bits = _coordinate_bits(longitude, 360.0, (num_bits + 1) // 2)
    lat_bits = _coordinate_bits(latitude, 180.0, num_bits // 2)
    bits = [(lat_bits if i % 2 else lon_bits)[i // 2] for i in range(num_bits)]
    digits = []
    for start in range(0, num_bits, BITS_PER_DIGIT):
        lsb_first = reversed(bits[start : start + BITS_PER_DIGIT])
        value = sum(bit * 2**i for i, bit in enumerate(lsb_first))
        digits.append(substring(lit(GEOHASH_DIGITS), value + 1, 1))
    return when(is_located(longitude, latitude), concat(*digits))


@built_once
def point_in_space(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Convert coordinates to Earth-centred Cartesian (x, y, z) in kilometres; null if invalid."""
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    point = struct(
        (cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_KM).alias("x"),
        (cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_KM).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )
    return when(is_located(longitude, latitude), point)


def vector_norm(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    return sqrt(x**2 + y**2 + z**2)


def euclidean_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two 3D points."""
    return vector_norm(*(point_a[axis] - point_b[axis] for axis in AXES))


def arc_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length, in kilometres."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, in kilometres."""
    return asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0))) * (2 * EARTH_RADIUS_KM)
