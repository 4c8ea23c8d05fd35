"""Map projections as native column arithmetic.

Distances are measured in UTM zone 18 south (EPSG:32718), computed with Krüger's series as given in
C. F. F. Karney, "Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85 (2011).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

WGS84_EPSG = 4326
UTM_EPSG = 32718
UTM_COLUMNS = ("easting_m", "northing_m")
UNIT_VECTOR_COLUMNS = ("unit_x", "unit_y", "unit_z")

# The WGS84 ellipsoid, its mean radius, and the parameters of the zone.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257223563
MEAN_RADIUS_KM = 6371.0088
CENTRAL_MERIDIAN = -75
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500_000
FALSE_NORTHING = 10_000_000

# Degrees within which the zone is used; the series is good to a micrometre there.
LONGITUDE_RANGE = (-105, -45)
LATITUDE_RANGE = (-80, 84)

# Series coefficients. Row j holds the factors of n^j to n^6, where n is the third flattening.
_SPHERE_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
)
_PLANE_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512, -96199 / 604800),
    (-1 / 48, -1 / 15, 437 / 1440, -46 / 105, 1118711 / 3870720),
    (-17 / 480, 37 / 840, 209 / 4480, -5569 / 90720),
    (-4397 / 161280, 11 / 504, 830251 / 7257600),
    (-4583 / 161280, 108847 / 3991680),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
)

_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_METRES_PER_RADIAN = (
    SCALE_FACTOR
    * SEMI_MAJOR_AXIS_M
    / (1 + _THIRD_FLATTENING)
    * (
        1
        + _THIRD_FLATTENING**2 / 4
        + _THIRD_FLATTENING**4 / 64
        + _THIRD_FLATTENING**6 / 256
    )
)

_XI_TERM = "sin({k} * _xi) * cosh({k} * _eta)"
_ETA_TERM = "cos({k} * _xi) * sinh({k} * _eta)"


def _series_sql(start: str, table: Sequence[Sequence[float]], term: str) -> str:
    """SQL for `start` plus the table's coefficients times `term` at k = 2, 4, 6, ..."""
    terms = [start]
    for j, factors in enumerate(table, 1):
        coefficient = sum(
            factor * _THIRD_FLATTENING**power for power, factor in enumerate(factors, j)
        )
        terms.append(f"{coefficient!r}D * {term.format(k=2 * j)}")
    return f"({' + '.join(terms)})"


def is_projectable(lon: str = "longitud", lat: str = "latitud") -> str:
    """SQL that is true for positions which the zone serves."""
    (west, east), (south, north) = LONGITUDE_RANGE, LATITUDE_RANGE
    return (
        f"{lon} >= {west} AND {lon} <= {east} AND {lat} >= {south} AND {lat} <= {north}"
    )


def _steps_to_utm(lon: str, lat: str, into: Sequence[str]) -> list[dict[str, str]]:
    sine = f"sin(radians({lat}))"
    on_conformal_sphere = {
        "_tangent": f"sinh(atanh({sine}) - {_ECCENTRICITY!r}D * atanh({_ECCENTRICITY!r}D * {sine}))",
        "_lambda": f"IF({is_projectable(lon, lat)}, radians({lon} - ({CENTRAL_MERIDIAN})), NULL)",
    }
    transverse = {
        "_xi": "atan2(_tangent, cos(_lambda))",
        "_eta": "atanh(sin(_lambda) / sqrt(1 + _tangent * _tangent))",
    }
    in_metres = {
        into[
            0
        ]: f"{FALSE_EASTING} + {_METRES_PER_RADIAN!r}D * {_series_sql('_eta', _SPHERE_TO_PLANE, _ETA_TERM)}",
        into[
            1
        ]: f"{FALSE_NORTHING} + {_METRES_PER_RADIAN!r}D * {_series_sql('_xi', _SPHERE_TO_PLANE, _XI_TERM)}",
    }
    return [on_conformal_sphere, transverse, in_metres]


def _steps_from_utm(
    easting: str, northing: str, into: Sequence[str]
) -> list[dict[str, str]]:
    in_radians = {
        "_xi": f"({northing} - {FALSE_NORTHING}) / {_METRES_PER_RADIAN!r}D",
        "_eta": f"({easting} - {FALSE_EASTING}) / {_METRES_PER_RADIAN!r}D",
    }
    transverse = {
        "_north": _series_sql("_xi", _PLANE_TO_SPHERE, _XI_TERM),
        "_east": f"sinh({_series_sql('_eta', _PLANE_TO_SPHERE, _ETA_TERM)})",
    }
    conformal_latitude = {"_chi": "atan2(sin(_north), hypot(_east, cos(_north)))"}
    in_degrees = {
        into[0]: f"{CENTRAL_MERIDIAN} + degrees(atan2(_east, cos(_north)))",
        into[
            1
        ]: f"degrees({_series_sql('_chi', _CONFORMAL_TO_GEODETIC, 'sin({k} * _chi)')})",
    }
    return [in_radians, transverse, conformal_latitude, in_degrees]


def _apply_steps(rows: DataFrame, steps: Sequence[dict[str, str]]) -> DataFrame:
    """Add the columns of each step in turn and keep only those of the last."""
    for step in steps:
        rows = rows.withColumns({name: expr(sql) for name, sql in step.items()})
    return rows.drop(*(name for step in steps[:-1] for name in step))


def _transform_vertices(steps: Sequence[dict[str, str]]) -> Column:
    """Apply the steps to every `vertex` of the geometry in place. A lambda over one element names each value."""
    moved = (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in steps[-1].items())})"
    )
    for name, sql in reversed([entry for step in steps[:-1] for entry in step.items()]):
        moved = f"transform(array({sql}), {name} -> {moved})[0]"
    return expr(
        f"transform(geometry, rings -> transform(rings, ring -> transform(ring, vertex -> {moved})))"
    )


def to_utm(
    rows: DataFrame,
    lon: str = "longitud",
    lat: str = "latitud",
    into: Sequence[str] = UTM_COLUMNS,
) -> DataFrame:
    """Add easting and northing in metres; both are null where the position is not projectable."""
    return _apply_steps(rows, _steps_to_utm(lon, lat, into))


def from_utm(
    rows: DataFrame, easting: str, northing: str, into: Sequence[str]
) -> DataFrame:
    """Add longitude and latitude in degrees for positions given in metres."""
    return _apply_steps(rows, _steps_from_utm(easting, northing, into))


def geometry_to_utm() -> Column:
    """The `geometry` with easting and northing in the places of `lon` and `lat`."""
    return _transform_vertices(
        _steps_to_utm("vertex.lon", "vertex.lat", ("lon", "lat"))
    )


def geometry_from_utm() -> Column:
    """Undo `geometry_to_utm`."""
    return _transform_vertices(
        _steps_from_utm("vertex.lon", "vertex.lat", ("lon", "lat"))
    )


def to_unit_sphere(
    rows: DataFrame, lon: str = "longitud", lat: str = "latitud"
) -> DataFrame:
    """Add each position as a unit vector. The nearest by chord is also the nearest on the sphere."""
    x, y, z = UNIT_VECTOR_COLUMNS
    return rows.selectExpr(
        "*",
        f"cos(radians({lat})) * cos(radians({lon})) AS {x}",
        f"cos(radians({lat})) * sin(radians({lon})) AS {y}",
        f"sin(radians({lat})) AS {z}",
    )


def great_circle_km(chord: str) -> Column:
    """The distance over the earth that a chord of the unit sphere spans."""
    return expr(f"2 * {MEAN_RADIUS_KM}D * asin(IF({chord} > 2, 1, {chord} / 2))")


def web_mercator_tile(
    zoom: int, lon: str = "longitud", lat: str = "latitud"
) -> tuple[Column, Column]:
    """`tile_x` and `tile_y` of the Web Mercator tile around a position."""
    tiles = 2**zoom
    return (
        expr(f"int(floor({tiles} * ({lon} + 180) / 360)) AS tile_x"),
        expr(
            f"int(floor({tiles} * (1 - asinh(tan(radians({lat}))) / pi()) / 2)) AS tile_y"
        ),
    )
