"""The UTM projection matches a reference transverse Mercator computed from its definition."""

import pytest

from carereach.functions.projection import UTM_COLUMNS, from_utm, to_utm
from tests.brute_force import exact_projection

POSITIONS = [
    (float(lon), float(lat))
    for lon in (-105, -81.5, -75, -68.5, -45)
    for lat in (-80, -18.5, -1e-3, 0, 84)
]


@pytest.fixture(scope="module")
def projected(spark):
    return to_utm(spark.createDataFrame(POSITIONS, "longitud double, latitud double"))


def test_projection_is_accurate_to_a_micrometre(projected):
    for lon, lat, *position in projected.collect():
        assert position == pytest.approx(exact_projection(lon, lat), abs=1e-6, rel=0)


def test_central_meridian_and_equator_map_to_false_origin(projected):
    assert {row.easting_m for row in projected.filter("longitud = -75").collect()} == {
        500_000
    }
    assert {row.northing_m for row in projected.filter("latitud = 0").collect()} == {
        10_000_000
    }


def test_inverse_projection_recovers_lon_lat(projected):
    for row in from_utm(projected, *UTM_COLUMNS, into=("lon", "lat")).collect():
        assert (row.lon, row.lat) == pytest.approx(
            (row.longitud, row.latitud), abs=1e-11, rel=0
        )


def test_invalid_or_out_of_zone_positions_project_to_null(spark):
    invalid_positions = [
        (0.0, 0.0),
        (-75.0, 90.0),
        (-75.0, None),
        (float("nan"), -9.0),
        (-105.001, -9.0),
    ]
    result_df = to_utm(
        spark.createDataFrame(invalid_positions, "longitud double, latitud double")
    )
    assert set(result_df.select(*UTM_COLUMNS).collect()) == {(None, None)}
