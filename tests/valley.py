"""Synthetic country laid out along one straight road, so that all distances can be calculated by hand.

The road runs south from the equator on the central meridian of the UTM zone. Positions are in km along the road.

    districts     010101: 0-30         010102: 30-60    020101: 60-90    030101: 90-120
    settlements   5, 12.5, 30 (border)  55.5             80.5             none
    facilities    5, 24.5               51               none             none

The facility at km 24.5 is the only hospital. It is located in district 010101 but declares code 010102.
"""

from tests.country import box, feature

# A degree of latitude at the equator is 110.574 km, and the UTM scale factor on the central meridian is 0.9996.
KM_PER_DEGREE = 110.574 * 0.9996
DISTRICT_CODES = ["010101", "010102", "020101", "030101"]


def km_to_lon_lat(km: float) -> tuple[float, float]:
    return -75, -km / KM_PER_DEGREE


def stretch(
    start_km: float, end_km: float, half_width_deg: float = 0.25
) -> list[tuple[float, float]]:
    return box(
        -75 - half_width_deg,
        km_to_lon_lat(end_km)[1],
        -75 + half_width_deg,
        km_to_lon_lat(start_km)[1],
    )


def make_facility_record(
    row_no: int, coordinates: tuple, ubigeo: str | None, category: str = "POSTA"
) -> dict:
    attributes = {
        "row_no": row_no,
        "codigo_unico": 10 + row_no,
        "ubigeo": ubigeo,
        "categoria": category,
    }
    return attributes | dict(zip(("norte", "este"), map(str, coordinates)))


_POPULATION_CENTERS = [(5, 100), (12.5, 200), (30, 50), (55.5, 400), (80.5, 250)]
_REPORT_COLUMNS = [
    "codigo_unico",
    "file_year",
    "mes",
    "ubigeo",
    "sexo",
    "edad",
    "nro_total_atenciones",
]
_REPORTS = [
    (11, "2023", "1", "010101", "F", "00-11", "50"),
    (11, "2024", "1", "10101.0", "F", "00-11", "100"),
    (11, "2024", "1", "10101.0", "F", "00-11", "100"),
    (11, "2024", "02", "010102", " m", "60", "60"),
    (13, "2024", "1", " 010102 ", "M", "18-29", "S/D"),
    (99, "2024", "1", "20101", "S/D", "S/D", "40"),
]
_ZONES = [
    [stretch(1, 58), stretch(10, 20, 0.1)],
    [stretch(25, 85)],
    [stretch(100, 110)],
]

TABLES = {
    "districts": [
        {
            "fid": n,
            "iddist": code,
            "distrito": f"D{n}",
            "geometry": [[stretch(30 * n - 30, 30 * n)]],
        }
        for n, code in enumerate(DISTRICT_CODES, 1)
    ],
    "settlements": [
        {"objectid": n, "pob_censo": str(population), "geometry": km_to_lon_lat(km)}
        for n, (km, population) in enumerate(_POPULATION_CENTERS, 1)
    ],
    "facilities": [
        make_facility_record(1, km_to_lon_lat(5), "010101"),
        make_facility_record(2, km_to_lon_lat(24.5), "010102", " hospital"),
        make_facility_record(3, km_to_lon_lat(51), "010102"),
    ],
    "emergency_activity": [dict(zip(_REPORT_COLUMNS, report)) for report in _REPORTS],
    "polygon_features": [
        {"feature_id": n, "layer": "wards", "feature": feature("Polygon", rings)}
        for n, rings in enumerate(_ZONES, 1)
    ],
}
