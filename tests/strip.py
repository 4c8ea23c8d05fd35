"""Synthetic dataset of five districts in a row, small enough to score by hand.

Each district has one settlement with all its facilities at the same location, so proximity is constant and scales to 0.
Facility counts are 1, 5, 2, 3 and 3, but the five in district 2 share one facility code. Visit totals are 400, 0, 200,
320 and 160, but the 400 is the sum of a report of 300 and its correction to 100. So fs + as_ is 1, 1, 0.75, 1.3 and
0.9, and the score is 0.33 times that.
"""

from datetime import UTC, datetime

from tests.country import box, make_raw_records

DISTRICT_IDS = range(1, 6)
EXPECTED_SCORES = [0.33 * total for total in (1, 1, 0.75, 1.3, 0.9)]
EXPECTED_QUINTILES = [3, 4, 1, 5, 2]


def code(n: int) -> str:
    return f"01010{n}"


def district_outline(n: int) -> list[tuple[float, float]]:
    return box(-75.25, -n - 1, -74.75, -n)


def district_centre(n: int) -> tuple[float, float]:
    return -75, -n - 0.5


def report(
    n: int,
    visits: int,
    month: int = 1,
    filed: tuple[int, int] = (2, 1),
    year: int = 2024,
) -> dict:
    fields = {"codigo_unico": n, "ubigeo": code(n), "nro_total_atenciones": str(visits)}
    return fields | {
        "file_year": str(year),
        "mes": str(month),
        "reported_at": datetime(year, *filed, tzinfo=UTC),
    }


_SETTLEMENT_DISTRICT_IDS = [
    n for n, count in zip(DISTRICT_IDS, (1, 5, 2, 3, 3)) for _ in range(count)
]
_FACILITIES = [
    {
        "row_no": row_no,
        "codigo_unico": 99 if n == 2 else row_no,
        "nombre": f"Post {row_no}",
        "ubigeo": code(n),
    }
    | dict(zip(("norte", "este"), map(str, district_centre(n))))
    for row_no, n in enumerate(_SETTLEMENT_DISTRICT_IDS)
]
_REPORTS = [
    report(1, 300),
    report(1, 100, filed=(3, 1)),
    report(3, 200),
    report(4, 320),
    report(5, 160),
]


def _file(name: str, separator: str, rows: list[dict], *columns: str) -> list[dict]:
    return make_raw_records(
        {
            name: [
                separator.join(columns),
                *(separator.join(row[key] for key in columns) for row in rows),
            ]
        }
    )


TABLES = {
    "districts": [
        {
            "fid": n,
            "iddist": code(n),
            "distrito": f"D{n}",
            "geometry": [[district_outline(n)]],
        }
        for n in DISTRICT_IDS
    ],
    "settlements": [
        {"objectid": n, "pob_censo": str(10 * n), "geometry": district_centre(n)}
        for n in DISTRICT_IDS
    ],
    "facilities": _FACILITIES,
    "emergency_activity": [*_REPORTS, _REPORTS[0], report(2, 7, year=2023)],
    "register_lines": _file(
        "register.csv", ",", _FACILITIES, "nombre", "ubigeo", "norte", "este"
    ),
    "activity_lines": _file(
        "emergencia_ipress_2024.csv", ";", _REPORTS, "ubigeo", "nro_total_atenciones"
    ),
}
