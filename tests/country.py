"""Synthetic test data for a small country. Edge-case and malformed rows are intentional."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carereach.sources.tables import SCHEMAS

_POINT_TYPE = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "struct": _POINT_TYPE,
    "array": pa.list_(pa.list_(pa.list_(_POINT_TYPE))),
}


def make_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Columns missing from a row are null."""
    columns = (column.split() for column in " ".join(SCHEMAS[name].split()).split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(column, _ARROW_TYPES[dtype.split("<")[0]]) for column, dtype in columns]
        ),
    )


def write_tables(directory: Path, **tables: list[dict]) -> str:
    directory.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def write_files(
    directory: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes(line_ending.join(lines).encode("latin-1"))
    return str(directory)


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def feature(geometry_type: str, coordinates: list, **properties) -> str:
    return json.dumps(
        {
            "properties": properties,
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
    )


def make_raw_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "raw_line": line.encode("latin-1")}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_numbered_rows(columns: str, rows: list[tuple]) -> list[dict]:
    return [
        dict(zip(columns.split(), (row_no, *row))) for row_no, row in enumerate(rows, 1)
    ]


_DISTRICTS = [
    (
        "10101",
        "Álamo",
        [[box(-76, -10, -75.5, -9.5), box(-75.875, -9.875, -75.75, -9.75)]],
    ),
    (
        "010102.0",
        "Brezo",
        [[box(-75.5, -10, -75, -9.5)[::-1]], [box(-74.5, -10, -74.375, -9.875)]],
    ),
    (
        "010102.0",
        "Brezo",
        [[box(-75.5, -10, -75, -9.5)[::-1]], [box(-74.5, -10, -74.375, -9.875)]],
    ),
    ("\xa0010201\t", None, [[box(-76, -9.5, -75.5, -9)]]),
    ("010201", "Drawn twice", [[box(-75.625, -9.25, -75.25, -8.875)]]),
    (
        "020101",
        "Bow tie",
        [[[(-75, -9), (-74.5, -8.5), (-74.5, -9), (-75, -8.5), (-75, -9)]]],
    ),
    (None, 'No code, "quoted"\nname ', [[box(-75, -9.5, -74.75, -9.25)]]),
    ("0201025", "", [[box(-72, -5, -71.5, -4.5)]]),
    ("020103", "No geometry", None),
    ("020103", "No geometry", None),
    ("020103", "No geometry", []),
    ("020104", "Open ring", [[box(-76, -10, -75, -9)[:-1]]]),
    ("020105", "Not finite", [[box(-76, -10, nan, -9)]]),
    (" ", "Empty polygon", [[box(-76, -10, -75, -9)], []]),
]


def _generate_settlements(rng: random.Random) -> list[dict]:
    edge_case_points = [
        *[
            (-75.5, -9.75),
            (-75.5, -9.5),
            (-75.8125, -9.8125),
            (-75.75, -9.8125),
            (-74.75, -8.75),
            (-74.4, -9.9),
        ],
        *[
            None,
            (nan, nan),
            (-75.2, None),
            (inf, -9.0),
            (0.0, 0.0),
            (-9.7, -75.3),
            (-75.3, 9.7),
            (1e300, -1e300),
        ],
    ]
    random_points = [
        (rng.uniform(-76.2, -74.3), rng.uniform(-10.2, -8.3)) for _ in range(120)
    ]
    remote_points = [
        (rng.uniform(-73.3, -73), rng.uniform(-7.3, -7)) for _ in range(40)
    ]
    populations = [
        "12",
        " 7 ",
        "12.9",
        "-3",
        "1e3",
        "1,204",
        "nan",
        "12d",
        "",
        None,
        "3000000000",
        "250",
        "40",
    ]
    categories = ["ANEXO", "caserío ", "CIUDAD", "", None]
    points = [
        *edge_case_points,
        *random_points,
        *remote_points,
        *[(-75.25, -9.75)] * 80,
    ]
    rows = [
        (
            f"Place {rng.randrange(9)}",
            rng.choice(categories),
            nan,
            rng.choice(populations),
            point,
        )
        for point in points
    ]
    numbered_rows = _make_numbered_rows(
        "objectid nom_poblad cat_poblad x pob_censo geometry", rows
    )
    return numbered_rows + numbered_rows[:20]


def _generate_facility_fields(rng: random.Random) -> dict:
    edge_case_coords = [
        *[
            ("-75.5", "-9.75"),
            ("-75.25", "-9.75"),
            (" -75.25 ", "-975e-2"),
            ("-75.2505", "-9.7505"),
            ("-81.5", "0"),
        ],
        *[
            ("-9.7", "-75.3"),
            ("75.3", "9.7"),
            ("0", "0"),
            ("ND", None),
            ("-75,3", "-9,7"),
            ("450000", "8900000"),
        ],
    ]
    random_coords = (f"{rng.uniform(-76, -74.6):.6f}", f"{rng.uniform(-10, -9):.6f}")
    norte, este = rng.choice(edge_case_coords) if rng.random() < 0.6 else random_coords
    return {
        "codigo_unico": rng.choice([None, 1, 1, 1, *range(1, 40)]),
        "nombre": rng.choice(
            ["Posta Álamo", " POSTA  ALAMO", "Centro Brezo", "", None]
        ),
        "categoria": rng.choice(
            ["POSTA", " posta ", "policlínico", "POLICLINICO", "HOSPITAL", None]
        ),
        "ubigeo": rng.choice(
            ["10101", "10101.0", " 010102 ", "010201", "020101", "999999", "", None]
        ),
        "norte": norte,
        "este": este,
        "camas": rng.choice(["0", "4", "1,204", "30", "-1", "S/D", None]),
    }


def _generate_facilities(rng: random.Random) -> list[dict]:
    rows = [_generate_facility_fields(rng) for _ in range(70)]
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows + rows[:10], 1)]


def _generate_updates(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        *(datetime(2025, month, 1, tzinfo=UTC) for month in range(1, 6)),
    ]
    rows = []
    for update_id in range(60):
        closed = rng.random() < 0.3
        change = {
            "update_id": update_id,
            "changed_at": rng.choice(timestamps),
            "closed": closed,
        }
        fields = {} if closed else _generate_facility_fields(rng)
        rows.append(
            {
                **fields,
                **change,
                "codigo_unico": rng.choice([None, 1, 1, 1, *range(20, 50)]),
            }
        )
    return rows + rows[:6]


def _generate_activity(rng: random.Random) -> list[dict]:
    counts = [
        "1,204",
        "12.5",
        " 12 ",
        "-3",
        "12e0",
        "12d",
        "S/D",
        "nan",
        "",
        None,
        *map(str, range(10, 60)),
    ]
    rows = []
    for _ in range(700):
        offset = timedelta(days=45 * rng.randrange(22), seconds=rng.randrange(-1, 2))
        reported_at = datetime(2023, 1, 2, tzinfo=UTC) + offset
        year = rng.choice(
            ["2024"] * 8 + ["2023"] * 4 + ["2025", "2025", "2021", "rev", "", "02024"]
        )
        rows.append(
            {
                "codigo_unico": rng.choice(
                    [None, 77, *[1] * 8, *[2, 3] * 4, *range(4, 9)]
                ),
                "file_year": year,
                "mes": rng.choice(
                    [*map(str, range(1, 13)), "03", "3.0", "2.5", "13", "1e99", None]
                ),
                "ubigeo": rng.choice(
                    [
                        "010101",
                        "10101.0",
                        "10102",
                        "010201",
                        "0201025",
                        "999999",
                        " ",
                        None,
                    ]
                ),
                "sexo": rng.choice(["F", " f", "M", "S/D", None]),
                "edad": rng.choice(["00-11", "60 ", "18-29", None]),
                "nro_total_atenciones": rng.choice(counts),
                "nro_total_atendidos": rng.choice(counts),
                "observacion": rng.choice([None, None, "", "long remark " * 500]),
                "reported_at": (
                    None if year == "2021" or rng.random() < 0.05 else reported_at
                ),
            }
        )
    return rows + rows[:30] + rows[:1] * 300


ACTIVITY_FILES = {
    "emergencia_ipress_a_2024.csv": [
        "",
        "UBIGEO;Nro Total/Atenciones;Razon Soc.;Mes;MES;Nota (1, 2);",
        '10101;"1,204";"Posta ""A""; anexo";3;4;x;y',
        "",
        '010102;12;5" pipe',
        '010102;12;5" pipe',
        '010201;7;"two\nlines"',
        ";;;",
    ],
    "emergencia_ipress_b 1+%_2024.csv": [
        '"Razon-Soc";NRO_TOTAL_ATENCIONES;Ubigeo;Año;Line No',
        '5" pipe;12;010102',
        "Ñandú;30;010201;2024;9",
    ],
    "emergencia_ipress_b_2023.csv": [
        "ubigeo;nro_total_atenciones;razon_soc",
        '010102;12;5" pipe',
    ],
    "emergencia_ipress_c_2024.csv": [
        "UBIGEO,NRO_TOTAL_ATENCIONES",
        "010101,5",
        "010101,6",
    ],
    "emergencia_ipress_d_2024_rev.csv": ["UBIGEO;NRO_TOTAL_ATENCIONES", "010101;S/D"],
    "emergencia_ipress_e_2024.csv": ["UBIGEO;NRO_TOTAL_ATENCIONES"],
    "emergencia_ipress_0_2024.csv": [
        "UBIGEO;CONSULTAS",
        "010101;5",
        "010101;5;too many",
    ],
    "emergencia_ipress_g_2024.csv": [
        "UBIGEO;NRO_TOTAL_ATENCIONES",
        '010101;"unclosed',
        "010101;5",
    ],
    "emergencia_ipress_h_2024.csv": ["UBIGEO;NRO_TOTAL_ATENCIONES", '"010101"x;5'],
    "emergencia_ipress_z_2024.csv.bak": ["UBIGEO;NRO_TOTAL_ATENCIONES", "010101;500"],
}

REGISTER_FILES = {
    "registro_a.csv": [
        "Código Único,Nombre del establecimiento,UBIGEO,Dirección,NORTE,ESTE,N° Camas",
        '007,Posta Álamo,10101,"Calle 1, ""alta""\n\nsegundo piso",-75.9,-9.6,4',
        "",
        "008, Centro ,010102,,-75.5,-9.75",
        '009,"unclosed,010102,,-75.1,-9.6,1',
        "010,Short",
        '011,"text"after,010102',
        "012,Long,010102,,-75.1,-9.6,1,extra",
        '013,"\nstarts and ends\n",010201,",\n",-75.7,-9.2,""',
    ],
    "registro_b.csv": [
        " CÓDIGO-ÚNICO ,Este,Norte,Ubigeo,Nombre del / Establecimiento,UBIGEO",
        "008,-9.75,-75.5,010102, Centro ,ignored",
    ],
}

_POINT_FEATURES = [
    (
        "a",
        4326,
        feature(
            "Point",
            [-75.5, -9.5, 3000],
            NOM_POBLAD=" Álamo",
            CODIGOU="1",
            UBIGEO=10101,
            POB=8.9,
        ),
    ),
    (
        "b",
        32718,
        feature("Point", [500000, 10000000], ubigeo=None, cod_ubigeo="010102"),
    ),
    ("b", None, feature("Point", [-75.5, -9.5])),
]

_BOW_TIE = [(-76, -10), (-74.5, -8.5), (-74.5, -10), (-76, -8.5), (-76, -10)]
_ZONE_FEATURES = [
    (
        "a",
        feature(
            "Polygon",
            [box(-75.75, -9.875, -75, -9.25), box(-75.375, -9.625, -75.125, -9.375)],
            IDDIST=10101,
        ),
    ),
    (
        "a",
        feature(
            "MultiPolygon",
            [[box(-75.25, -9.75, -75.24, -9.74)], [box(-74, -9, -73.9, -8.9)]],
            Distrito="Two",
        ),
    ),
    ("b", feature("Polygon", [_BOW_TIE], codccpp="0101010001")),
    (
        "b",
        feature("Polygon", [box(-60, 5, -59.99, 5.01)], ubigeo=None, iddist="010101"),
    ),
    (
        "b",
        feature("Polygon", [box(-60, 5, -59.99, 5.01)], ubigeo=None, iddist="010101"),
    ),
    (
        "b",
        feature(
            "Polygon", [[(-75.9, -9.9), (-75.8, -9.8), (-75.6, -9.6), (-75.9, -9.9)]]
        ),
    ),
    ("b", feature("Polygon", [box(-76, -10, -75, -9)[:-1]])),
    ("b", feature("Polygon", [])),
    ("b", feature("Point", [-75.5, -9.5])),
    ("b", feature("Polygon", [box(-76, -10, -75, -9)])[:-1]),
    ("b", None),
]

TABLES = {
    "districts": _make_numbered_rows("fid iddist distrito geometry", _DISTRICTS),
    "settlements": _generate_settlements(random.Random(1)),
    "facilities": _generate_facilities(random.Random(2)),
    "facility_updates": _generate_updates(random.Random(3)),
    "emergency_activity": _generate_activity(random.Random(4)),
    "activity_lines": make_raw_records(ACTIVITY_FILES),
    "register_lines": make_raw_records(REGISTER_FILES),
    "point_features": _make_numbered_rows(
        "feature_id layer epsg feature", _POINT_FEATURES
    ),
    "polygon_features": _make_numbered_rows("feature_id layer feature", _ZONE_FEATURES),
}
