"""Tests for parsing and normalizing numbers, codes and names from raw text."""

import pytest

from carereach.functions import text


def assert_column_transform(spark, transform, cases: dict) -> None:
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert dict(df.select("value", transform("value")).collect()) == cases


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_number_parses_only_finite_decimals(spark):
    valid_cases = {
        "12": 12,
        " \t-1.5\n": -1.5,
        "+.5": 0.5,
        "5.": 5,
        "1E3": 1000,
        "\v7\f": 7,
        "1e-999": 0,
    }
    invalid_inputs = ["nan", "inf", "Infinity", "1d", "1f", "0x1p3", "-7,5", "1e999"]
    invalid_inputs += ["", ".", "1 2", "١٢", "\xa01", "\x001", None]
    assert_column_transform(
        spark, text.number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_count_value_ignores_commas(spark):
    assert_column_transform(
        spark,
        text.count_value,
        {"1,204": 1204, "1,5": 15, " 12 ": 12, ",": None, "S/D": None, "00-11": None},
    )


def test_population_truncates_to_integer_and_defaults_to_zero(spark):
    valid_cases = {
        "12.9": 12,
        "-3.9": -3,
        "2147483647.5": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    assert_column_transform(
        spark,
        text.population,
        valid_cases
        | dict.fromkeys(["2147483648", "1e300", "1,204", "nan", "", None], 0),
    )


def test_district_codes_are_padded_but_never_truncated(spark):
    equivalent_cases = dict.fromkeys(
        ["10101", "10101.0", " 010101 ", "\xa010101\N{IDEOGRAPHIC SPACE}", "10101\t.0"],
        "010101",
    )
    edge_cases = {
        "1234567": "1234567",
        "1.0.0": "0001.0",
        "10101.0 ": "10101.0",
        "10101.0\n": "10101.0",
    }
    assert_column_transform(
        spark,
        text.district_code,
        equivalent_cases | edge_cases | dict.fromkeys(["", " ", ".0", None]),
    )


def test_folded_name_normalizes_case_accents_and_whitespace(spark):
    variants = [
        "Posta Álamo",
        " POSTA\t ALAMO\n",
        "posta a\N{COMBINING ACUTE ACCENT}lamo",
    ]
    assert_column_transform(
        spark,
        text.folded_name,
        dict.fromkeys(variants, "POSTA ALAMO") | {"  ": "", None: None},
    )


def test_headers_are_normalized_to_column_names(spark):
    cases = {
        " Código Único ": "código_único",
        "Nro Total/Atenciones": "nro_total_atenciones",
        "N° (x)": "n_x",
    }
    assert_column_transform(
        spark,
        lambda header: text.normalize_column_names(f"array({header})")[0],
        cases | {"Año -\xa0Mes": "año_mes"},
    )
