"""Parse and normalize numbers, district codes and names from raw text.

Arguments are column names or SQL expressions. Escape column names that come from input data with `quoted`.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, regexp_replace, trim, upper

CODE_WIDTH = 6
REGION_WIDTH = 2
PROVINCE_WIDTH = 4

# A decimal number in ASCII digits. A plain cast would also accept 'nan', 'inf', '12d' and '0x1p3'.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
# Fast path for the common case, which can't overflow and so needs only one cast.
_SHORT_DECIMAL_PATTERN = r"\A-?\d{1,99}+\.?\d*+\z"

# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def first_existing_column(columns: Sequence[str], candidates: Iterable[str]) -> str:
    """Return SQL for the first of `candidates` present in `columns`, or for a null string if there is none."""
    return next(
        (quoted(name) for name in candidates if name in columns), "CAST(NULL AS STRING)"
    )


def trim_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from `text`."""
    return f"btrim({text}, '{_WHITESPACE_CHARS}')"


def is_finite(value: str) -> str:
    """Return a SQL predicate that is true for finite numbers and false for NaN and infinities."""
    return f"abs({value}) < double('inf')"


def _parse_decimal(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    is_valid = f"{text} RLIKE r'{_SHORT_DECIMAL_PATTERN}' OR ({text} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite(value)})"
    return f"IF({is_valid}, {value}, double(NULL))"


def number(text: str) -> Column:
    """Parse a finite decimal string as a double. Any other input becomes null."""
    return expr(_parse_decimal(text))


def count_value(text: str) -> Column:
    """Parse a count with optional comma thousands separators as a double. Invalid input becomes null."""
    return number(f"replace({text}, ',')")


def population(text: str) -> Column:
    """Parse a population as an integer, truncating toward zero. Invalid input or 32-bit overflow gives 0."""
    return expr(f"coalesce(try_cast({_parse_decimal(text)} AS INT), 0)")


def district_code(text: str) -> Column:
    """Normalize a district code, reversing spreadsheet number formatting: '10101.0' becomes '010101'.

    Overlong codes are never truncated, since they could then match another district. Blank codes become null.
    """
    stripped = trim_whitespace(
        f"IF(endswith({text}, '.0'), left({text}, length({text}) - 2), {text})"
    )
    return expr(f"""
        CASE WHEN length({stripped}) >= {CODE_WIDTH} THEN {stripped}
             WHEN {stripped} != '' THEN lpad({stripped}, {CODE_WIDTH}, '0') END""")


def explode_area_levels(*levels: str) -> Column:
    """Explode `ubigeo` into one (`level`, `area`) row per requested administrative level, plus a country row."""
    area_exprs = {
        "district": "ubigeo",
        "province": f"left(ubigeo, {PROVINCE_WIDTH})",
        "region": f"left(ubigeo, {REGION_WIDTH})",
    }
    entries = [
        *(f"'{level}', {area_exprs[level]}" for level in levels),
        "'country', 'all'",
    ]
    return expr(f"stack({len(entries)}, {', '.join(entries)}) AS (level, area)")


def is_digits(text: str, width: int) -> Column:
    """Check whether `text` consists of exactly `width` ASCII digits."""
    return expr(rf"{text} RLIKE r'\A[0-9]{{{width}}}\z'")


def normalize_column_names(headers: str) -> Column:
    """Convert an array of headers to snake_case, preserving accents: ' Año-Mes' becomes 'año_mes'."""
    snake_cased = (
        rf"regexp_replace(lower({trim_whitespace('title')}), r'(?U)[\s/-]+', '_')"
    )
    return expr(
        rf"transform({headers}, title -> regexp_replace({snake_cased}, r'[^\p{{L}}\p{{N}}_]', ''))"
    )


def _strip_accents(text: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_normalize(text, "NFD"), r"\p{M}", "")


def folded_name(text: str) -> Column:
    """Normalize a name for matching: strip accents, convert to upper case and collapse whitespace.

    Spark has no built-in Unicode decomposition, so accents are stripped in an Arrow UDF.
    """
    unaccented = arrow_udf(_strip_accents, "string")(expr(text))
    return trim(regexp_replace(upper(unaccented), r"\s+", " "))
