"""Synthetic texts and rows for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": "ka ri tu mo len sa ki vo ne ta hei lu".split(),
    "south": "ba do ña que lo mi zar es ro cí gue pa".split(),
    "east": "жи ра но ви ст ка ль мо пе ду ше ты".split(),
}


def generate_prose(seed: int, n_words: int = 120, lang: str = "north") -> str:
    """Generate deterministic sentences of synthetic words in the given language."""
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 1, 2, 1])[0] for word in words
    ).strip()


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


LONG_TEXT = generate_prose(0, 200_000)

# Covers nulls in every column; blank, very short and very long texts; and duplicate texts, IDs and rows.
EDGE_CASE_ROWS = [
    (1, None, "north", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "north", None),
    (4, "12 ... 3", "north", "b"),
    (5, "Ka", "north", "b"),
    (6, LONG_TEXT, "north", "a"),
    (7, generate_prose(7), "north", "b"),
    (7, generate_prose(7), "north", "b"),
    (8, generate_prose(7), "north", "a"),
    (9, generate_prose(9, lang="east") + " 😀\x00 ", "east", "a"),
    (9, generate_prose(10), None, None),
    (None, generate_prose(11, lang="south"), "south", "b"),
    (None, None, None, None),
]

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row key size part rank byte slot shard member first fingerprint component_id lot tie lane band block
    position score keep leaks label id good record count predicted lang_pred n_chars a.b""".split()
