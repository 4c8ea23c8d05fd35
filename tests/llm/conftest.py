"""Edge-case DataFrame fixtures that every operator must handle."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, make_df


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit("k"), lit(1))
    }
    make_df(spark, EDGE_CASE_ROWS).withColumns(extra_columns).coalesce(2).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_df(spark, [])
