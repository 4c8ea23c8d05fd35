"""DataFrame helpers shared by the operators: passing through input columns, joining by id, and sampling."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from carereach.llm.text import sanitize_text
from carereach.runtime import get_broadcast_row_limit, checkpoint, checkpoint_with_stats

# Oversample by this factor so that sampling variance and duplicates rarely leave the sample too small.
_OVERSAMPLING_FACTOR = 1.5


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns of the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that they cannot collide with the working columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse `pack_rows` and append `result_cols`, replacing input columns of the same names."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns that Spark can hash, for use as a deterministic tie-breaker."""
    names = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    columns = [col(f"`{name.replace('`', '``')}`") for name in names]
    return xxhash64(*columns, *(column.isNull() for column in columns))


def with_join_hint(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a narrow table for a join by id: broadcast if its row count is within the limit, otherwise sort-merge."""
    if n_rows is None:
        df, n_rows, _ = checkpoint_with_stats(df)
    return df.hint(
        "broadcast" if n_rows <= get_broadcast_row_limit(df.sparkSession) else "merge"
    )


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1), so a retried task samples the same rows."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def _with_label_counts(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a non-null `label`, each with its label's `count`, and the number of distinct labels."""
    examples = examples.filter("label IS NOT NULL")
    counts, n_labels, stats = checkpoint_with_stats(
        examples.groupBy("label").count(), total=F.sum("count")
    )
    if n_labels <= 1:
        # Spark would plan the join on a constant label as a cross join.
        return examples.withColumn("count", lit(stats["total"] or 0)), n_labels
    return examples.join(with_join_hint(counts, n_labels), "label"), n_labels


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_label: int
) -> DataFrame:
    """Sample about `per_label` training candidates per label (all of them if there are fewer), with `label_col`.

    Ids are sampled before the join, so the texts are not shuffled regardless of the number of labels.
    """
    id_labels = labels.select(col(id_col).alias("id"), col(label_col).alias("label"))
    with_counts, _ = _with_label_counts(
        checkpoint(
            id_labels.join(docs.select(col(id_col).alias("id")), "id", "left_semi")
        )
    )
    sampled = (
        with_counts.filter(lot("id") * col("count") < per_label)
        .select("id", "label")
        .toDF(id_col, label_col)
    )
    return docs.drop(label_col).join(with_join_hint(sampled), id_col)


def sample_texts(
    df: DataFrame, text: Column, label: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified training sample of distinct, untruncated texts and their labels, in pseudo-random order.

    Each label gets an equal share of `max_rows` and `max_bytes`; if it exceeds its byte quota, its longest texts
    are dropped. Rows with a null label or an empty text are excluded.
    """
    examples, n_labels = _with_label_counts(
        df.select(text.alias("text"), label.alias("label"))
    )
    row_quota = max_rows // max(n_labels, 1)
    byte_quota = max_bytes // max(n_labels, 1)
    if not row_quota:
        raise ValueError(f"A sample of {max_rows} rows can't hold {n_labels} labels.")
    sampled = (
        examples.filter(
            (lot("text") * col("count") < _OVERSAMPLING_FACTOR * row_quota)
            & (col("text") != "")
        )
        .select(
            sanitize_text(col("text")).alias("text"), "label", lot("text").alias("lot")
        )
        .distinct()
    )
    by_label = Window.partitionBy("label")
    text_bytes = octet_length("text")
    row_limited = sampled.withColumn(
        "place", row_number().over(by_label.orderBy("lot"))
    ).filter(col("place") <= row_quota)
    byte_limited = row_limited.withColumn(
        "total", F.sum(text_bytes).over(by_label.orderBy(text_bytes, "lot"))
    ).filter(col("total") <= byte_quota)
    return (
        byte_limited.select("text", "label", "place")
        .toArrow()
        .sort_by([("place", "ascending"), ("label", "ascending")])
    )
