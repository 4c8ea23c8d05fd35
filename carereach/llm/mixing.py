"""Interleave sources so that every prefix of the stream has the target weights, with built-in functions only.

This is Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996). Block k (zero-based) of a source of weight w is
released at slot floor(k / w) and is due before slot ceil((k + 1) / w). Every slot goes to the released block
with the earliest deadline. After t slots, each source's block count differs from w * t by less than one.

Weights are converted to integer shares, and the schedule repeats with a period equal to their sum. Only one period
is scheduled, in parallel windows and only as far as the sources have blocks; each document's slot is derived from
it arithmetically. No step moves all documents, or all documents of one source, into a single partition.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    from_json,
    inline,
    least,
    lit,
    struct,
)

from carereach.llm.deadlines import schedule_earliest_deadline_first
from carereach.llm.frames import lot, pack_rows, row_hash, unpack_rows
from carereach.llm.ranges import (
    checkpoint_and_detect_skew,
    compute_prefix_sums,
    with_unique_keys,
)
from carereach.operators.lookup import lookup_join
from carereach.runtime import CheckpointResult, checkpoint, checkpoint_with_stats

SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mixture",
)
_BANDS_PER_TASK = 4
_WINDOW_SLOTS = 512
_MAX_PERIOD = 1 << 62


def _release_sql(block_col: str, share_col: str) -> str:
    return f"CAST({block_col} AS DECIMAL(19)) * period DIV {share_col}"


def _deadline_sql(block_col: str, share_col: str) -> str:
    return f"(CAST({block_col} + 1 AS DECIMAL(19)) * period + {share_col} - 1) DIV {share_col}"


def _null_safe_source_key(name: Column) -> Column:
    """Wrap the source name in a struct so that null sources match in joins."""
    return struct(name.cast("string").alias("name"))


def _to_integer_shares(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Convert the positive weights to integers with the same proportions, up to floating-point precision."""
    max_weight, ratios = max(weights.values()), {}
    for source, weight in weights.items():
        if weight:
            ratio = Fraction(weight / max_weight)
            approx_ratio = ratio.limit_denominator(10**7)
            ratios[source] = (
                approx_ratio
                if math.isclose(approx_ratio, ratio, rel_tol=1e-15)
                else ratio
            )
    common_denominator = math.lcm(*{ratio.denominator for ratio in ratios.values()})
    scale = min(
        common_denominator, _MAX_PERIOD // math.ceil(math.fsum(ratios.values()))
    )
    return {source: math.ceil(ratio * scale) for source, ratio in ratios.items()}


def _join_explicit_weights(
    sources: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    if not all(
        math.isfinite(weight) and weight >= 0 for weight in weights.values()
    ) or not any(weights.values()):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    weights_json = json.dumps(
        [
            {"source": {"name": name}, "weight": n}
            for name, n in _to_integer_shares(weights).items()
        ]
    )
    entries = from_json(
        lit(weights_json), "array<struct<source: struct<name: string>, weight: bigint>>"
    )
    return sources.join(
        broadcast(
            sources.sparkSession.range(1, numPartitions=1).select(inline(entries))
        ),
        "source",
    )


def _compute_source_weights(
    rows: DataFrame, weights: Mapping[str | None, float] | None, damping: float
) -> DataFrame:
    """Return the `weight` and `n_docs` of each `source`, omitting sources without a weight."""
    counts = rows.groupBy("source").agg(count("*").alias("n_docs"))
    sources, _, stats = checkpoint_with_stats(counts, average=avg("n_docs"))
    if weights is not None:
        return _join_explicit_weights(sources, weights)
    damping_factor = least(
        lit(1), F.pow((stats["average"] or 0) / col("n_docs"), float(damping))
    )
    return sources.withColumn("weight", ceil(col("n_docs") * damping_factor))


def _build_lanes(source_weights: DataFrame, block_docs: int) -> CheckpointResult:
    """Assign each source a `lane` index by descending weight, with its `n_blocks` and its `share` of the `period`."""
    keyed = source_weights.selectExpr(
        "*", "struct(-weight AS lightness, source) AS key", "n_docs AS size"
    )
    keyed, _, stats = checkpoint_with_stats(keyed, period=F.sum("weight"))
    ranked = compute_prefix_sums(keyed).add_to(keyed)
    lanes = ranked.selectExpr(
        "source",
        "n_docs",
        "byte AS docs_before",
        f"(n_docs + {block_docs - 1}) DIV {block_docs} AS n_blocks",
        "rank - 1 AS lane",
        "weight AS share",
        f"{stats['period'] or 1}L AS period",
    )
    return checkpoint_with_stats(lanes, n_docs=F.sum("n_docs"))


def _schedule_period(lanes: CheckpointResult) -> CheckpointResult:
    """Compute the slot within a period (`beat`) of each `lane`'s `nth` block, up to and including its first missing one.

    Adjacent lanes with the same share and block count always take their slots in order, so they are queued as one batch.
    """
    block_counts = lanes.rows.selectExpr(
        "lane", "share", "period", "least(share, n_blocks + 1) AS n"
    )
    run_starts = block_counts.join(
        block_counts.selectExpr("lane + 1 AS lane", "share", "n"),
        ["lane", "share", "n"],
        "left_anti",
    )
    runs, n_runs, _ = checkpoint_with_stats(
        run_starts.selectExpr(
            "*", f"lead(lane, 1, {lanes.size}L) OVER (ORDER BY lane) AS stop"
        )
    )
    window_size = max(_WINDOW_SLOTS, 2 * n_runs)
    n_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = runs.selectExpr(
        "*", f"explode(sequence(0L, n - 1, {window_size}L)) AS start"
    ).repartition(n_partitions)
    blocks = chunks.selectExpr(
        "*", f"explode(sequence(start, least(start + {window_size}, n) - 1)) AS nth"
    )
    timing_exprs = (
        f"{_release_sql('nth', 'share')} AS release",
        f"{_deadline_sql('nth', 'share')} AS deadline",
    )
    return checkpoint_with_stats(
        schedule_earliest_deadline_first(
            blocks.selectExpr("lane", "stop", "nth", *timing_exprs), window_size
        )
    )


def _with_slots(blocks: DataFrame, period: CheckpointResult) -> DataFrame:
    scheduled = lookup_join(
        blocks.withColumn("nth", expr("block % share")),
        period.rows,
        ["lane", "nth"],
        size=period.size,
    )
    return scheduled.withColumn("slot", expr("block DIV share * period + beat"))


def _with_global_row_number(bucketed: DataFrame) -> DataFrame:
    """Add a one-based global row number, `place`. Unlike bands, range partitions can split rows with the same `lot`."""
    keyed = with_unique_keys(
        bucketed.selectExpr("*", "struct(band, lane, lot, tie) AS key", "1L AS size")
    )
    return (
        compute_prefix_sums(checkpoint(keyed.select("key", "size")))
        .add_to(keyed)
        .withColumnRenamed("rank", "place")
    )


def _rank_within_source(rows: DataFrame, lanes: CheckpointResult) -> DataFrame:
    """Add a zero-based `rank` within each source, ordered by the pseudorandom sort key `lot`.

    Rows are split by lane and `lot` into buckets (`band`) of roughly equal size, which are assigned to partitions
    round-robin. Only the per-bucket counts go to a single partition. Rows with the same id have the same `lot`; if
    this skews a bucket, the same ranks are computed by range partitioning, at the cost of checkpointing the rows once.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_doc = _BANDS_PER_TASK * n_partitions / (lanes.figures["n_docs"] or 1)
    # Rows without a lane need no rank, so spread them across negative buckets.
    bucket_expr = f"int(coalesce(floor((docs_before + lot * n_docs) * {buckets_per_doc}D), -1 - floor(lot * {n_partitions}))) AS band"
    bucketed = lookup_join(rows, lanes.rows, ["source"], size=lanes.size).selectExpr(
        "* EXCEPT (source)", bucket_expr
    )

    bucket_counts = bucketed.groupBy("band").agg(count("*").alias("n_rows"))
    total_exprs = (
        "sum(n_rows) OVER (ORDER BY band) - n_rows AS start",
        "sum(IF(band < 0, n_rows, 0)) OVER () AS unranked",
    )
    bucket_starts, is_skewed = checkpoint_and_detect_skew(
        bucket_counts.selectExpr("*", *total_exprs)
    )
    if is_skewed:
        numbered = _with_global_row_number(bucketed)
        offset_expr = "-unranked"
    else:
        row_number = F.row_number().over(
            Window.partitionBy("band").orderBy("lane", "lot", "tie")
        )
        numbered = bucketed.repartitionById(n_partitions, "band").withColumn(
            "place", row_number
        )
        offset_expr = "start - unranked"
    offsets = bucket_starts.filter("band >= 0").selectExpr(
        "band", f"{offset_expr} AS earlier"
    )
    rank_expr = "earlier + place - 1 - docs_before AS rank"
    return numbered.join(broadcast(offsets), "band", "left").selectExpr(
        "row", "lane", "share", "period", rank_expr
    )


def _build_schedule(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_docs: int = 1,
    damping: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    if block_docs < 1:
        raise ValueError("A block needs at least one document.")
    rows = pack_rows(
        docs,
        source=_null_safe_source_key(col(source_col)),
        lot=lot(id_col, lit(seed)),
        tie=row_hash(docs),
    )
    lanes = _build_lanes(_compute_source_weights(rows, weights, damping), block_docs)
    period = _schedule_period(lanes)

    end_slot_df = _with_slots(
        lanes.rows.withColumn("block", col("n_blocks")), period
    ).selectExpr("coalesce(min(slot), 0)")
    blocks = _rank_within_source(rows, lanes).withColumn(
        "block", expr(f"rank DIV {block_docs}")
    )
    return _with_slots(blocks, period).selectExpr(
        "row",
        "share / period AS target_weight",
        "block",
        f"{_release_sql('block', 'share')} AS release",
        f"{_deadline_sql('block', 'share')} AS deadline",
        "slot",
        f"slot * {block_docs} + rank % {block_docs} AS position",
        f"coalesce(slot < {end_slot_df.first()[0]}, false) AS in_mixture",
    )


def schedule_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, **options
) -> DataFrame:
    """Add the `SCHEDULE_COLUMNS` to every row, replacing existing columns of those names. `position` orders the stream.

    Each source (`source_col`) is shuffled by a hash of `id_col` and `seed`, and split into blocks of `block_docs`
    documents. `weights` gives the sources' proportions, in documents. By default, a source's weight is its document
    count, divided by `x ** damping` if the source is x > 1 times the average size.

    The mixture ends at the first slot whose source is exhausted. Later rows keep their slots, with gaps between
    them, and have `in_mixture` false. Regardless of the number of sources or how small their weights are, each
    keeps its own weight, stays within one block of its target, and can end the mixture.

    Null is a valid source, with the key None. Rows of a source without a weight have null schedule values, and
    weights of absent sources are ignored. Rows with duplicate or null ids, and duplicate rows, each get a distinct
    position. The schedule does not depend on the text. An empty input gives an empty schedule.
    """
    return unpack_rows(_build_schedule(docs, weights, **options), *SCHEDULE_COLUMNS)


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, **options
) -> DataFrame:
    """Return the rows that `schedule_sources` marks `in_mixture`, sorted by position, with only their input columns."""
    return unpack_rows(
        _build_schedule(docs, weights, **options)
        .filter("in_mixture")
        .orderBy("position")
    )
