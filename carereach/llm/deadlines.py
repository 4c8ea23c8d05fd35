"""Earliest-deadline-first (EDF) scheduling of single-slot jobs, in parallel windows using only built-in functions.

A batch holds one job per lane in [`lane`, `stop`), all with the same `nth`, `release` and `deadline`.
Slots with no pending job are idle. The busy slots are numbered by `turn` and split into windows.

The queue length at any turn depends only on the release times and is computed with prefix sums. The queue contents
follow from those lengths: the least urgent jobs remain, but the number released by a given turn is capped by the
minimum queue length since that turn. Each window can therefore compute its initial backlog independently, and the
result matches a single sequential pass over all slots.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from carereach.llm.frames import with_join_hint
from carereach.llm.ranges import compute_prefix_sums
from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint, checkpoint_with_stats

_QUEUE_TYPE = "ARRAY<STRUCT<deadline: BIGINT, lane: BIGINT, stop: BIGINT, nth: BIGINT, idle: BIGINT>>"


def _remaining_batch_sql(batch: str, start_lane: str) -> str:
    """Build SQL for a queue holding the batch's jobs from `start_lane` onward, or an empty queue if none remain."""
    remainder = f"struct({batch}.deadline, {start_lane}, {batch}.stop, {batch}.nth, {batch}.idle)"
    return f"CAST(IF({start_lane} < {batch}.stop, array({remainder}), array()) AS {_QUEUE_TYPE})"


# Starting with the least urgent, each batch keeps as many jobs as fit the capacity at its `place` and all later ones.
_PENDING_QUEUE_SQL = f"""
    aggregate(
        candidates,
        named_struct('rooms', rooms, 'queue', CAST(array() AS {_QUEUE_TYPE})),
        (state, own) -> transform(
            array(least(own.batch.stop - own.batch.lane, array_min(slice(state.rooms, own.place, size(rooms))))),
            kept -> IF(kept <= 0, state, named_struct(
                'rooms', transform(state.rooms, (room, i) -> IF(i + 1 < own.place, room, room - kept)),
                'queue', concat({_remaining_batch_sql("own.batch", "own.batch.stop - kept")}, state.queue)
            ))
        )[0],
        state -> state.queue
    )"""

# Assign a job to each turn of a window. An event is either a batch to enqueue, or null to dequeue one job.
_EARLIEST_DEADLINE_FIRST_SQL = f"""
    aggregate(
        events,
        named_struct('queue', CAST(array() AS {_QUEUE_TYPE}), 'picks', CAST(array() AS {_QUEUE_TYPE})),
        (state, batch) -> IF(
            batch IS NULL,
            named_struct(
                'queue', concat(
                    {_remaining_batch_sql("state.queue[0]", "state.queue[0].lane + 1")}, slice(state.queue, 2, size(state.queue))
                ),
                'picks', concat(state.picks, array(state.queue[0]))
            ),
            named_struct('queue', sort_array(concat(state.queue, array(batch))), 'picks', state.picks)
        ),
        state -> state.picks
    )"""


def _compute_arrivals(batches: DataFrame, window_size: int) -> tuple[DataFrame, int]:
    """Return one arrival row per `batch`, and the total job count.

    Each row has the release `turn`, the queue length before the batch (`waiting`) and the cumulative job count
    including it (`arrived`).
    """
    keyed = checkpoint(
        batches.selectExpr(
            "*", "struct(release, lane) AS key", "bigint(stop - lane) AS size"
        )
    )
    ranked = (
        compute_prefix_sums(keyed).add_to(keyed).withColumnRenamed("byte", "earlier")
    )
    ranked = checkpoint(
        ranked.selectExpr(
            "*", f"rank DIV {window_size} AS stretch", "release - earlier AS gap"
        )
    )
    max_gaps = ranked.groupBy("stretch").agg(F.max("gap").alias("gap"))
    gap_before_expr = "max(gap) OVER (ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_before"
    idle_expr = "greatest(gap_before, max(gap) OVER (PARTITION BY stretch ORDER BY rank)) AS idle"
    with_idle = ranked.join(
        with_join_hint(max_gaps.selectExpr("stretch", gap_before_expr)), "stretch"
    ).selectExpr("*", idle_expr)
    arrivals = with_idle.selectExpr(
        "struct(deadline, bigint(lane) AS lane, bigint(stop) AS stop, nth, idle) AS batch",
        "idle",
        "release - idle AS turn",
        f"(release - idle) DIV {window_size} AS window",
        "idle - gap AS waiting",
        "earlier + size AS arrived",
    )
    arrivals, _, stats = checkpoint_with_stats(arrivals, n_jobs=F.max("arrived"))
    return arrivals, stats["n_jobs"] or 0


def _compute_window_backlog(
    arrivals: DataFrame, window_size: int, n_windows: int
) -> DataFrame:
    """Return the unscheduled remainder of every earlier `batch` at the first `turn` of each `window`."""
    window_stats = arrivals.groupBy("window").agg(
        F.min("waiting").alias("fewest"), F.max("arrived").alias("arrived")
    )
    windows = (
        arrivals.sparkSession.range(n_windows)
        .toDF("window")
        .join(window_stats, "window", "left")
    )
    backlog_expr = f"max(arrived) OVER (ORDER BY window) - (window + 1) * {window_size} AS left_over"
    windows = windows.selectExpr("window AS passed", "fewest", backlog_expr)

    # A job never stays queued past its deadline or an idle slot.
    busy_period_ends = arrivals.groupBy("idle").agg(F.max("arrived").alias("pause"))
    later_arrivals_spec = "PARTITION BY window ORDER BY arrived DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    last_window_expr = (
        f"(least(batch.deadline - idle, pause) - 1) DIV {window_size} AS last_window"
    )
    spans = lookup_join(arrivals, busy_period_ends, ["idle"]).selectExpr(
        "*",
        f"min(waiting) OVER ({later_arrivals_spec}) AS fewest_after",
        last_window_expr,
    )
    crossed_windows_expr = "explode(sequence(window, last_window - 1)) AS passed"
    carryovers = spans.filter("last_window > window").selectExpr(
        "*", crossed_windows_expr
    )
    min_queue_expr = "least(IF(passed = window, fewest_after, fewest), left_over)"
    capacity_expr = (
        f"min({min_queue_expr}) OVER (PARTITION BY arrived ORDER BY passed) AS room"
    )
    with_capacity = carryovers.join(
        with_join_hint(windows, n_windows), "passed"
    ).selectExpr("passed", "arrived", "batch", capacity_expr)
    ranked = with_capacity.selectExpr(
        "*", "row_number() OVER (PARTITION BY passed ORDER BY arrived) AS place"
    )
    window_candidates = ranked.groupBy("passed").agg(
        expr("sort_array(collect_list(struct(batch, place)), false) AS candidates"),
        expr("sort_array(collect_list(struct(place, room))).room AS rooms"),
    )
    return window_candidates.selectExpr(
        "passed + 1 AS window",
        f"(passed + 1) * {window_size} AS turn",
        f"explode({_PENDING_QUEUE_SQL}) AS batch",
    )


def schedule_earliest_deadline_first(batches: DataFrame, window_size: int) -> DataFrame:
    """Assign a slot (`beat`) to the `nth` job of each `lane`. Ties go to the lower lane; deadlines must be feasible.

    `window_size` is the number of turns per window. It controls parallelism and does not affect the result.
    """
    arrivals, n_jobs = _compute_arrivals(batches, window_size)
    enqueued = arrivals.select("window", "turn", "batch").union(
        _compute_window_backlog(arrivals, window_size, -(-n_jobs // window_size))
    )
    n_partitions = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = enqueued.withColumn(
        "window", col("window").cast("int")
    ).repartitionById(n_partitions, "window")
    windows = partitioned.groupBy("window").agg(
        expr("collect_list(struct(2 * turn AS time, batch)) AS joining")
    )
    turns_expr = f"sequence(window * {window_size}L, least((window + 1) * {window_size}L, {n_jobs}) - 1)"
    dequeue_events_expr = f"transform({turns_expr}, turn -> named_struct('time', 2 * turn + 1, 'batch', NULL))"
    events = windows.selectExpr(
        "window", f"sort_array(concat(joining, {dequeue_events_expr})).batch AS events"
    )
    scheduled = events.selectExpr(
        "window", f"posexplode({_EARLIEST_DEADLINE_FIRST_SQL}) AS (turn, pick)"
    )
    return scheduled.selectExpr(
        "pick.lane", "pick.nth", f"window * {window_size}L + turn + pick.idle AS beat"
    )
