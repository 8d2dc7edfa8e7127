"""Compute the coverage of planned intervals by actual intervals without a range join.

A sweep line runs over each key's interval endpoints. Running totals track how many actual intervals
have started and ended by each timestamp, and how much time they have covered. A planned interval's
metrics are the differences between the totals at its two endpoints.

Running totals are computed within each day and then offset by the preceding days' totals. This
spreads a hot key over one window partition per day, each with at most one row per timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.times import microseconds_to_minutes, microseconds_between
from tillhouse.operators.keys import aggregate, join_lookup
from tillhouse.session import checkpoint

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def compute_interval_coverage(
    planned_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Measure each planned interval's overlap with the actual intervals that have the same key.

    Both inputs have wall-clock columns `start` and `end`, with start before end, and each planned
    row has an `id` that is unique within its key. Intervals that only share an endpoint do not
    overlap. The result has the keys, `id`, `start`, `end` and:

        overlap_count     the number of overlapping actual intervals
        covered_minutes   the time covered by at least one of them
        wait_minutes      the time from `start` until coverage begins; null if there is no overlap
    """
    endpoints_df = checkpoint(
        planned_df.select(*keys, "start", "end", "id")
        .union(actual_df.selectExpr(*keys, "start", "end", "NULL AS id"))
        .selectExpr(
            *keys, "id", "stack(2, true, start, false, end) AS (is_start, moment)"
        )
        .selectExpr("*", "date(moment) AS day")
    )
    totals_df = join_lookup(
        endpoints_df.filter("id IS NOT NULL"),
        _build_timeline(endpoints_df, keys),
        [*keys, "moment"],
    )
    coverage_df = aggregate(
        totals_df,
        [*keys, "id"],
        start="min(moment)",
        end="max(moment)",
        overlap_count="sum(if(is_start, -ended, started_before))",
        covered="max(covered) - min(covered)",
        first_covered="min(first_covered) FILTER (WHERE is_start)",
    )
    wait_expr = microseconds_to_minutes(microseconds_between("start", "first_covered"))
    return coverage_df.selectExpr(
        "* EXCEPT (covered, first_covered)",
        f"{microseconds_to_minutes('covered')} AS covered_minutes",
        f"CASE WHEN overlap_count > 0 THEN {wait_expr} END AS wait_minutes",
    )


def _build_timeline(endpoints_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    events_df = aggregate(
        endpoints_df,
        [*keys, "day", "moment"],
        starts="count_if(id IS NULL AND is_start)",
        stops="count_if(id IS NULL AND NOT is_start)",
    ).selectExpr("*", f"{microseconds_between(_EPOCH, 'moment')} AS time")
    counts_df = _add_running_aggregates(
        events_df,
        keys,
        sums={"started": "starts", "ended": "stops"},
        next_values={"next_start": "CASE WHEN starts > 0 THEN moment END"},
    )
    # Accumulate duration by adding each covered span's end time and subtracting its start time.
    active_before = "int(started - starts > ended - stops)"
    active_after = "int(started > ended)"
    durations_df = _add_running_aggregates(
        counts_df,
        keys,
        sums={"stretches": f"({active_before} - {active_after}) * time"},
    )
    return durations_df.selectExpr(
        *keys,
        "moment",
        "started - starts AS started_before",
        "ended",
        f"stretches + {active_after} * time AS covered",
        "if(started > ended, moment, next_start) AS first_covered",
    )


def _add_running_aggregates(
    events_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    next_values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative sums and forward-looking minimums, both including the current row."""
    next_values = next_values or {}
    partition_by = ", ".join(keys)
    daily_df = aggregate(
        events_df,
        [*keys, "day"],
        **{name: f"sum({expr})" for name, expr in sums.items()},
        **{name: f"min({expr})" for name, expr in next_values.items()},
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    earlier_days_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY day {preceding_frame})"
    )
    later_days_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY day DESC {preceding_frame})"
    )
    carryover_df = daily_df.selectExpr(
        *keys,
        "day",
        *(
            f"coalesce(sum({name}) {earlier_days_window}, 0) AS carried_{name}"
            for name in sums
        ),
        *(f"min({name}) {later_days_window} AS carried_{name}" for name in next_values),
    )
    running_window = f"OVER (PARTITION BY {partition_by}, day ORDER BY moment)"
    lookahead_window = f"OVER (PARTITION BY {partition_by}, day ORDER BY moment DESC)"
    return events_df.join(carryover_df, [*keys, "day"]).selectExpr(
        *events_df.columns,
        *(
            f"carried_{name} + sum({expr}) {running_window} AS {name}"
            for name, expr in sums.items()
        ),
        *(
            f"least(carried_{name}, min({expr}) {lookahead_window}) AS {name}"
            for name, expr in next_values.items()
        ),
    )
