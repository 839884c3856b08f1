"""Exact quantiles for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from hazecast.operators.frames import aggregate, unpivot_sql
from hazecast.operators.joins import salted_join
from hazecast.storage.scratch import materialize

SKETCH_ACCURACY = 10_000


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
    spread_by: str,
) -> DataFrame:
    """Compute linearly interpolated quantiles, returning one row per group and ``measure`` with non-null values.

    The result has ``value_count`` and one column per entry in ``quantiles``. Spark's ``percentile`` holds
    all of a group's values in one task. To avoid that, a sketch first brackets each quantile within its
    guaranteed rank error. A second pass counts the values below the bracket, finds the nearest one above
    it and keeps the distinct values inside, so only those need to be sorted.
    """
    margin = 2 / SKETCH_ACCURACY
    probabilities = ", ".join(
        f"{max(p - margin, 0)}D, {min(p + margin, 1)}D" for p in quantiles.values()
    )
    sketches = (
        f"percentile_approx({name}, array({probabilities}), {SKETCH_ACCURACY}) AS _{name}"
        for name in measures
    )
    # Materialize so that all tasks see the same brackets: a sketch recomputed after executor loss can differ.
    brackets_df = materialize(aggregate(rows, keys, *sketches), "quantile-brackets")
    unpivoted_df = salted_join(rows, brackets_df, keys, spread_by).selectExpr(
        *keys,
        unpivot_sql(
            "measure", {name: {"value": name, "edges": f"_{name}"} for name in measures}
        ),
    )
    brackets = [
        (f"edges[{2 * i}]", f"edges[{2 * i + 1}]") for i in range(len(quantiles))
    ]
    in_bracket = " OR ".join(
        f"(value >= {lower} AND value <= {upper})" for lower, upper in brackets
    )
    interval_idx = " + ".join(f"int(value >= {lower})" for lower, _ in brackets)
    histogram_df = aggregate(
        unpivoted_df.where("value IS NOT NULL"),
        [
            *keys,
            "measure",
            f"{interval_idx} AS stretch",
            f"if({in_bracket}, value, NULL) AS kept",
        ],
        "count(*) AS size",
        "min(value) AS smallest",
        "max(value) AS largest",
    )
    group_window = f"PARTITION BY {', '.join(keys)}, measure"
    ranked_df = histogram_df.selectExpr(
        "*",
        f"sum(size) OVER ({group_window} ORDER BY smallest) - size AS first_rank",
        f"sum(size) OVER ({group_window}) AS value_count",
    )
    quantile_exprs = (
        f"{interpolated_quantile_sql(p, _value_at_rank)} AS {name}"
        for name, p in quantiles.items()
    )
    return aggregate(ranked_df, [*keys, "measure", "value_count"], *quantile_exprs)


def interpolated_quantile_sql(
    probability: float, value_at: Callable[[str], str]
) -> str:
    """Return SQL for a quantile of ``value_count`` values. ``value_at`` builds the SQL for the value at a 0-based rank."""
    rank = f"({probability}D * (value_count - 1))"
    lower = value_at(f"floor({rank})")
    upper = value_at(f"ceil({rank})")
    return f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"


def _value_at_rank(rank: str) -> str:
    """Return SQL for the value at ``rank``, which is in or next to a bracket and so is its histogram bin's min or max."""
    return f"""max(CASE WHEN {rank} = first_rank THEN smallest
                        WHEN {rank} > first_rank AND {rank} < first_rank + size THEN largest END)"""
