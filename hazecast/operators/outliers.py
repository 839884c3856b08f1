"""IQR outlier counts: values more than 1.5 interquartile ranges outside their group's quartiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from hazecast.operators.frames import aggregate, records_to_df, unpivot_sql
from hazecast.operators.joins import salted_join
from hazecast.operators.quantiles import (
    SKETCH_ACCURACY,
    exact_quantiles,
    interpolated_quantile_sql,
)
from hazecast.storage.scratch import materialize

# Groups with at most this many rows are sorted in a single task.
SORTED_GROUP_ROWS = 100_000

# Values this close to a fence are treated as equal to it, to allow for floating-point error.
FENCE_TOLERANCE = 1e-9

_QUARTILES = {"q1": 0.25, "q3": 0.75}
FENCES = (
    "q1 - 1.5D * (q3 - q1) AS lower_fence",
    "q3 + 1.5D * (q3 - q1) AS upper_fence",
)


def compute_iqr_outliers(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], spread_by: str
) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for each group and ``measure`` with non-null values.

    Group sizes are computed first. Small groups (usually all of them) need one shuffle; large groups
    stay distributed and take three passes instead.
    """
    large_groups_df = aggregate(rows, keys, "count(*) AS _size").where(
        f"_size > {SORTED_GROUP_ROWS}"
    )
    if large_groups_df.isEmpty():
        return _outliers_by_sorting(rows, keys, measures)
    with_size_df = salted_join(
        rows, materialize(large_groups_df, "large-groups"), keys, spread_by, "left"
    )
    large_group_rows_df = materialize(
        with_size_df.where("_size IS NOT NULL"), "large-group-rows"
    )
    return _outliers_by_sorting(
        with_size_df.where("_size IS NULL"), keys, measures
    ).unionByName(
        _outliers_by_bracketing(large_group_rows_df, keys, measures, spread_by)
    )


def _is_outlier_sql(value: str, prefix: str = "") -> str:
    return f"{value} < {prefix}lower_fence - {FENCE_TOLERANCE} OR {value} > {prefix}upper_fence + {FENCE_TOLERANCE}"


def _outliers_by_sorting(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    sorted_values_df = aggregate(
        rows.repartition(*keys),
        keys,
        *(f"sort_array(collect_list({name})) AS {name}" for name in measures),
    )
    quartiles = (
        f"{interpolated_quantile_sql(p, lambda rank: f'ordered[int({rank})]')} AS {name}"
        for name, p in _QUARTILES.items()
    )
    columns_by_measure = {
        name: {"ordered": name, "value_count": f"bigint(size({name}))"}
        for name in measures
    }
    return (
        sorted_values_df.selectExpr(*keys, unpivot_sql("measure", columns_by_measure))
        .where("value_count > 0")
        .selectExpr("*", *quartiles)
        .selectExpr("*", *FENCES)
        .selectExpr(
            "* EXCEPT (ordered)",
            f"bigint(size(filter(ordered, x -> {_is_outlier_sql('x')}))) AS outlier_count",
        )
    )


def _outliers_by_bracketing(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], spread_by: str
) -> DataFrame:
    quartiles_df = exact_quantiles(
        rows, keys, measures, _QUARTILES, spread_by
    ).selectExpr("*", *FENCES)
    summary = "struct(value_count, q1, q3, lower_fence, upper_fence)"
    fences_df = aggregate(
        quartiles_df,
        keys,
        *(
            f"max(if(measure = '{name}', {summary}, NULL)) AS _{name}"
            for name in measures
        ),
    )
    counts_df = aggregate(
        salted_join(rows, fences_df, keys, spread_by),
        keys,
        *(
            f"count_if({_is_outlier_sql(name, f'_{name}.')}) AS {name}"
            for name in measures
        ),
    )
    columns_by_measure = {
        name: {"summary": f"_{name}", "outlier_count": name} for name in measures
    }
    return (
        counts_df.join(fences_df, list(keys))
        .selectExpr(*keys, unpivot_sql("measure", columns_by_measure))
        .where("summary IS NOT NULL")
        .selectExpr(*keys, "measure", "summary.*", "outlier_count")
    )


def approximate_outliers(rows: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles of ``value`` and the exact count outside their fences, per ``key`` in ``names``.

    Quantile sketches depend on merge order, so the results (one row per name) are collected to the
    driver to fix the fences before outliers are counted.
    """
    rows = rows.where(col(key).isin(*names))
    quartiles_df = aggregate(
        rows,
        [key],
        "count(*) AS value_count",
        f"percentile_approx(value, array(0.25D, 0.75D), {SKETCH_ACCURACY}) AS q",
    ).selectExpr(key, "value_count", "q[0] AS q1", "q[1] AS q3")
    fences_df = records_to_df(
        rows.sparkSession,
        [row.asDict() for row in quartiles_df.collect()],
        quartiles_df.schema,
    )
    fences_df = broadcast(fences_df.selectExpr("*", *FENCES))
    outlier_count_expr = (
        "count_if(value < lower_fence OR value > upper_fence) AS outlier_count"
    )
    return fences_df.join(
        aggregate(rows.join(fences_df, key), [key], outlier_count_expr), key
    )
