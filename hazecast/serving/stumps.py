"""The registry's per-city model format: a base score plus a list of decision stumps, scored in SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.features.definitions import FEATURES
from hazecast.functions import aqi
from hazecast.functions.values import sql_string_list
from hazecast.operators.frames import aggregate, evaluate_once_sql

BUNDLE_TREES = 8


def compile_models(model_versions: DataFrame) -> DataFrame:
    """Convert each model's trees to parallel arrays, resolving feature names to ``FEATURES`` indices in ``slots``.

    A feature that is unavailable at serving time gets index -1 and is treated as missing.
    """
    return model_versions.selectExpr(
        "city_id",
        "alias",
        "version AS model_version",
        "base_score",
        f"transform(trees.feature, name -> int(array_position(array({sql_string_list(FEATURES)}), name)) - 1) AS slots",
        *(
            f"trees.{field} AS {field}"
            for field in ("threshold", "low", "high", "missing")
        ),
    )


def predict_forecasts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``pm25_predicted`` and ``aqi_category`` for feature rows joined with compiled models.

    ``keys`` are the columns to keep and must uniquely identify each row. A higher-order function over the trees would
    be interpreted, so trees are summed in fixed-size batches using codegen, and the batch sums are then aggregated.
    No shuffle is needed if ``keys`` include the input's partitioning columns. Rows without a model get nulls.
    """

    def leaf_value_sql(tree_index: str) -> str:
        is_low = f"int(get(vector, get(slots, {tree_index})) <= get(threshold, {tree_index}))"
        return f"coalesce(get(CASE {is_low} WHEN 1 THEN low WHEN 0 THEN high ELSE missing END, {tree_index}), 0D)"

    tree_batches = df.selectExpr(
        "*", evaluate_once_sql(vector=f"array({', '.join(FEATURES)})")
    ).selectExpr(
        "*",
        f"explode_outer(sequence(0, array_size(slots), {BUNDLE_TREES})) AS first_tree",
    )
    batch_sum = " + ".join(
        leaf_value_sql(f"first_tree + {offset}") for offset in range(BUNDLE_TREES)
    )
    scored = aggregate(
        tree_batches.selectExpr(
            *keys, "base_score", evaluate_once_sql(bundle=batch_sum)
        ),
        keys,
        "round(max(base_score) + sum(bundle), 2) AS pm25_predicted",
    )
    category = aqi.serving_category("pm25_predicted")
    return scored.selectExpr(
        "*", f"if(pm25_predicted IS NULL, NULL, {category}) AS aqi_category"
    )
