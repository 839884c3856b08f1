"""Measure training-serving skew by comparing training and serving features for the same hour."""

from pyspark.sql import DataFrame

from hazecast.features.by_rows import leak_free_features, shifted_features
from hazecast.features.definitions import HISTORY_FEATURES, MAX_LOOKBACK_HOURS
from hazecast.features.point_in_time import serving_windows
from hazecast.history.cleaning import clean_chunks_with_raw_windows
from hazecast.operators.chunks import Chunks
from hazecast.operators.frames import aggregate, unpivot_sql, union_all
from hazecast.settings import HORIZON_HOURS

MISMATCH_TOLERANCE = 1e-5


def compute_feature_skew(master: DataFrame) -> DataFrame:
    """Compute training-serving mismatch counts and magnitudes per table variant, city and lag or rolling feature.

    Training and serving features are computed in the same chunks to avoid shuffling feature values.
    """
    cleaned_chunks = clean_chunks_with_raw_windows(
        master, MAX_LOOKBACK_HOURS, HORIZON_HOURS, _serving_feature_expressions
    )
    serving_cols = [f"served_{name}" for name in HISTORY_FEATURES]
    comparison_df = union_all(
        build(cleaned_chunks, extra=serving_cols).selectExpr(
            f"'{variant}' AS variant", "city_id", *HISTORY_FEATURES, *serving_cols
        )
        for variant, build in (
            ("shifted", shifted_features),
            ("leak_free", leak_free_features),
        )
    )

    agg_exprs, metrics_by_feature = [], {}
    for name in HISTORY_FEATURES:
        abs_diff = f"abs({name} - served_{name})"
        agg_exprs += [
            f"count_if(({name} IS NULL) != (served_{name} IS NULL)) AS {name}_nulls",
            f"count_if({abs_diff} > {MISMATCH_TOLERANCE}) AS {name}_values",
            f"sum(if({abs_diff} > {MISMATCH_TOLERANCE}, {abs_diff}, 0)) AS {name}_total",
        ]
        metrics_by_feature[name] = {
            "null_mismatches": f"{name}_nulls",
            "value_mismatches": f"{name}_values",
            "mean_abs_diff": f"try_divide({name}_total, {name}_values)",
        }
    wide_df = aggregate(
        comparison_df, ["variant", "city_id"], "count(*) AS row_count", *agg_exprs
    )
    return wide_df.selectExpr(
        "*", unpivot_sql("feature", metrics_by_feature)
    ).selectExpr(
        "variant",
        "city_id",
        "feature",
        "row_count",
        "null_mismatches",
        "value_mismatches",
        "mean_abs_diff",
    )


def _serving_feature_expressions(readings: Chunks) -> dict[str, str]:
    return {f"served_{name}": expr for name, expr in serving_windows(readings).items()}
