"""Mergeable monthly summaries per city, for estimating quartiles over any span without scanning the hourly rows.

Each summary holds the exact count, minimum and maximum, plus a KLL sketch. The normalized rank error of an estimated
quartile is less than ``RANK_ERROR``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import clock
from hazecast.history.master import normalize_measures
from hazecast.operators.frames import aggregate, unpivot_sql
from hazecast.operators.outliers import FENCES
from hazecast.settings import MEASURES
from hazecast.storage.periods import PeriodPartitioning
from hazecast.storage.table import Table

RANK_ERROR = 0.01

# A month has at most 744 values, so its sketch is compacted only a few times. Merged sketches use a much larger
# capacity, so merging adds negligible error to that of the monthly sketches.
_MONTH_CAPACITY, _SPAN_CAPACITY = 256, 4096

_SUMMARY_SCHEMA = """
    city_id bigint, measure string, month date, value_count bigint, min_value double, max_value double, sketch binary"""


def summary_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        _SUMMARY_SCHEMA,
        PeriodPartitioning("month", days=364, is_date=True),
    )


def build_monthly_summaries(master: DataFrame) -> DataFrame:
    """Build one summary per city, ``measure`` and UTC ``month`` that has data. Only null and NaN are excluded."""
    agg_templates = {
        "value_count": "count({})",
        "min_value": "min({})",
        "max_value": "max({})",
        "sketch": f"kll_sketch_agg_double({{}}, {_MONTH_CAPACITY})",
    }
    monthly_stats = aggregate(
        normalize_measures(master),
        ["city_id", f"trunc({clock.utc_date('ts')}, 'month') AS month"],
        *(
            f"{template.format(name)} AS {name}_{stat}"
            for name in MEASURES
            for stat, template in agg_templates.items()
        ),
    )
    unpivot_exprs = {
        name: {stat: f"{name}_{stat}" for stat in agg_templates} for name in MEASURES
    }
    return monthly_stats.selectExpr(
        "city_id", "month", unpivot_sql("measure", unpivot_exprs)
    ).where("value_count > 0")


def refresh_summaries(
    table: Table, master: DataFrame, since: date | None = None
) -> None:
    """Rebuild all summaries, or refresh from the month containing ``since`` without reading earlier master rows."""
    if since is None:
        return table.overwrite(build_monthly_summaries(master))
    start_month = since.replace(day=1)
    recent = master.where(f"ts >= {clock.instant(start_month)}")
    is_stale = f"month >= DATE '{start_month}'"
    months = recent.selectExpr(f"trunc({clock.utc_date('ts')}, 'month') AS month")
    affected_periods = table.periods.of(
        months.union(table.read().where(is_stale).select("month"))
    )
    table.rewrite(
        affected_periods,
        lambda stored: stored.where(f"NOT {is_stale}").unionByName(
            build_monthly_summaries(recent)
        ),
    )


def compute_range_fences(summaries: DataFrame, start: date, end: date) -> DataFrame:
    """Compute quartiles and outlier fences per city and measure over the full months covering ``start`` to ``end``."""
    in_range = summaries.where(
        f"month BETWEEN DATE '{start.replace(day=1)}' AND DATE '{end}'"
    )
    return _compute_fences(in_range).drop("first_month")


def compute_calendar_fences(summaries: DataFrame) -> DataFrame:
    """Compute quartiles and outlier fences per city, measure, ``span`` (month, quarter, year or all) and span start."""
    span_starts = {
        span: {"start": f"trunc(month, '{span}')"}
        for span in ("month", "quarter", "year")
    }
    spans = summaries.selectExpr(
        "*", unpivot_sql("span", span_starts | {"all": {"start": "date(NULL)"}})
    )
    return _compute_fences(spans, ["span", "start"]).selectExpr(
        *("city_id", "measure", "span", "coalesce(start, first_month) AS span_start"),
        "* EXCEPT (city_id, measure, span, start, first_month)",
    )


def _compute_fences(summaries: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    merged = aggregate(
        summaries,
        ["city_id", "measure", *extra_keys],
        "min(month) AS first_month",
        "sum(value_count) AS value_count",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
        f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {_SPAN_CAPACITY}), array(0.25D, 0.75D)) AS pair",
    )
    return (
        merged.selectExpr("* EXCEPT (pair)", "pair[0] AS q1", "pair[1] AS q3")
        .selectExpr("*", *FENCES)
        .selectExpr(
            "*", "min_value < lower_fence OR max_value > upper_fence AS has_outliers"
        )
    )
