"""The master table: one raw row per city and hour."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.functions.values import is_within_bounds, nans_as_nulls
from hazecast.history.merge import add_missing_measures
from hazecast.operators import upsert
from hazecast.operators.frames import aggregate, unpivot_sql, union_all
from hazecast.operators.numbering import with_lag
from hazecast.settings import HOUR_KEY, MEASURES
from hazecast.storage.periods import PeriodPartitioning
from hazecast.storage.table import MergeSpec, CommitMetadata, Table

MASTER_PERIODS = PeriodPartitioning("ts", days=28)

# Ordering columns for batch rows with the same key; greater values are newer.
ARRIVAL_ORDER = ("ingested_at", "row_id")

_MEASURE_STRUCT = f"struct({', '.join(MEASURES)})"


class UpsertMode(StrEnum):
    """Strategy for merging an incoming row into the stored row with the same key.

    ``ROW`` replaces the entire row. Weather arrives days after the sensor readings, so a late weather-only row
    overwrites stored PM2.5 with null. ``COLUMN`` updates only the measures that are non-null in the incoming row.
    """

    ROW = "row"
    COLUMN = "column"


def master_table(spark: SparkSession, path: str, seed: str | None = None) -> Table:
    """Open the master table at ``path``. Until the first write, it reads the Parquet data at ``seed`` or is empty."""
    return Table(spark, path, schemas.HOURLY_SCHEMA, MASTER_PERIODS, seed)


def normalize_measures(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the key, all measures and ``extra_exprs``, using null for NaN and missing measure columns."""
    return add_missing_measures(df).selectExpr(
        *HOUR_KEY, *nans_as_nulls(MEASURES), *extra_exprs
    )


def usable_hours(master: DataFrame) -> DataFrame:
    """Keep rows whose PM2.5 value is within physical bounds."""
    return master.where(is_within_bounds("pm25"))


def deduplicate_batches(batches: DataFrame, mode: UpsertMode) -> DataFrame:
    """Deduplicate pending batches to one row per city and hour, equivalent to upserting them in arrival order."""
    normalized = normalize_measures(batches, *ARRIVAL_ORDER)
    if mode == UpsertMode.ROW:
        return upsert.newest_rows(normalized, HOUR_KEY, ARRIVAL_ORDER).drop(
            *ARRIVAL_ORDER
        )
    return upsert.newest_values(normalized, HOUR_KEY, ARRIVAL_ORDER, MEASURES)


def upsert_hours(stored: DataFrame, incoming: DataFrame, mode: UpsertMode) -> DataFrame:
    """Upsert incoming rows (one per city and hour) into the stored rows. The operation is idempotent."""
    upsert_fn = upsert.replace_rows if mode == UpsertMode.ROW else upsert.replace_values
    return upsert_fn(normalize_measures(stored), normalize_measures(incoming), HOUR_KEY)


def write_hours(
    master: Table,
    incoming: DataFrame,
    mode: UpsertMode,
    metadata: CommitMetadata = None,
) -> None:
    """Upsert into the table as in :func:`upsert_hours`, writing only the incoming rows (one per city and hour)."""
    master.upsert(
        normalize_measures(incoming),
        MergeSpec(HOUR_KEY),
        metadata,
        by_column=mode == UpsertMode.COLUMN,
    )


def join_with_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Left-join incoming rows to stored rows, with their measures in the ``new`` and ``old`` structs respectively."""
    old = normalize_measures(stored).selectExpr(*HOUR_KEY, f"{_MEASURE_STRUCT} AS old")
    new = normalize_measures(incoming).selectExpr(
        *HOUR_KEY, f"{_MEASURE_STRUCT} AS new"
    )
    return new.join(old, list(HOUR_KEY), "left")


def audit_overwrites(master: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the values that full-row upserts of the batches would erase, add or correct, per city and measure."""
    incoming = normalize_measures(batches, *ARRIVAL_ORDER).distinct()
    stored = normalize_measures(master).join(
        batches.select(*HOUR_KEY).distinct(), list(HOUR_KEY), "left_semi"
    )
    versions = union_all([stored, incoming]).selectExpr(
        *HOUR_KEY, *ARRIVAL_ORDER, f"{_MEASURE_STRUCT} AS new"
    )
    overwrites = with_lag(versions, HOUR_KEY, ARRIVAL_ORDER, "new", "old")
    change_predicates = {
        "erased": "old.{0} IS NOT NULL AND new.{0} IS NULL",
        "gained": "old.{0} IS NULL AND new.{0} IS NOT NULL",
        "corrected": "old.{0} != new.{0}",
    }
    counts = aggregate(
        overwrites.where("old IS NOT NULL"),
        ["city_id"],
        "count(*) AS total",
        *(
            f"count_if({predicate.format(name)}) AS {name}_{change}"
            for name in MEASURES
            for change, predicate in change_predicates.items()
        ),
    )

    def build_count_exprs(name: str) -> dict[str, str]:
        change_columns = {change: f"{name}_{change}" for change in change_predicates}
        return {
            "overwrites": "total",
            **change_columns,
            "unchanged": " - ".join(["total", *change_columns.values()]),
        }

    return counts.selectExpr(
        "city_id",
        unpivot_sql("measure", {name: build_count_exprs(name) for name in MEASURES}),
    )
