"""Incrementally update the master table from the stream of hourly batches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.history.master import (
    ARRIVAL_ORDER,
    MASTER_PERIODS,
    UpsertMode,
    normalize_measures,
)
from hazecast.settings import HOUR_KEY, MEASURES
from hazecast.storage.table import MergeSpec, Table
from hazecast.streaming.feed import MicroBatch, StreamJob

_ARRIVAL_FIELDS = {
    UpsertMode.ROW: "row_id bigint, ingested_at timestamp",
    UpsertMode.COLUMN: ", ".join(
        f"{name}_arrival struct<ingested_at: timestamp, row_id: bigint>"
        for name in MEASURES
    ),
}


class StreamingMasterTable(StreamJob):
    """Master table that tracks ingestion time per row or per value, so out-of-order updates never overwrite newer data.

    Rows from ``seed`` have no ingestion time and are treated as older than any streamed row.
    """

    source = "hourly_batches"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        mode: UpsertMode = UpsertMode.ROW,
    ):
        super().__init__(spark)
        self.by_row = mode == UpsertMode.ROW
        self.table = Table(
            spark,
            path,
            f"{schemas.HOURLY_SCHEMA}, {_ARRIVAL_FIELDS[mode]}",
            MASTER_PERIODS,
            seed,
        )

    def apply(self, batch: MicroBatch) -> None:
        updates = normalize_measures(batch.rows, *ARRIVAL_ORDER)
        arrival_columns_sql = ", ".join(ARRIVAL_ORDER)
        if self.by_row:
            column_groups = [(*ARRIVAL_ORDER, *MEASURES)]
        else:
            column_groups = [(f"{name}_arrival", name) for name in MEASURES]
            arrival_exprs = (
                f"if({name} IS NULL, NULL, struct({arrival_columns_sql})) AS {alias}"
                for alias, name in column_groups
            )
            updates = updates.selectExpr("*", *arrival_exprs)
        latest_exprs = [
            f"max(struct({', '.join(columns)})).{name} AS {name}"
            for columns in column_groups
            for name in columns
        ]
        batch.upsert_into(self.table, updates, MergeSpec(HOUR_KEY, latest_exprs))

    def read(self, period_starts: Collection[date] | None = None) -> DataFrame:
        """Read the master table or selected partitions. In row upsert mode, include ``row_id`` and ``ingested_at``."""
        return normalize_measures(
            self.table.read(period_starts),
            *(("row_id", "ingested_at") if self.by_row else ()),
        )
