"""Versioned Parquet output tables with atomic commits.

Spark's built-in overwrite modes delete the old files before the new ones are in place, so an interrupted write
loses data. Here every write goes to a new folder and becomes visible only once a JSON manifest references it::

    <table>/versions/00000002.json     manifest listing the folders in version 2
    <table>/data/<random>/period_start=2025-02-13/part-....parquet

Upserts are merge-on-read: only the incoming rows are written, as a delta, and readers merge the affected partitions
until they are compacted. Superseded folders are kept to protect concurrent readers; cleanup is left to retention policies.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.errors import ConfigurationError
from hazecast.operators.frames import aggregate, records_to_df, union_all
from hazecast.operators.sizing import spread
from hazecast.settings import HOUR_KEY
from hazecast.storage import files
from hazecast.storage.periods import PeriodPartitioning

CommitMetadata = Mapping[str, Any] | None

# Each task writes one file per period it holds. Above this many periods, rebalance by period first to avoid small files.
FEW_PERIODS = 4


@dataclass(frozen=True)
class DataFolder:
    """A folder of a table's Parquet data. Partitions listed in ``replaced`` have been superseded by later writes.

    ``periods`` lists its partitions, or is None if the data is unpartitioned.
    """

    path: str
    periods: list[str] | None = None
    replaced: list[str] = field(default_factory=list)
    is_delta: bool = False

    def below(self, table_path: str) -> str:
        """Resolve the full path. A table's own folders use relative paths, so that the table can be moved."""
        return (
            f"{table_path}/{self.path}" if self.path.startswith("data/") else self.path
        )

    @property
    def is_used_up(self) -> bool:
        return self.periods is not None and set(self.periods).issubset(self.replaced)


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging rows with the same ``key``. All rows for a key must be in the same partition.

    ``combiners`` are aggregate expressions for the non-key columns and must be safe to reapply to their own output.
    Without them the merge is last-write-wins, except that nulls in a ``by_column`` upsert keep the existing values.
    """

    key: Sequence[str]
    combiners: Sequence[str] = ()

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        latest_template = "max_by({0}, coalesce(_write, 0)) FILTER (WHERE {0} IS NOT NULL OR NOT _by_column <=> true) AS {0}"
        agg_exprs = self.combiners or [
            latest_template.format(name) for name in columns if name not in self.key
        ]
        return aggregate(df, self.key, *agg_exprs, "count(*)").selectExpr(*columns)


@dataclass(frozen=True)
class TableVersion:
    """Snapshot of a table after ``number`` commits."""

    number: int
    folders: list[DataFolder]
    periods: PeriodPartitioning | None
    notes: dict[str, Any]
    merging: MergeSpec | None = None
    columns: str | None = None

    @property
    def unmerged(self) -> set[str]:
        """Start dates of the partitions that have uncompacted deltas."""
        deltas = (folder for folder in self.folders if folder.is_delta)
        return {
            start
            for folder in deltas
            for start in folder.periods
            if start not in folder.replaced
        }


class Table:
    """A versioned output table at ``path``. Concurrent writers are not supported.

    ``seed`` is the path of existing Parquet data, or another table, to initialize from. It is read in place and never
    modified; a partition is copied only when it is first rewritten. The ``metadata`` passed to a write is committed
    atomically with its rows, which lets a restarted job detect work it has already completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: PeriodPartitioning | None = None,
        seed: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.periods = partitioning
        self._seed = seed

    def version(self) -> TableVersion:
        manifest_names = files.list_names(self.spark, f"{self.path}/versions")
        if not manifest_names:
            return self._first_version()
        manifest = files.read_json(
            self.spark, f"{self.path}/versions/{manifest_names[-1]}"
        )
        partitioning = (
            PeriodPartitioning(**manifest["periods"])
            if manifest["periods"]
            else self.periods
        )
        if self.periods not in (None, partitioning):
            raise ConfigurationError(
                f"{self.path} is split into {partitioning}, not {self.periods}"
            )
        folders = [DataFolder(**folder) for folder in manifest["folders"]]
        merge_spec = (
            MergeSpec(**manifest["merging"]) if manifest.get("merging") else None
        )
        return TableVersion(
            manifest["number"],
            folders,
            partitioning,
            manifest["notes"],
            merge_spec,
            manifest.get("columns"),
        )

    def read(self, period_starts: Collection[date] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions. A table with no writes or seed is empty."""
        return self._read(
            self.version(),
            None if period_starts is None else set(map(str, period_starts)),
        )

    def overwrite(self, df: DataFrame, metadata: CommitMetadata = None) -> None:
        """Replace the entire table with ``df``."""
        self._commit(self.version(), [], df, metadata)

    def append(self, df: DataFrame, metadata: CommitMetadata = None) -> None:
        version = self.version()
        self._commit(version, version.folders, df, metadata)

    def upsert(
        self,
        df: DataFrame,
        merge_spec: MergeSpec,
        metadata: CommitMetadata = None,
        by_column: bool = False,
    ) -> None:
        """Upsert into a partitioned table by writing a delta, without reading or rewriting existing data.

        Unless ``merge_spec`` has combiners, ``df`` must have one row per key. All upserts to a table must use the same spec.
        """
        version = replace(
            self.version(), merging=merge_spec, columns=self.schema.toNullable().toDDL()
        )
        df = merge_spec.apply(df, self.schema.names) if merge_spec.combiners else df
        delta_columns = (
            f"{version.number + 1}L AS _write",
            f"{by_column} AS _by_column",
        )
        delta = replace(
            self._write(df, version.periods, True, delta_columns), is_delta=True
        )
        if metadata or not delta.is_used_up:
            self._publish(version, [*version.folders, delta], metadata)

    def compact(self) -> None:
        """Rewrite the partitions that have deltas, so that reads no longer need to merge them."""
        self.rewrite(self.version().unmerged, lambda df: df)

    def rewrite(
        self,
        period_starts: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        metadata: CommitMetadata = None,
    ) -> None:
        """Overwrite the given partitions with ``transform`` applied to their rows. The output must stay within those partitions."""
        if affected_periods := set(map(str, period_starts)):
            version = self.version()
            retained_folders = _mark_periods_replaced(version.folders, affected_periods)
            self._commit(
                version,
                retained_folders,
                transform(self._read(version, affected_periods)),
                metadata,
                len(affected_periods) > FEW_PERIODS,
            )

    def merge(
        self,
        incoming: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        metadata: CommitMetadata = None,
    ) -> None:
        """Overwrite the partitions present in ``incoming`` with ``combine(existing, incoming)``.

        Finding them takes an extra pass over the time column of ``incoming``, so materialize expensive inputs first.
        """
        self.rewrite(
            self.periods.of(incoming),
            lambda existing: combine(existing, incoming),
            metadata,
        )

    def _first_version(self) -> TableVersion:
        unexpected_entries = set(files.list_names(self.spark, self.path)) - {
            "data",
            "versions",
        }
        if unexpected_entries or files.is_file(self.spark, self.path):
            raise ConfigurationError(
                f"{self.path} holds other data; choose a new path, and that data as its seed"
            )
        if self._seed is None:
            return TableVersion(0, [], self.periods, {})
        seed_path = files.qualify_path(self.spark, self._seed)
        if not is_table(self.spark, seed_path):
            return TableVersion(0, [DataFolder(seed_path)], self.periods, {})
        seed_version = Table(self.spark, seed_path, self.schema, self.periods).version()
        folders = [
            replace(folder, path=folder.below(seed_path))
            for folder in seed_version.folders
        ]
        # The seed's deltas are tagged with its version numbers, so this table's writes need higher ones to take precedence.
        return replace(
            seed_version,
            number=seed_version.number if seed_version.unmerged else 0,
            folders=folders,
            notes={},
        )

    def _read(self, version: TableVersion, period_starts: set[str] | None) -> DataFrame:
        compacted_df = self._scan(
            replace(
                version,
                folders=_mark_periods_replaced(version.folders, version.unmerged),
            ),
            period_starts,
            self.schema,
        )
        if not (
            unmerged_periods := (
                version.unmerged
                if period_starts is None
                else version.unmerged & period_starts
            )
        ):
            return compacted_df
        delta_schema = StructType.fromDDL(
            f"{version.columns}, _write bigint, _by_column boolean"
        )
        # Keys are unique within each file, so map-side aggregation would only waste memory in the scan tasks.
        unmerged_df = spread(
            self._scan(version, unmerged_periods, delta_schema), version.merging.key
        )
        merged_df = version.merging.apply(unmerged_df, delta_schema.names[:-2])
        return union_all([compacted_df, merged_df]).selectExpr(*self.schema.names)

    def _scan(
        self, version: TableVersion, period_starts: set[str] | None, schema: StructType
    ) -> DataFrame:
        paths_by_filter = defaultdict(list)
        for folder in version.folders:
            path = folder.below(self.path)
            if folder.periods is not None:
                active_periods = set(folder.periods).difference(folder.replaced)
                selected_periods = sorted(
                    active_periods
                    if period_starts is None
                    else active_periods & period_starts
                )
                paths_by_filter["true"] += [
                    f"{path}/period_start={start}" for start in selected_periods
                ]
            elif period_starts is not None:
                paths_by_filter[
                    version.periods.among(period_starts.difference(folder.replaced))
                ].append(path)
            else:
                predicate = (
                    f"NOT {version.periods.among(folder.replaced)}"
                    if folder.replaced
                    else "true"
                )
                paths_by_filter[predicate].append(path)
        reader = self.spark.read.schema(schema)
        scans = [
            reader.parquet(*paths).where(predicate)
            for predicate, paths in paths_by_filter.items()
            if paths
        ]
        return union_all(scans or [records_to_df(self.spark, [], schema)]).selectExpr(
            *schema.names
        )

    def _commit(
        self,
        version: TableVersion,
        retained_folders: list[DataFolder],
        df: DataFrame,
        metadata: CommitMetadata,
        rebalance: bool = True,
    ) -> None:
        self._publish(
            version,
            [*retained_folders, self._write(df, version.periods, rebalance)],
            metadata,
        )

    def _publish(
        self, version: TableVersion, folders: list[DataFolder], metadata: CommitMetadata
    ) -> None:
        active_folders = [folder for folder in folders if not folder.is_used_up]
        next_version = replace(
            version,
            number=version.number + 1,
            folders=active_folders,
            notes={**version.notes, **(metadata or {})},
        )
        files.write_json_atomic(
            self.spark,
            f"{self.path}/versions/{next_version.number:08d}.json",
            asdict(next_version),
        )

    def _write(
        self,
        df: DataFrame,
        partitioning: PeriodPartitioning | None,
        rebalance: bool,
        delta_columns: Sequence[str] = (),
    ) -> DataFolder:
        """Write a new data folder. Files are sorted by city and time, if present, so filters on them can skip row groups."""
        folder = DataFolder(f"data/{uuid.uuid4().hex}")
        path = folder.below(self.path)
        sort_columns = [
            name
            for name in (*HOUR_KEY, partitioning and partitioning.column)
            if name in self.schema.names
        ]
        if partitioning is None:
            df = df.selectExpr(*self.schema.names)
            (
                df.sortWithinPartitions(*sort_columns) if sort_columns else df
            ).write.parquet(path)
            return folder
        output_df = df.selectExpr(
            *self.schema.names, *delta_columns, f"{partitioning.start} AS period_start"
        )
        if rebalance:
            output_df = output_df.hint("rebalance", "period_start")
        output_df.sortWithinPartitions("period_start", *sort_columns).write.partitionBy(
            "period_start"
        ).parquet(path)
        return DataFolder(
            folder.path,
            [
                name.removeprefix("period_start=")
                for name in files.list_names(self.spark, path)
            ],
        )


def _mark_periods_replaced(
    folders: list[DataFolder], period_starts: set[str]
) -> list[DataFolder]:
    return [
        replace(folder, replaced=sorted(period_starts.union(folder.replaced)))
        for folder in folders
    ]


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact the table at ``path``. Like any write, this must not run concurrently with another write to the table."""
    files.require_path(spark, path, "table")
    if schema_ddl := Table(spark, path, StructType()).version().columns:
        Table(spark, path, schema_ddl).compact()


def is_table(spark: SparkSession, path: str) -> bool:
    return bool(files.list_names(spark, f"{path}/versions"))


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, description: str = "table"
) -> DataFrame:
    """Read plain Parquet data or a :class:`Table` with a declared schema. Raise ``MissingInputError`` if neither exists."""
    if is_table(spark, path):
        return Table(spark, path, schema).read()
    files.require_path(spark, path, description)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the data read back from the table."""
    table = Table(df.sparkSession, path, df.schema)
    table.overwrite(df)
    return table.read()
