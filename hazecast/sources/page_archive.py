"""Spark data source for archived sensor feed JSON pages, with pruning by sensor and time range.

Each page is one gzipped file whose path encodes the sensor ID and the time range of its records in epoch
seconds. Uncompressed ``.json`` pages are also readable::

    <archive>/sensor=17/1742688000_1743292800_<digest>.json.gz

Call :func:`register_page_archive` to read and write the archive as the ``sensor_pages`` format. Filters on ``sensor_id``,
``first_second`` and ``last_second`` are pushed down, so only matching sensors are listed and only matching pages are opened.
"""

import gzip
import hashlib
import operator
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
)
from pyspark.sql.types import StructType

from hazecast.operators.tasks import ArrowOutput, register_module_by_value

FORMAT = "sensor_pages"

# Target bytes per input partition. Each file counts as at least _OPEN_COST_BYTES.
PARTITION_BYTES = 32 << 20
_OPEN_COST_BYTES = 64 << 10

_LISTED_FIELDS = "sensor_id bigint, first_second bigint, last_second bigint, path string, size bigint"
_READ_FIELDS = f"{_LISTED_FIELDS}, content string, problem string"
_PAGE_NAME = re.compile(r"(?:(-?\d+)_(-?\d+)|undated)_\w+\.json(?:\.gz)?")
_SENSOR_NAME = re.compile(r"sensor=(-?\d+)")
_BATCH_PAGES = 64
_GZIP_LEVEL = 3

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
}


class Page(NamedTuple):
    """File metadata for a page. Both time bounds are ``None`` if no record has a valid timestamp."""

    sensor_id: int
    first_second: int | None
    last_second: int | None
    path: str
    size: int


class PageArchive:
    """Page storage rooted at an absolute path or a URI supported by PyArrow."""

    def __init__(self, uri: str):
        self.system, self.root = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def sensors(self) -> list[int]:
        names = (
            entry.base_name
            for entry in self.system.get_file_info(FileSelector(self.root))
        )
        return [int(match[1]) for match in map(_SENSOR_NAME.fullmatch, names) if match]

    def pages_of(self, sensor_id: int) -> Iterator[Page]:
        for entry in self.system.get_file_info(
            FileSelector(f"{self.root}/sensor={sensor_id}", allow_not_found=True)
        ):
            if match := _PAGE_NAME.fullmatch(entry.base_name):
                yield Page(
                    sensor_id,
                    *(bound and int(bound) for bound in match.groups()),
                    entry.path,
                    entry.size,
                )

    def read(self, page: Page) -> dict:
        """Return the page metadata with its ``content``, or with the error message in ``problem`` if the read fails."""
        try:
            with self.system.open_input_stream(
                page.path, compression="detect"
            ) as stream:
                return page._asdict() | {"content": stream.read().decode()}
        except (OSError, UnicodeDecodeError) as error:
            return page._asdict() | {"problem": str(error)}

    def store(
        self,
        sensor_id: int,
        first_second: int | None,
        last_second: int | None,
        content: str,
    ) -> None:
        """Write a page atomically. File names include a content hash, so writes are idempotent."""
        folder = f"{self.root}/sensor={sensor_id}"
        data = content.encode()
        time_range = (
            "undated" if first_second is None else f"{first_second}_{last_second}"
        )
        uncompressed_path = (
            f"{folder}/{time_range}_{hashlib.sha256(data).hexdigest()[:32]}.json"
        )
        if self.system.get_file_info(uncompressed_path).type == FileType.File:
            target_path = uncompressed_path
        else:
            target_path = f"{uncompressed_path}.gz"
            data = gzip.compress(data, _GZIP_LEVEL, mtime=0)
        self.system.create_dir(folder)
        with self.system.open_output_stream(
            temp_path := f"{folder}/.draft-{uuid.uuid4().hex}"
        ) as stream:
            stream.write(data)
        self.system.move(temp_path, target_path)


@dataclass
class _PagePartition(InputPartition):
    pages: list[Page]


class _PageReader(DataSourceReader):
    def __init__(self, uri: str, schema: StructType, partition_bytes: int):
        self.uri = uri
        self.output = ArrowOutput(schema)
        self.partition_bytes = partition_bytes
        self.sensors: set[int] | None = None
        self.comparisons: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Collect filters for path-based pruning. All are returned for Spark to reapply, at negligible cost."""
        for predicate in filters:
            if isinstance(
                predicate, (datasource.In, datasource.EqualTo)
            ) and predicate.attribute == ("sensor_id",):
                ids = (
                    set(predicate.value) - {None}
                    if isinstance(predicate, datasource.In)
                    else {predicate.value}
                )
                self.sensors = ids if self.sensors is None else self.sensors & ids
            elif (
                type(predicate) in _COMPARISONS
                and predicate.attribute[0] in Page._fields
            ):
                self.comparisons.append(predicate)
        return filters

    def partitions(self) -> list[_PagePartition]:
        archive = PageArchive(self.uri)
        partitions = [_PagePartition([])]
        current_bytes = 0
        for sensor_id in sorted(
            archive.sensors() if self.sensors is None else self.sensors
        ):
            for page in filter(self._may_pass, archive.pages_of(sensor_id)):
                if current_bytes >= self.partition_bytes:
                    partitions.append(_PagePartition([]))
                    current_bytes = 0
                partitions[-1].pages.append(page)
                current_bytes += max(page.size, _OPEN_COST_BYTES)
        return partitions

    def read(self, partition: _PagePartition) -> Iterator[pa.RecordBatch]:
        return _read_pages(PageArchive(self.uri), partition.pages, self.output)

    def _may_pass(self, page: Page) -> bool:
        checks = (
            (
                _COMPARISONS[type(predicate)],
                getattr(page, predicate.attribute[0]),
                predicate.value,
            )
            for predicate in self.comparisons
        )
        return all(
            page_value is not None and compare(page_value, filter_value)
            for compare, page_value, filter_value in checks
        )


@dataclass
class _PageWriter(DataSourceArrowWriter):
    uri: str

    def write(
        self, iterator: Iterator[pa.RecordBatch]
    ) -> datasource.WriterCommitMessage:
        archive = PageArchive(self.uri)
        for batch in iterator:
            for page in zip(
                *(
                    batch[name]
                    for name in ("sensor_id", "first_second", "last_second", "content")
                )
            ):
                archive.store(*(value.as_py() for value in page))
        return datasource.WriterCommitMessage()


class SensorPagesDataSource(DataSource):
    """Data source with one row per page. Writes require ``sensor_id``, ``first_second``, ``last_second`` and ``content``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return _READ_FIELDS

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", PARTITION_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("pages can only be appended to an archive")
        archive = PageArchive(self.options["path"])
        archive.system.create_dir(archive.root)
        return _PageWriter(self.options["path"])


def register_page_archive(spark: SparkSession) -> None:
    """Register the data source and enable filter pushdown for Python data sources, which it requires.

    Also make ``spark`` the thread's active session, because writes resolve the format there rather than in their own session.
    """
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SensorPagesDataSource)


def read_pages_for_sensors(
    sensor_ids: DataFrame, uri: str, condition: str
) -> DataFrame:
    """Read pages for a DataFrame of distinct ``sensor_id`` values too large for a filter. Files are listed on the executors."""
    listing_output = ArrowOutput(_LISTED_FIELDS)
    content_output = ArrowOutput(_READ_FIELDS)
    num_partitions = int(
        sensor_ids.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def list_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = PageArchive(uri)
        ids = (
            sensor_id
            for batch in batches
            for sensor_id in batch["sensor_id"].to_pylist()
        )
        for page_batch in batched(
            (page for sensor_id in ids for page in archive.pages_of(sensor_id)),
            64 * _BATCH_PAGES,
        ):
            yield from listing_output.table(
                page._asdict() for page in page_batch
            ).to_batches()

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_pages(
            PageArchive(uri),
            (Page(**row) for batch in batches for row in batch.to_pylist()),
            content_output,
        )

    pages = (
        sensor_ids.repartition(num_partitions, "sensor_id")
        .mapInArrow(list_pages, listing_output.schema)
        .where(condition)
    )
    return pages.repartition(num_partitions, "path").mapInArrow(
        read_pages, content_output.schema
    )


def _read_pages(
    archive: PageArchive, pages: Iterable[Page], output: ArrowOutput
) -> Iterator[pa.RecordBatch]:
    for page_batch in batched(pages, _BATCH_PAGES):
        yield from output.table(map(archive.read, page_batch)).to_batches()


register_module_by_value(__name__)
