"""Helpers for processing Arrow batches inside tasks with bounded memory."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.tasks import register_module_by_value
from hazecast.storage.scratch import scratch_path

BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BUCKETS = 100_000


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a size.

    Spark's default is 32 times larger, and a task holds several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`configure_arrow_batch_size` to the actions in the block, then restore the session config."""
    previous_size = spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None)
    configure_arrow_batch_size(spark)
    try:
        yield
    finally:
        if previous_size is None:
            spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Return a function that tasks call to get ``build(source)``, which is computed once per Python worker.

    ``source`` is broadcast, so it must have a fixed size, like a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(state["source"])
        return state["built"]

    return get_or_build


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``, plus one extra row.

    Workers are reused across tasks, so unused Arrow memory is released after the last slice.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        yield from (
            batch[start:end]
            for start, end in pairwise(find_run_offsets(offsets // max_bytes))
            if end > start
        )
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, and return the flattened words and each text's offsets into them."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, pa.string()), trimmed)
    )
    return words.flatten().dictionary_encode(), lengths_to_offsets(
        words.value_lengths().fill_null(0).to_numpy()
    )


def runs_to_binary_array(values: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per run of values."""
    offsets = pa.array(run_offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(run_offsets) - 1,
        [None, offsets.buffers()[1], pa.py_buffer(values)],
    )


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and each string's offsets. Strings must not be null."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` to scratch storage, bucketed so that grouping by ``key`` needs no shuffle. Leaves no catalog entry."""
    spark = df.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    options = {
        "path": scratch_path(spark, "blocks"),
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    df.write.format("parquet").options(**options).bucketBy(
        num_buckets, key
    ).saveAsTable(table_name)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def cluster_by_key(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition and sort so that each key's rows are contiguous, as :func:`rebatch_by_key` requires."""
    return df.repartition(key).sortWithinPartitions(key, *sort_cols)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that a run of equal keys is never split across batches.

    Many small groups then share one NumPy conversion, whereas ``applyInArrow`` would need one per group.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_run_start and sum(map(len, buffered)) + last_run_start >= min_rows:
            yield pa.concat_batches([*buffered, batch[:last_run_start]])
            buffered = [batch[last_run_start:]]
        elif len(batch):
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


register_module_by_value(__name__)
