"""Helpers for the few steps that run NumPy on executors."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def batch_to_numpy(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str], dtype: type = np.float64
) -> np.ndarray:
    """Stack the given columns into an array of shape (columns, rows), converting nulls to NaN."""
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns], dtype
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with equal ``keys`` (null-safe), across batch boundaries."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = [
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
                for key in keys
            ]
            (group_ends,) = np.diff(codes).any(axis=0).nonzero()
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *(group_ends + 1).tolist(), len(batch)])
            )

    for _, group in groupby(
        iter_slices(), lambda batch_slice: [batch_slice[key][0].as_py() for key in keys]
    ):
        yield pa.Table.from_batches(list(group))


class ArrowOutput:
    """The Spark output schema of an Arrow function, with a helper to build matching Arrow tables from records."""

    def __init__(self, schema: str | StructType):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._arrow_schema = to_arrow_schema(self.schema)

    def table(self, records: Iterable[Mapping]) -> pa.Table:
        return pa.Table.from_pylist(list(records), self._arrow_schema)


register_module_by_value(__name__)
