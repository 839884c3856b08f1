"""Serialization and scoring for a fitted gradient-boosted forecaster, either all-city or per-city."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.models.trees import Tree
from hazecast.operators.frames import records_to_df
from hazecast.operators.tasks import batch_to_numpy, register_module_by_value

STORED_MODEL_FIELDS = """
    features array<string>, base_score double,
    trees array<struct<feature: array<smallint>, threshold: array<float>, low_child: array<smallint>,
                       missing_is_high: array<boolean>>>,
    leaf_values array<array<double>>"""
TOP_FEATURES = 10

_ERROR_SUMS_SCHEMA = "scored bigint, squares array<double>, distances array<double>"
_IMPORTANCE_SCHEMA = (
    "feature string, importance bigint, share double, place int, in_top_ten boolean"
)


class RoundErrors(NamedTuple):
    """RMSE and MAE after each boosting round."""

    rmse: list[float]
    mae: list[float]


@dataclass(frozen=True)
class Forecaster:
    """A fitted model and its ordered feature list. Model size is bounded by the hyperparameters."""

    features: tuple[str, ...]
    base_score: float
    trees: list[Tree]
    leaf_values: list[np.ndarray]

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Forecaster":
        """Deserialize the model in the first row of an Arrow table."""
        tree_arrays = (
            [tree[field].values for field in Tree._fields]
            for tree in table["trees"][0].values
        )
        return cls(
            tuple(table["features"][0].as_py()),
            table["base_score"][0].as_py(),
            [
                Tree(*(field.to_numpy(zero_copy_only=False) for field in tree))
                for tree in tree_arrays
            ],
            [np.array(values) for values in table["leaf_values"][0].as_py()],
        )

    def as_record(self) -> dict:
        return {**vars(self), "trees": [tree._asdict() for tree in self.trees]}

    def first(self, num_trees: int) -> "Forecaster":
        """Return a copy of the model truncated to its first ``num_trees`` trees."""
        return replace(
            self, trees=self.trees[:num_trees], leaf_values=self.leaf_values[:num_trees]
        )

    def apply(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return predictions for a matrix of shape ``(n_features, n_rows)``, in ``features`` order."""
        predictions = np.full(feature_matrix.shape[1], self.base_score)
        for tree, values in zip(self.trees, self.leaf_values):
            predictions += values.take(tree.leaves_of(feature_matrix))
        return predictions

    def predict(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Score ``df`` and return ``passthrough_cols`` plus a ``predicted`` column.

        Columns are matched to the model's features by name. Features absent from ``df`` are treated as missing
        values, and other columns are ignored.
        """
        aligned_df, input_cols = self._aligned(df, passthrough_cols)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = self.apply(batch_to_numpy(batch, input_cols, np.float32))
                yield batch.select(list(passthrough_cols)).append_column(
                    "predicted", pa.array(predictions)
                )

        schema = StructType(aligned_df.schema.fields[: len(passthrough_cols)]).add(
            "predicted", "double"
        )
        return aligned_df.mapInArrow(predict_batches, schema)

    def round_errors(self, df: DataFrame) -> RoundErrors:
        """Compute per-round RMSE and MAE against ``target`` in one pass. Each task emits two partial sums per tree."""
        aligned_df, input_cols = self._aligned(df, ["target"])

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_count = 0
            error_sums = np.zeros((2, len(self.trees)))
            for batch in batches:
                feature_matrix = batch_to_numpy(batch, input_cols, np.float32)
                errors = self.base_score - batch_to_numpy(batch, ["target"])
                for tree_index, (tree, values) in enumerate(
                    zip(self.trees, self.leaf_values)
                ):
                    errors += values.take(tree.leaves_of(feature_matrix))
                    error_sums[:, tree_index] += (
                        np.square(errors).sum(),
                        np.abs(errors).sum(),
                    )
                row_count += len(batch)
            if row_count:
                yield pa.record_batch(
                    {
                        "scored": [row_count],
                        "squares": [error_sums[0]],
                        "distances": [error_sums[1]],
                    }
                )

        partial_sums = aligned_df.mapInArrow(sum_errors, _ERROR_SUMS_SCHEMA).collect()
        error_sums = np.sum(
            [(row.squares, row.distances) for row in partial_sums], axis=0
        )
        if not partial_sums or not np.isfinite(error_sums).all():
            raise ValueError(
                "errors need at least one row, and a finite target in every row"
            )
        mse, mae = error_sums / sum(row.scored for row in partial_sums)
        return RoundErrors(np.sqrt(mse).tolist(), mae.tolist())

    def _aligned(
        self, df: DataFrame, passthrough_cols: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Select ``passthrough_cols`` and the features in model order; return the DataFrame and feature aliases."""
        available_cols = set(df.columns)
        input_cols = [f"_x{i}" for i in range(len(self.features))]
        aligned_df = df.selectExpr(
            *passthrough_cols,
            *(
                f"float({name if name in available_cols else 'NULL'}) AS {alias}"
                for name, alias in zip(self.features, input_cols)
            ),
        )
        return aligned_df, input_cols


def split_importance(spark: SparkSession, model: Forecaster) -> DataFrame:
    """Return each feature's split count, share of all splits and importance rank."""
    split_counts = Counter(
        model.features[index]
        for tree in model.trees
        for index in tree.feature
        if index >= 0
    )
    ranked_features = sorted(
        model.features, key=lambda name: (-split_counts[name], name)
    )
    records = [
        {
            "feature": name,
            "importance": split_counts[name],
            "share": (
                split_counts[name] / split_counts.total() if split_counts else None
            ),
            "place": rank,
            "in_top_ten": rank <= TOP_FEATURES,
        }
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return records_to_df(spark, records, _IMPORTANCE_SCHEMA)


register_module_by_value(__name__)
