"""The all-city forecaster as a Spark ML pipeline, saved in MLlib's native format and scored without Python workers.

Any Spark application, including Scala and Java ones, can load the saved model with ``PipelineModel.load``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.values import nan_as_null

_IMPUTED_PREFIX = "_filled_"


@dataclass(frozen=True)
class ScoringPipeline:
    """Four-stage pipeline: impute with training means, assemble features, apply the trees, add the base score."""

    stages: PipelineModel

    @classmethod
    def of(
        cls,
        gbt_model: GBTRegressionModel,
        features: Sequence[str],
        means: Sequence[float],
        base_score: float,
    ) -> "ScoringPipeline":
        impute_exprs = (
            f"coalesce(double(float({nan_as_null(name)})), {mean!r}D) AS {_IMPUTED_PREFIX}{name}"
            for name, mean in zip(features, means)
        )
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[_IMPUTED_PREFIX + name for name in features],
                outputCol="_vector",
            ),
            gbt_model.setFeaturesCol("_vector").setPredictionCol("_tree_sum"),
            SQLTransformer(
                statement=f"SELECT *, _tree_sum + {base_score!r}D AS predicted FROM __THIS__"
            ),
        ]
        return cls(PipelineModel(stages))

    @classmethod
    def load(cls, path: str) -> "ScoringPipeline":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.stages.save(path)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(
            name.removeprefix(_IMPUTED_PREFIX)
            for name in self.stages.stages[1].getInputCols()
        )

    def predict(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Score a batch or streaming DataFrame and return ``passthrough_cols`` plus a ``predicted`` column.

        Columns are matched to the model's features by name. Features absent from ``df`` are treated as missing
        values, and other columns are ignored.
        """
        required_cols = dict.fromkeys([*passthrough_cols, *self.features])
        aligned_df = df.selectExpr(
            *(
                name if name in df.columns else f"double(NULL) AS {name}"
                for name in required_cols
            )
        )
        return self.stages.transform(aligned_df).select(*passthrough_cols, "predicted")


def truncate_ensemble(
    spark: SparkSession, ensemble: GBTRegressionModel, num_trees: int
) -> GBTRegressionModel:
    """Return a model with only the first ``num_trees`` trees. MLlib exposes this constructor only on the JVM."""
    java_model = ensemble._java_obj
    java_class = getattr(
        spark._jvm, "org.apache.spark.ml.regression.GBTRegressionModel"
    )
    trees = java_model.trees()[:num_trees]
    weights = java_model.treeWeights()[:num_trees]
    return GBTRegressionModel(
        java_class(java_model.uid(), trees, weights, java_model.numFeatures())
    )
