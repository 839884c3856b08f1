"""Detecting all-null features avoids a full scan of columns that have an early non-null value."""

from pyspark.sql.functions import col

from hazecast.models import splits
from hazecast.models.splits import TrainingMatrix


def test_only_initially_null_features_are_fully_scanned(spark, monkeypatch):
    monkeypatch.setattr(
        splits, "number_all", lambda df, order: (df.withColumn("row_idx", col("id")), 1)
    )
    features = spark.range(0, 1000, numPartitions=2).selectExpr(
        "id",
        "1D AS target",
        "if(id < 500, 1D, raise_error('read to the end')) AS early",
        "if(id = 999, 1D, NULL) AS late",
        "double(NULL) AS empty",
    )
    feature_names = ("early", "late", "empty")
    assert TrainingMatrix.of(features, candidates=feature_names).features == (
        "early",
        "late",
    )
    assert (
        TrainingMatrix.of(features.limit(0), candidates=feature_names).features
        == feature_names
    )
