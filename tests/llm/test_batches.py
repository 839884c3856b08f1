"""Tests for the Arrow batch size limit that bounds Python worker memory."""

import pyarrow as pa
import pytest

from hazecast.llm.batches import BATCH_BYTES, configure_arrow_batch_size, small_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    session, text_bytes = spark.newSession(), 100_000
    configure_arrow_batch_size(session)
    texts = session.range(300, numPartitions=1).selectExpr(
        f"repeat('a', {text_bytes}) AS text"
    )
    batch_sizes_df = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    batch_sizes = [row.n for row in batch_sizes_df.collect()]
    assert sum(batch_sizes) == 300
    assert max(batch_sizes) * text_bytes <= BATCH_BYTES + text_bytes


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    with small_batches(session):
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_restores_session_config_after_exception(spark):
    session = spark.newSession()
    with pytest.raises(LookupError), small_batches(session):
        raise LookupError(session.conf.get(MAX_BATCH_BYTES_KEY))
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) is None
