from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.token_store import open_shard, write_token_store
from hazecast.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    encode_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *(generate_text(seed, 5 * seed) for seed in range(60)),
]
ENCODED_TEXTS = [encode_text(text) + [2] for text in TEXTS]
TOKEN_STREAM = np.concatenate(ENCODED_TEXTS)


@settings(deadline=None)
@given(
    st.sampled_from([1, 2, 63, 64, 65, 128, 3000]),
    st.sampled_from([1, 2, 3, 256, 257, 70_000]),
    st.integers(0, 9),
)
def test_wavelet_matrix_queries_match_numpy(size, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(vocab_size, size=size).astype("<u4")
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in (ids[0], ids[-1], vocab_size):
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, size // 3, size - 1) == np.sum(
            ids[size // 3 : size - 1] == token
        )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    reordered_docs = with_conflicting_columns(
        documents(spark, TEXTS), "start", "part"
    ).orderBy("text")
    return store_dir, write_token_store(
        reordered_docs, str(store_dir), get_tokenizer_path(), 2, shard_tokens=2000
    )


def test_documents_are_stored_in_id_order(written):
    starts = list(accumulate(map(len, ENCODED_TEXTS), initial=0))
    expected = [
        (doc_id, starts[doc_id], len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in enumerate(ENCODED_TEXTS)
    ]
    assert collect_sorted_rows(written[1].documents()) == expected


def test_access_count_and_occurrence_queries_span_shards(written):
    store, token = written[1], int(TOKEN_STREAM[-2])
    positions = [0, 77, len(TOKEN_STREAM) // 2, len(TOKEN_STREAM) - 1]
    assert collect_sorted_rows(
        store.tokens_at([-1, *positions, len(TOKEN_STREAM)])
    ) == [(position, TOKEN_STREAM[position]) for position in positions]
    assert collect_sorted_rows(store.counts([2, token, 49_000])) == [
        (2, len(TEXTS)),
        (token, np.sum(TOKEN_STREAM == token)),
        (49_000, 0),
    ]
    occurrences = collect_sorted_rows(store.occurrences(token))
    assert [position for position, _, _ in occurrences] == np.flatnonzero(
        TOKEN_STREAM == token
    ).tolist()
    assert all(
        ENCODED_TEXTS[doc_id][offset] == token for _, doc_id, offset in occurrences
    )


def test_each_shard_is_one_compact_file_readable_without_spark(written):
    shards = {path: open_shard(str(path)) for path in written[0].glob("*.parquet")}
    assert len(shards) > 5 and sum(shard.size for shard in shards.values()) == len(
        TOKEN_STREAM
    )
    largest_path = max(shards, key=lambda path: shards[path].size)
    assert largest_path.stat().st_size < 1.5 * shards[largest_path].size


def test_handles_duplicate_rows_null_ids_and_empty_table(spark, tmp_path):
    docs = documents(
        spark, [{"doc_id": doc_id, "text": "a b"} for doc_id in (5, None, 5, -3)]
    )
    store = write_token_store(docs, str(tmp_path / "some"), get_tokenizer_path(), 2)
    assert collect_sorted_rows(store.documents(), "start", "doc_id") == [
        (0, None),
        (3, -3),
        (6, 5),
        (9, 5),
    ]
    empty_store = write_token_store(
        docs.limit(0), str(tmp_path / "none"), get_tokenizer_path(), 2
    )
    assert (empty_store.n_tokens, empty_store.documents().collect()) == (0, [])
