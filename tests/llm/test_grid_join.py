import math

import numpy as np
import pytest

from hazecast.llm.grid_join import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from hazecast.operators.frames import records_to_df
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    return with_conflicting_columns(
        records_to_df(spark, records, "vec_id long, embedding array<float>, label int"),
        "id",
        "kept",
    )


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_edge_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(1200, 12)) * 0.85 ** np.arange(12)).astype(np.float32)
    vectors[::9] = vectors[0] + rng.normal(scale=0.1, size=vectors[::9].shape)
    vectors[::7] = vectors[7]
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_by_id = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings = make_embeddings_df(
        spark, zip(component_by_id, vectors.tolist(), labels.tolist())
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(embeddings, dimensions=3, block_rows=block_rows)
    )
    assert actual == [
        (n, adjacency[n].sum(), component_by_id[n], n == component_by_id[n])
        for n in component_by_id
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    unmatched_rows = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1, 0], None),
        ([1, 0], None),
        ([1, 0], 2),
        ([1, 0, 0], 1),
    ]
    rows = [
        (0, [1, 0], 1),
        (0, [1, 0], 1),
        (1, [3e38, 1], 1),
        (2, [1e-40, 0], 1),
        (None, [1, 0], 1),
    ]
    rows += [(vec_id, *row) for vec_id, row in enumerate(unmatched_rows, 10)]
    expected = [
        (None, 0, None, True),
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(unmatched_rows, 10)
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(make_embeddings_df(spark, rows))
        )
        == expected
    )


def test_cosine_threshold_is_inclusive(spark):
    embeddings = make_embeddings_df(
        spark, [(0, [1, 0, 0, 0], 1), (1, [1, 1, 1, 1], 1), (2, [1, -1, -1, -1.001], 1)]
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings, least_cosine=0.5), "vec_id", "n_links"
    ) == [(0, 1), (1, 1), (2, 0)]


def test_handles_empty_input(spark):
    assert not find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect()


def test_candidate_pairs_exclude_distant_blocks(spark):
    collinear_blocks = spark.range(300).selectExpr(
        "id AS block", "id div 150 AS family", "array(id * 0.3D) AS place"
    )
    expected_pairs = [
        (n, n + offset)
        for n in range(300)
        for offset in (0, 1)
        if n // 150 == (n + offset) // 150
    ]
    assert (
        collect_sorted_rows(find_candidate_block_pairs(collinear_blocks, 300, 1, 0.37))
        == expected_pairs
    )
