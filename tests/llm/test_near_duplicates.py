import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import components
from hazecast.llm.chosen_path import SKETCH_TOKENS, ChosenPath, LinkSearch
from hazecast.llm.components import LINK_SCHEMA, connected_components
from hazecast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hazecast.llm.shingles import (
    compute_minhash_signature,
    generate_hash_multipliers,
    shingle_sets,
)
from hazecast.operators.frames import records_to_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def deduplicate_brute_force(texts):
    doc_words = [split_words((text or "").encode().lower().decode()) for text in texts]
    doc_shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in doc_words
    ]
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return [
        (doc_id, len(doc_shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(
            range(len(texts)), links
        ).items()
    ]


def make_corpus():
    """Build edge-case texts, pairs at and just below the threshold, a chain, and a group of decreasing similarity."""
    long_text = generate_text(1, 40_000)
    chain = [generate_text(2, 100)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 2, seed))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 300, 0),
        generate_text(3, 34),
        generate_text(3, 44),
        generate_text(4, 33),
    ]
    texts += [
        generate_text(4, 44),
        *chain,
        *[generate_text(5, 30)] * 30,
        *(generate_text(seed, 60) for seed in range(10, 40)),
    ]
    texts += [
        replace_random_words(generate_text(6, 120), seed % 6, 100 + seed)
        for seed in range(90)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "plan",
    [
        ChosenPath(),
        ChosenPath(
            recall=0.999999, max_depth=2, leaf_docs=3, task_docs=30, task_shingles=1500
        ),
    ],
    ids=["default", "branching on the cluster, in slices and tiles"],
)
def test_groups_match_all_pairs_comparison(spark, plan):
    texts = make_corpus()
    assert collect_sorted_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(documents(spark, texts), "id"), plan
        )
    ) == deduplicate_brute_force(texts)


def test_deduplicates_identical_rows_and_never_links_null_ids(spark):
    ids = (5, 5, 9, None, -2, -2)
    docs = documents(
        spark,
        [
            {"doc_id": doc_id, "text": "same" if doc_id != -2 else None}
            for doc_id in ids
        ],
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs, "id", "kept"))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "extra"),
        (-2, "extra"),
        (5, "extra"),
    ]


def test_empty_table_has_no_groups(spark):
    assert not find_near_duplicate_groups(documents(spark, [])).collect()


def make_walk(texts, plan, seed=0):
    doc_shingles = list(shingle_sets(pa.array(texts), plan.shingle_words))
    multipliers = generate_hash_multipliers(SKETCH_TOKENS, seed)
    sketches = np.array(
        [compute_minhash_signature(shingles, multipliers) for shingles in doc_shingles]
    ).astype(np.uint8)
    return LinkSearch(
        plan,
        sketches,
        np.array([len(shingles) for shingles in doc_shingles]),
        np.arange(len(texts)),
        doc_shingles,
    )


def test_single_tree_recall_at_threshold_matches_plan_estimate():
    plan = ChosenPath(leaf_docs=2)
    texts = [
        *(generate_text(seed, 30) for seed in range(10, 60)),
        generate_text(3, 34),
        generate_text(3, 44),
    ]
    link_count = 0
    for seed in range(200):
        search = make_walk(texts, plan, seed)
        search.explore(np.arange(len(texts)), seed, 0)
        link_count += len(search.links)
    assert 0.72 < link_count / 200 < 0.92
    assert (
        ChosenPath(recall=0.8, max_depth=1).trees
        == 1
        < ChosenPath(recall=0.82, max_depth=1).trees
        < plan.trees
    )


def test_large_group_emits_only_spanning_tree_links():
    search = make_walk(
        [replace_random_words(generate_text(0, 200), 1, seed) for seed in range(2000)],
        ChosenPath(),
    )
    search.explore(np.arange(2000), 0, 1)
    assert len(search.links) == 1999 and len(set(search.labels)) == 1


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_CHUNK_LINKS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    path_nodes = random.Random(0).sample(range(-60, 60), 120)
    star_links = [
        *((999, n) for n in range(100, 300)),
        *((n, 300) for n in range(300, 500)),
    ]
    links = [*pairwise(path_nodes), *star_links, (600, 601)] * 2
    links_df = records_to_df(
        session, [{"node": a, "parent": b} for a, b in links], LINK_SCHEMA
    ).repartition(5)
    root_by_node = find_connected_components(
        {node for link in links for node in link}, links
    )
    assert collect_sorted_rows(connected_components(links_df)) == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )
