import hashlib
import os
from itertools import batched, groupby

import pytest

from hazecast.errors import ConfigurationError
from hazecast.llm.manifest import (
    DOCUMENT_FIELDS,
    ManifestLayout,
    Manifest,
    write_manifest,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tests.test_executor_loss import losing_shuffles


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    values = (row.get(name) for name in DOCUMENT_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, fanout):
    """Build the full Merkle tree and return its root and the inclusion proof for each input node."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [list(group) for group in batched(nodes, fanout)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // subtree_size, fanout)
            proof.append(
                {
                    "before": sibling_groups[group_idx][:offset],
                    "after": sibling_groups[group_idx][offset + 1 :],
                }
            )
        nodes, subtree_size = [
            digest(*group) for group in sibling_groups
        ], subtree_size * fanout
    return nodes[0], proofs


def compute_expected_proofs(rows, fanout=16):
    """Return the expected (doc_id, leaf, subroot, root, proof) tuple for each row."""

    def source_key(row):
        return row.get("source") is not None, (row.get("source") or "").encode()

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            source_key(row),
            row["doc_id"] is not None,
            row["doc_id"],
            hash_leaf(row),
        ),
    )
    groups = [list(group) for _, group in groupby(sorted_rows, source_key)]
    trees = [
        build_merkle_tree([hash_leaf(row) for row in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row["doc_id"], hash_leaf(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def make_corpus(sizes):
    sources = [None, "", "Z", "a", "é", "￿", "🦜", *map(str, range(len(sizes)))]
    doc_sources = [source for source, size in zip(sources, sizes) for _ in range(size)]
    return [
        {"doc_id": n * 7919 % 10_007 - 50, "source": source, "text": f"t{n}"}
        for n, source in enumerate(doc_sources)
    ]


def collect_proofs(proofs_df):
    return sorted(
        map(repr, (tuple(row.values()) for row in proofs_df.toArrow().to_pylist()))
    )


@pytest.mark.parametrize(
    ("layout", "sizes"),
    [
        (ManifestLayout(), [1, 2, 16, 17, 256, 257, 600, *[1] * 10]),
        (ManifestLayout(fanout=2, stride=3), [1, 8, 9, 65, 3, 2, 5, 4, 1]),
        (ManifestLayout(stride=1), [1]),
    ],
)
def test_proofs_match_full_merkle_trees(cluster_like, tmp_path, layout, sizes):
    rows = make_corpus(sizes)
    with losing_shuffles(cluster_like, every_jobs=10):
        manifest = write_manifest(
            documents(cluster_like, rows), str(tmp_path / "manifest"), layout
        )
    assert collect_proofs(manifest.proofs()) == sorted(
        map(repr, compute_expected_proofs(rows, layout.fanout))
    )


def test_stores_every_second_level_and_loads_requested_proofs_from_disk(
    spark, tmp_path
):
    rows = make_corpus([5000, 3])
    manifest_dir = str(tmp_path / "manifest")
    write_manifest(documents(spark, rows), manifest_dir)
    level_counts = [
        spark.read.parquet(f"{manifest_dir}/{name}").count()
        for name in sorted(os.listdir(manifest_dir))
        if "level" in name
    ]
    assert level_counts == [5003, 20 + 1, 2]
    expected = compute_expected_proofs(rows)[4999:5001]
    requested_docs = documents(spark, [{"doc_id": doc_id} for doc_id, *_ in expected])
    assert collect_proofs(
        Manifest.open(spark, manifest_dir).proofs(requested_docs)
    ) == sorted(map(repr, expected))


def test_verifies_edge_case_rows_and_detects_modified_added_and_deleted_rows(
    spark, tmp_path
):
    rows = [
        {"doc_id": n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)])
    ]
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [(None, "x"), (9, "a"), (9, "a"), (9, "b")]
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "leaf", "digest", "key", "row_idx"
    )
    manifest = write_manifest(docs, str(tmp_path / "manifest"))
    assert collect_proofs(manifest.proofs()) == sorted(
        map(repr, compute_expected_proofs(rows))
    )

    # Synthetic changes: null to empty string, an appended character, a different source, and a new row.
    modified_rows = [
        rows[0] | {"text": ""},
        rows[6] | {"text": rows[6]["text"] + "."},
        rows[3] | {"source": "other"},
    ]
    current_docs = documents(
        spark, [*modified_rows, {"doc_id": 99}, *rows[4:6], *rows[7:]]
    )
    expected = [
        (None, True),
        (0, False),
        (3, False),
        (4, True),
        (5, True),
        (6, False),
        *[(9, True)] * 3,
        (99, False),
    ]
    assert (
        collect_sorted_rows(
            manifest.verify(with_conflicting_columns(current_docs, "proof", "root")),
            "doc_id",
            "verified",
        )
        == expected
    )
    assert collect_sorted_rows(manifest.absent(current_docs), "doc_id") == [(1,), (2,)]


def test_empty_table_has_no_root(spark, tmp_path):
    manifest = write_manifest(documents(spark, []), str(tmp_path / "manifest"))
    assert manifest.root is None and not manifest.proofs().collect()
    assert collect_sorted_rows(
        manifest.verify(documents(spark, ["new"])), "leaf", "verified"
    ) == [(None, False)]
    with pytest.raises(ConfigurationError):
        ManifestLayout(fanout=1)
