"""Near-duplicate document detection using a Chosen Path set similarity join on word shingles.

1. Deduplicate documents with identical shingle sets, then assign each to children of every tree's root based on its
   MinHash values.
2. Search the trees below those nodes using only sketches, to find the few candidate documents with a likely match.
   Only the candidates' shingle sets are ever shuffled.
3. Verify each candidate against its best match. This merges most near-duplicate groups regardless of size. A node
   whose members all belong to one connected component is resolved.
4. Split nodes with too many documents outside their largest component across the cluster and repeat from step 2.
   Search the other nodes again using full shingle sets, in tiles that bound per-task memory.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from hazecast.llm.batches import (
    runs_to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    split_batches_by_bytes,
    cluster_by_key,
    rebatch_by_key,
)
from hazecast.llm.chosen_path import SKETCH_TOKENS, ChosenPath, LinkSearch
from hazecast.llm.columns import restore_columns, stash_columns, text_column
from hazecast.llm.components import LINK_SCHEMA, connected_components
from hazecast.llm.shingles import (
    compute_minhash_signature,
    generate_hash_multipliers,
    shingle_sets,
)
from hazecast.operators.frames import aggregate, records_to_df, union_all
from hazecast.operators.joins import salted_join
from hazecast.operators.tasks import register_module_by_value
from hazecast.storage.scratch import materialize

MAX_BROADCAST_IDS = 500_000

_SLICE_BYTES = 4 << 20
# Per-document memory overhead in a task, excluding its shingle set, in units of shingles.
_ROW_WEIGHT = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    config: ChosenPath = ChosenPath(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` per document.

    Texts are never truncated, and every link is verified on full shingle sets; the similarity threshold is inclusive.
    A text shorter than the shingle size forms a single shingle. Null texts and texts without words never match.
    Rows that share an id count as one document, represented by the text with the lowest hash. A null id never
    matches and is kept. Empty input returns no rows, and other columns are ignored.
    """
    return _compute_groups(docs, config, id_col, text_col).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame,
    config: ChosenPath = ChosenPath(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups` with all columns, deduplicated on id and text."""
    duplicates = (
        _compute_groups(docs, config, id_col, text_col)
        .where("NOT kept OR n_rows > 1")
        .selectExpr("doc_id AS id", "kept")
    )
    duplicates = materialize(duplicates, "duplicates")
    staged = stash_columns(
        docs, id=col(id_col).cast("long"), text_hash=xxhash64(text_column(text_col))
    )
    rows_to_dedupe = _filter_ids(staged, duplicates.where("kept"), "semi").union(
        staged.where("id IS NULL")
    )
    unique_rows = _filter_ids(staged.where("id IS NOT NULL"), duplicates, "anti")
    return restore_columns(
        unique_rows.union(rows_to_dedupe.dropDuplicates(["id", "text_hash"])), docs
    )


def _filter_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join against a materialized id table, broadcasting it when small to avoid shuffling ``df``."""
    ids = ids_df.select("id")
    return df.join(
        ids.hint("broadcast" if ids.count() <= MAX_BROADCAST_IDS else "merge"),
        "id",
        how,
    ).select(df.columns)


def _compute_groups(
    docs: DataFrame, config: ChosenPath, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        col(id_col).cast("long").alias("id"), text_column(text_col).alias("text")
    )
    texts = texts.selectExpr("*", "xxhash64(text) AS text_hash")
    schema = "id long, text_hash long, n_shingles long, fingerprint binary, sketch binary, roots array<long>"
    sketches = texts.mapInArrow(
        lambda batches: _compute_sketches(batches, config), schema
    )
    sketches = aggregate(
        sketches, ["id"], "min_by(struct(*), text_hash) AS doc", "count(*) AS n_rows"
    )
    sketches = materialize(sketches.select("doc.*", "n_rows"), "sketches")
    eligible = sketches.where("id IS NOT NULL AND n_shingles > 0")
    distinct_docs = aggregate(
        eligible, ["fingerprint"], "min_by(struct(*), id) AS doc", "count(*) AS copies"
    )
    distinct_docs = materialize(distinct_docs.select("doc.*", "copies"), "originals")
    duplicate_groups = (
        distinct_docs.join(
            _link(distinct_docs, texts, config).toDF("id", "parent"), "id", "left"
        )
        .where("copies > 1 OR parent IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(parent, id) AS least")
    )
    component_sql = "IF(least < id, least, id)"
    return salted_join(
        sketches, duplicate_groups, ["fingerprint"], "id", "left"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        f"{component_sql} AS component_id",
        f"{component_sql} <=> id AS kept",
        "n_rows",
    )


def _link(distinct_docs: DataFrame, texts: DataFrame, config: ChosenPath) -> DataFrame:
    """Compute connected components over the documents with distinct shingle sets."""
    members = distinct_docs.selectExpr(
        "explode(roots) AS node", "1L AS depth", "id", "id AS label"
    )
    candidates = _find_candidates(members, distinct_docs, config)
    shingles_df = _build_shingle_table(
        distinct_docs, _filter_ids(texts, candidates, "semi"), config
    )
    components = records_to_df(texts.sparkSession, [], LINK_SCHEMA)
    tiles = []
    while True:
        components = connected_components(
            components.union(
                _verify_links(_best_candidate_pairs(candidates), shingles_df, config)
            )
        )
        unresolved = materialize(
            _find_unresolved_members(candidates, components, config), "nodes"
        )
        needs_split = f"outer_chunks > 1 AND depth < {config.max_depth}"
        tiles.append(_build_tiles(unresolved.where(f"NOT ({needs_split})")))
        if not unresolved.where(needs_split).count():
            return connected_components(
                components.union(_verify_links(union_all(tiles), shingles_df, config))
            )
        candidates = _find_candidates(
            _assign_child_nodes(unresolved.where(needs_split), shingles_df, config),
            shingles_df,
            config,
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: ChosenPath
) -> Iterator[pa.RecordBatch]:
    """Compute each document's fingerprint, MinHash sketch and first-level tree nodes.

    Each child of a root uses its own untruncated MinHash value, so unrelated documents do not collide.
    """
    num_roots = math.ceil(config.trees * config.branching)
    multipliers = generate_hash_multipliers(num_roots + SKETCH_TOKENS, config.seed)
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        doc_shingles, row_offsets = list(
            shingle_sets(batch["text"], config.shingle_words)
        ), np.arange(len(batch) + 1)
        signatures = np.zeros((len(batch), len(multipliers)), np.uint64)
        for signature, shingles in zip(signatures, doc_shingles):
            if len(shingles):
                signature[:] = compute_minhash_signature(shingles, multipliers)
        nodes = (
            signatures[:, :num_roots] + np.arange(num_roots, dtype=np.uint64)
        ).view(np.int64)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in doc_shingles
                ],
                "sketch": runs_to_binary_array(
                    signatures[:, num_roots:].astype(np.uint8).ravel(),
                    row_offsets * SKETCH_TOKENS,
                ),
                "roots": pa.ListArray.from_arrays(
                    row_offsets * num_roots, nodes.ravel()
                ),
            }
        )


def _build_shingle_table(
    distinct_docs: DataFrame, texts: DataFrame, config: ChosenPath
) -> DataFrame:
    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            flat_shingles = np.concatenate(
                list(shingle_sets(batch["text"], config.shingle_words))
            )
            shingles = runs_to_binary_array(
                flat_shingles, lengths_to_offsets(batch["n_shingles"].to_numpy())
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    docs = texts.join(distinct_docs, ["id", "text_hash"]).dropDuplicates(
        ["id", "text_hash"]
    )
    schema = "id long, n_shingles long, sketch binary, shingles binary"
    return materialize(
        docs.select("id", "n_shingles", "sketch", "text").mapInArrow(
            add_shingles, schema
        ),
        "shingles",
    )


def _search_tiles(
    df: DataFrame,
    config: ChosenPath,
    extract_results: Callable[[dict, LinkSearch], tuple],
    schema: str,
) -> DataFrame:
    """Search the subtree below each ``tile``'s node.

    ``extract_results`` converts a completed search into one array per schema column. All columns must be long.
    """
    column_names = [field.split()[0] for field in schema.split(",")]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            long_columns = {
                field.name: batch[field.name].to_numpy()
                for field in batch.schema
                if field.type == pa.int64()
            }
            sketches = np.frombuffer(
                b"".join(batch["sketch"].to_pylist()), np.uint8
            ).reshape(len(batch), -1)
            shingle_blobs = (
                batch["shingles"] if "shingles" in batch.schema.names else ()
            )
            doc_shingles, results = [
                np.frombuffer(blob.as_buffer(), np.uint64) for blob in shingle_blobs
            ], []
            for start, end in pairwise(find_run_offsets(long_columns["tile"]).tolist()):
                tile = {
                    name: values[start:end] for name, values in long_columns.items()
                }
                labels = np.searchsorted(np.sort(tile["label"]), tile["label"])
                search = LinkSearch(
                    config,
                    sketches[start:end],
                    tile["n_shingles"],
                    labels,
                    doc_shingles[start:end],
                )
                search.explore(
                    np.arange(end - start), int(tile["node"][0]), int(tile["depth"][0])
                )
                results.append(extract_results(tile, search))
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)], names=column_names
            )

    return cluster_by_key(df, "tile", "id").mapInArrow(search_partition, schema)


def _find_candidates(
    members: DataFrame, sketches: DataFrame, config: ChosenPath
) -> DataFrame:
    """Return each candidate document with the ``nodes`` where it may match and its best ``partner``, if any.

    A node too large for one task is searched in random slices, which can suggest matches but cannot rule out any
    document. In other nodes, each small candidate group moves to a leaf keyed by its minimum id, so the same group
    found in different trees maps to the same node.
    """

    def extract_candidates(tile: dict, search: LinkSearch) -> tuple:
        ids = tile["id"]
        group_sizes = np.bincount(search.labels)[search.labels]
        match_ids = ids.copy()
        match_scores = np.zeros(len(ids), np.int64)
        for doc_idx, match_idx, score in search.links:
            match_ids[doc_idx], match_scores[doc_idx] = ids[match_idx], score
        min_ids = np.full(len(ids), ids[-1])
        np.minimum.at(min_ids, search.labels, ids)
        is_unsliced = tile["slices"] == 1
        move_to_leaf = is_unsliced & (group_sizes <= config.leaf_docs)
        is_candidate = ~is_unsliced | (group_sizes > 1)
        nodes = np.where(move_to_leaf, min_ids[search.labels], tile["node"])
        depths = np.where(move_to_leaf, config.max_depth, tile["depth"])
        return tuple(
            column[is_candidate]
            for column in (
                nodes,
                depths,
                ids,
                tile["n_shingles"],
                match_ids,
                match_scores,
            )
        )

    node_sizes = aggregate(members, ["node"], "count(*) AS docs").where("docs > 1")
    colliding_members = salted_join(
        members,
        node_sizes.selectExpr("node", f"ceil(docs / {config.task_docs}) AS slices"),
        ["node"],
        "id",
    )
    tiles = colliding_members.join(
        sketches.select("id", "n_shingles", "sketch"), "id"
    ).selectExpr("*", "xxhash64(node, pmod(xxhash64(node, id), slices)) AS tile")
    schema = (
        "node long, depth long, id long, n_shingles long, partner long, agreement long"
    )
    candidates = aggregate(
        _search_tiles(tiles, config, extract_candidates, schema),
        ["id", "n_shingles"],
        "collect_set(struct(node, depth)) AS nodes",
        "max(IF(agreement > 0, struct(agreement, partner), NULL)).partner AS partner",
    )
    return materialize(candidates, "suspects")


def _best_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Build a two-document tile for each candidate that has a best match."""
    matched = candidates.where("partner IS NOT NULL")
    pairs = matched.selectExpr(
        "xxhash64(id, partner) AS tile", "explode(array(id, partner)) AS member"
    )
    return pairs.selectExpr(
        "tile", "tile AS node", "0L AS depth", "member AS id", "member AS label"
    )


def _verify_links(
    tiles: DataFrame, shingles_df: DataFrame, config: ChosenPath
) -> DataFrame:
    """Return links verified on full shingle sets. Each tile emits fewer links than it has documents."""

    def extract_links(tile: dict, search: LinkSearch) -> tuple:
        doc_idx, match_idx, _ = np.array(search.links, np.int64).reshape(-1, 3).T
        return tile["id"][doc_idx], tile["id"][match_idx]

    return _search_tiles(
        tiles.join(shingles_df.hint("merge"), "id"), config, extract_links, LINK_SCHEMA
    )


def _find_unresolved_members(
    candidates: DataFrame, components: DataFrame, config: ChosenPath
) -> DataFrame:
    """Return the members of nodes that span multiple components.

    ``inner_chunks`` and ``outer_chunks`` count the chunks needed for the node's largest component and for the rest.
    """
    members = candidates.join(components.toDF("id", "parent"), "id", "left").selectExpr(
        "inline(nodes)",
        "id",
        f"n_shingles + {_ROW_WEIGHT} AS weight",
        "coalesce(parent, id) AS label",
    )
    component_weights = aggregate(
        members,
        ["node", "label"],
        f"sum(least(weight, {config.task_shingles})) AS weight",
    )
    node_stats = aggregate(
        component_weights,
        ["node"],
        "max(struct(weight, label)).label AS largest",
        f"ceil(max(weight) / {config.task_shingles}) AS inner_chunks",
        f"ceil((sum(weight) - max(weight)) / {config.task_shingles}) AS outer_chunks",
    )
    return salted_join(members, node_stats.where("outer_chunks > 0"), ["node"], "id")


def _build_tiles(unresolved: DataFrame) -> DataFrame:
    """Build a tile for each pair of chunks in a node, skipping pairs entirely within its largest component."""
    chunk_sql = "IF(label = largest, outer_chunks + pmod(xxhash64(id), inner_chunks), pmod(xxhash64(id), outer_chunks))"
    other_chunks_sql = (
        "sequence(0, outer_chunks + IF(label = largest, 0, inner_chunks) - 1)"
    )
    tile_sql = "xxhash64(node, least(chunk, other), greatest(chunk, other))"
    chunk_pairs = unresolved.selectExpr(
        "*", f"{chunk_sql} AS chunk", f"explode({other_chunks_sql}) AS other"
    ).where("chunk != other")
    return chunk_pairs.selectExpr(f"{tile_sql} AS tile", "node", "depth", "id", "label")


def _assign_child_nodes(
    members: DataFrame, sketches: DataFrame, config: ChosenPath
) -> DataFrame:
    """Sample sketch positions per node and assign each member to one child per position, keyed by its sketch value."""
    num_branches_sql = f"int({config.branching}D + pmod(xxhash64(node), 1000) / 1000)"
    token_sql = (
        f"substring(sketch, int(pmod(xxhash64(node, branch), {SKETCH_TOKENS})) + 1, 1)"
    )
    return (
        members.join(sketches.select("id", "sketch"), "id")
        .selectExpr("*", f"explode(sequence(1, {num_branches_sql})) AS branch")
        .selectExpr(
            f"xxhash64(node, branch, {token_sql}) AS node",
            "depth + 1 AS depth",
            "id",
            "label",
        )
    )


register_module_by_value(__name__)
