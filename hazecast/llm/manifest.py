"""Merkle manifest for a dataset: a root hash covering all rows, plus a compact inclusion proof per row.

Each group of rows has its own Merkle tree, and the group roots (subroots) form a top-level tree. Only every
``stride``-th level is persisted. Proof generation recomputes the intermediate levels from the stored nodes below them,
one aligned subtree at a time, and keeps only the sibling hashes. Subtree size is fixed, so a task never has to collect
an entire group.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
)

from hazecast.errors import ConfigurationError
from hazecast.llm.columns import sql_string_literal, text_column
from hazecast.operators.frames import aggregate, evaluate_once_sql
from hazecast.operators.joins import salted_join
from hazecast.operators.numbering import number_all
from hazecast.storage import files
from hazecast.storage.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF = (
    "CAST(array() AS array<struct<before: array<string>, after: array<string>>>)"
)
# Tree id of the top-level tree built from the subroots. Group trees are numbered from 0.
_TOP_TREE = -1


@dataclass(frozen=True)
class ManifestLayout:
    """Configuration for the ``fields`` hashed into each leaf, the leaf sort order and the tree shape.

    Each node hashes up to ``fanout`` children. Every ``stride``-th level is stored; the stride does not affect digests.
    """

    fields: Sequence[str] = DOCUMENT_FIELDS
    key: str = "doc_id"
    group: str = "source"
    fanout: int = 16
    stride: int = 2

    def __post_init__(self):
        if self.fanout < 2 or self.stride < 1:
            raise ConfigurationError(
                f"a tree needs a fanout of at least 2 and a stride of at least 1: {self}"
            )

    @property
    def span(self) -> int:
        """Maximum number of descendants a stored node has on the next stored level down."""
        return self.fanout**self.stride

    def stored_levels(self, num_leaves: int) -> int:
        return next(levels for levels in count(1) if self.span**levels >= num_leaves)

    def leaf(self) -> Column:
        """Return the hex SHA-256 of the fields, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
        values = map(text_column, self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


def write_manifest(
    df: DataFrame, folder: str, layout: ManifestLayout = ManifestLayout()
) -> "Manifest":
    """Build a Merkle manifest over all rows and write it to a new folder.

    Leaves are sorted by key within each group, and subroots by the bytes of the group name, both ascending with nulls
    first. Until one node remains, each chunk of ``fanout`` hex digests is concatenated and hashed into a parent, even
    a trailing chunk of one. Every row becomes a leaf, including duplicates, and ties on key are broken by digest.
    Null and empty fields hash differently, and text is never truncated. An empty table has no root. Columns not
    named in the layout are ignored.
    """
    spark = df.sparkSession
    leaves = df.select(
        struct(text_column(layout.group).alias("name")).alias("owner"),
        struct(col(layout.key).alias("value")).alias("key"),
        layout.leaf().alias("digest"),
        spark_partition_id().alias("origin"),
    )
    indexed, num_rows = number_all(
        materialize(leaves, "leaves"), ["owner", "key", "digest", "origin"]
    )
    trees, num_groups = number_all(
        aggregate(indexed, ["owner"], "min(row_idx) AS first", "count(*) AS width"),
        ["first"],
    )
    max_group_size = trees.selectExpr("coalesce(max(width), 0)").first()[0]
    manifest = Manifest(spark, folder, layout, num_rows, num_groups, max_group_size)

    tree_leaves = salted_join(
        indexed,
        trees.withColumnRenamed("row_idx", "tree"),
        ["owner"],
        "row_idx",
        "left",
    )
    nodes = tree_leaves.selectExpr(
        "struct(tree, row_idx - first AS position) AS node", "width", "digest", "key"
    )
    for level in range(manifest.levels):
        nodes.write.parquet(manifest.level_path(level))
        nodes = manifest.nodes_above(level)
    roots = [node.digest for node in nodes.collect()]
    metadata = {
        "rows": num_rows,
        "groups": num_groups,
        "widest": max_group_size,
        "root": next(iter(roots), None),
    }
    files.write_json_atomic(
        spark, f"{folder}/manifest.json", {"layout": asdict(layout), **metadata}
    )
    return Manifest.open(spark, folder)


def merkle_root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof. A verifier only needs the trusted root."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat_ws('', step.before, node, step.after), 256))"


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest of ``rows`` rows in ``groups`` groups. ``widest`` is the largest group's row count."""

    spark: SparkSession
    folder: str
    layout: ManifestLayout
    rows: int
    groups: int
    widest: int
    root: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        metadata = files.read_json(spark, f"{folder}/manifest.json")
        return cls(spark, folder, ManifestLayout(**metadata.pop("layout")), **metadata)

    def proofs(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the key, ``leaf``, ``subroot``, ``root`` and ``proof`` per leaf, optionally filtered to ``keys_df``.

        A proof has one step per level from leaf to root, listing the sibling hashes ``before`` and ``after`` the node.
        """
        leaves = self._stored(0).selectExpr("key", "node", "digest AS leaf")
        if keys_df is not None:
            leaves = materialize(
                leaves.join(keys_df.select(self._key), "key", "semi"), "wanted"
            )
        return self._proved(leaves)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row against the stored leaf for its key.

        Returns the columns of :meth:`proofs` plus ``folded_root`` and ``verified``. The root is recomputed from the
        row's current digest and the stored siblings. If a key has several leaves, the first with a matching digest is
        used, falling back to the key's first leaf. A row with an unknown key has no proof and fails verification.
        """
        digests = materialize(
            df.select(self._key, self.layout.leaf().alias("digest")), "digests"
        )
        first_by_digest = aggregate(
            self._stored(0),
            ["key", "digest"],
            "min(struct(node, digest AS leaf)) AS same",
        )
        first_by_key = aggregate(first_by_digest, ["key"], "min(same) AS first")
        matched = digests.join(first_by_digest, ["key", "digest"], "left").join(
            first_by_key, "key", "left"
        )
        leaves = matched.selectExpr(
            "key", "digest", "inline_outer(array(coalesce(same, first)))"
        )
        return (
            self._proved(materialize(leaves, "asked"), "digest")
            .selectExpr(
                "* EXCEPT (digest)",
                f"{merkle_root_from_proof('digest', 'proof')} AS folded_root",
            )
            .selectExpr("*", "coalesce(folded_root = root, false) AS verified")
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the key and ``leaf`` of every manifest row whose key is missing from ``df``."""
        missing = self._stored(0).join(df.select(self._key).distinct(), "key", "anti")
        return missing.select(
            col("key.value").alias(self.layout.key), col("digest").alias("leaf")
        )

    @property
    def levels(self) -> int:
        return self._subroot_level + self.layout.stored_levels(self.groups)

    def level_path(self, level: int) -> str:
        return f"{self.folder}/level-{level}"

    def nodes_above(self, level: int) -> DataFrame:
        """Compute the next stored level: each ``node``, its ``digest`` and its tree's ``width`` at that level."""
        width_sql = (
            f"{self.groups}L"
            if level + 1 == self._subroot_level
            else f"(width - 1) div {self.layout.span} + 1"
        )
        digest_sql = f"nodes{self.layout.stride}[0] AS digest"
        return self._subtrees(level).selectExpr(
            "parent AS node", f"{width_sql} AS width", digest_sql
        )

    @property
    def _subroot_level(self) -> int:
        """Stored level of the subroots, set by the largest group. Smaller groups propagate theirs up unchanged."""
        return self.layout.stored_levels(self.widest)

    @property
    def _key(self) -> Column:
        """The join key, wrapped in a struct to make joins null-safe."""
        return struct(col(self.layout.key).alias("value")).alias("key")

    def _stored(self, level: int) -> DataFrame:
        return self.spark.read.parquet(self.level_path(level))

    def _with_parent(self, nodes: DataFrame, level: int) -> DataFrame:
        if level + 1 == self._subroot_level:
            return nodes.selectExpr(
                "*", f"struct({_TOP_TREE}L AS tree, node.tree AS position) AS parent"
            )
        return nodes.selectExpr(
            "*",
            f"struct(node.tree, node.position div {self.layout.span} AS position) AS parent",
        )

    def _subtrees(self, level: int, parents: DataFrame | None = None) -> DataFrame:
        """Return one row per ``parent``, with stored digests in ``nodes0`` and recomputed levels from ``nodes1`` up."""
        stored = self._with_parent(self._stored(level), level)
        fanout = self.layout.fanout
        subtrees = aggregate(
            stored if parents is None else stored.join(parents, "parent", "semi"),
            ["parent"],
            "max(width) AS width",
            "sort_array(collect_list(struct(node.position, digest))).digest AS nodes0",
        )
        for height in range(self.layout.stride):
            child_col = f"nodes{height}"
            hash_sql = f"sha2(concat_ws('', slice({child_col}, first, {fanout})), 256)"
            parents_sql = f"transform(sequence(1, size({child_col}), {fanout}), first -> {hash_sql})"
            subtrees = subtrees.selectExpr(
                "*",
                f"IF(width > {fanout**height}, {parents_sql}, {child_col}) AS nodes{height + 1}",
            )
        return subtrees

    def _proved(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        root = expr(
            sql_string_literal(self.root) if self.root else "string(NULL)"
        ).alias("root")
        key = col("key.value").alias(self.layout.key)
        return self._with_proof(leaves, 0).select(
            key, "leaf", "subroot", root, "proof", *extra_cols
        )

    def _with_proof(self, nodes: DataFrame, level: int) -> DataFrame:
        """Add ``proof`` and ``subroot`` columns to rows that reference a stored ``node``.

        The proof steps above a subtree are computed once and shared by its nodes, so full proofs are never shuffled.
        """
        if level == self.levels:
            return nodes.selectExpr(
                "*", f"{_EMPTY_PROOF} AS proof", "string(NULL) AS subroot"
            )
        children = self._with_parent(nodes, level)
        fanout = self.layout.fanout
        parents = children.select("parent").distinct()
        parent_proofs = self._with_proof(
            parents.toDF("node"), level + 1
        ).withColumnRenamed("node", "parent")
        subtrees = self._subtrees(level, parents).join(
            parent_proofs.hint("merge"), "parent"
        )

        def index_sql(height: int) -> str:
            return f"int(node.position % {self.layout.span} div {fanout**height})"

        def proof_step_sql(height: int) -> str:
            index = index_sql(height)
            num_before = f"{index_sql(height)} % {fanout}"
            return f"""struct(slice(nodes{height}, {index} - {num_before} + 1, {num_before}) AS before,
                              slice(nodes{height}, {index} + 2, {fanout - 1} - {num_before}) AS after)"""

        heights = range(self.layout.stride)
        num_steps_sql = " + ".join(
            f"int(width > {fanout**height})" for height in heights
        )
        proof_sql = f"concat(slice(array({', '.join(map(proof_step_sql, heights))}), 1, {num_steps_sql}), proof)"
        subroot_sql = (
            f"nodes0[{index_sql(0)}]" if level == self._subroot_level else "subroot"
        )
        joined = children.join(subtrees.hint("merge"), "parent", "left")
        return joined.selectExpr(
            *nodes.columns, evaluate_once_sql(proof=proof_sql, subroot=subroot_sql)
        )
