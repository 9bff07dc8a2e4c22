"""A Merkle manifest of a corpus: one root digest, and for each document a proof that it belongs.

Every source has its own tree, and the tops of those trees are the leaves of one more. A node's
rank, written in base ``arity``, spells its path to the top. Grouping the lowest digit away thus
makes the parents, each a struct that nests its children. That is done only within blocks of bounded
size, whose tops form the next, far smaller tier. On the way down a block is unnested again, and
every child takes its siblings along, so proofs need no join. All of it is built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from typeshift.llm.execution import store
from typeshift.operators.ids import number_rows
from typeshift.operators.joins import lookup_join
from typeshift.runtime import quoted

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# From the leaf up, the siblings on either side of the path.
PROOF_SCHEMA = "array<struct<before:array<string>,after:array<string>>>"


@dataclass(frozen=True)
class MerkleTreeShape:
    """A node has ``arity`` children. ``block_levels`` bounds memory, and changes no digest."""

    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs an arity of 2 or more, and blocks of a level or more"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels


TERNARY_TREE = MerkleTreeShape()


def build_manifest(
    documents: DataFrame,
    fields: tuple[str, ...] = DEFAULT_LEAF_FIELDS,
    shape: MerkleTreeShape = TERNARY_TREE,
) -> DataFrame:
    """For each row: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and its ``proof``.

    The leaves of a source ascend by ``doc_id``. While several nodes remain, each run of ``arity``,
    even a last run of one, becomes the digest of its digests. The node that remains is the source's
    subroot. The subroots, in the byte order of their sources, give the root in the same way.

    Null is a source like any other, and null sources and ids come first. A null field and an empty
    one give different leaves. Texts are hashed whole and never shuffled. Rows that share an id are
    ordered by their leaves, and a repeated row is a leaf each time. Columns other than ``fields``
    are ignored, whatever their names. An empty table gives an empty manifest.
    """
    return _build_manifest_from_leaves(
        documents, struct(hash_leaf(fields).alias("leaf")), shape
    )


def verify_texts(
    documents: DataFrame, received: str, shape: MerkleTreeShape = TERNARY_TREE
) -> DataFrame:
    """The manifest of ``documents``, and whether the text in column ``received`` is the original.

    Adds the ``folded_root`` that a row's proof gives with that text, and ``verified``. Odd rows are
    treated as in ``build_manifest``; a null text is verified only by null.
    """
    presented = hash_leaf(
        tuple(received if name == "text" else name for name in DEFAULT_LEAF_FIELDS)
    )
    leaves = struct(
        hash_leaf(DEFAULT_LEAF_FIELDS).alias("leaf"), presented.alias("presented")
    )
    manifest = _build_manifest_from_leaves(documents, leaves, shape)
    folded = manifest.withColumn(
        "folded_root", compute_root_from_proof("presented", "proof")
    ).drop("presented")
    return folded.withColumn("verified", expr("folded_root = root"))


def verify_copy(
    copy: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: tuple[str, ...] = DEFAULT_LEAF_FIELDS,
) -> DataFrame:
    """``doc_id`` and ``verified`` for each row of a copy of the corpus, or of any part of it.

    Only ``root`` needs to be trusted: a row is verified if the manifest has a proof that leads from
    its leaf to that root. Repeated rows are judged alike, and an empty manifest verifies nothing.
    """
    proven = (
        manifest.filter(compute_root_from_proof("leaf", "proof") == root)
        .select("leaf")
        .distinct()
    )
    proven = store(proven.withColumn("proven", lit(True)), "proven")
    leaves = copy.select("doc_id", hash_leaf(fields).alias("leaf"))
    rows = lookup_join(leaves, proven, "leaf", row_id="doc_id")
    return rows.selectExpr("doc_id", "proven IS NOT NULL AS verified")


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each ``source`` and ``doc_id`` whose rows differ between two versions of a corpus.

    ``n_removed`` counts its rows that only ``old`` has, and ``n_added`` those that only ``new``
    has. The ``change`` is ``removed``, ``added`` or, with both, ``changed``. Unlike a proof, this
    also shows what a copy lacks. No text is read, and sources with equal subroots are not compared.

    Both manifests must cover the same fields. Null sources and ids are values like any other, and
    repeated rows each count. A document that moves is removed from one source and added to another.
    Other columns are ignored. Against an empty manifest, every document differs.
    """

    def signed(manifest: DataFrame, sign: int) -> DataFrame:
        columns = (
            "struct(source) AS tree",
            "subroot",
            "doc_id",
            "leaf",
            f"{sign} AS sign",
        )
        return manifest.selectExpr(*columns)

    entries = signed(old, -1).union(signed(new, 1))
    tops = entries.groupBy("tree", "subroot").agg(
        expr("min(sign) = max(sign) AS one_sided")
    )
    differing = store(tops.filter("one_sided").select("tree").distinct(), "sources")
    leaves = lookup_join(
        entries, differing, "tree", row_id="leaf", how="inner", screen=True
    )
    surplus = (
        leaves.groupBy("tree", "doc_id", "leaf")
        .agg(F.sum("sign").alias("n"))
        .filter("n <> 0")
    )
    counts = surplus.groupBy("tree.source", "doc_id").agg(
        expr("sum(greatest(-n, 0)) AS n_removed"),
        expr("sum(greatest(n, 0)) AS n_added"),
    )
    change = "if(n_added = 0, 'removed', if(n_removed = 0, 'added', 'changed'))"
    return counts.withColumn("change", expr(change))


def hash_leaf(fields: tuple[str, ...] = DEFAULT_LEAF_FIELDS) -> Column:
    """The SHA-256 of a row's ``fields``: each its length in bytes, ":" and its text, or "-"."""
    texts = (col(quoted(name)).cast("string") for name in fields)
    framed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in framed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its siblings hash to."""

    def parent(node: Column, run: Column) -> Column:
        return sha2(concat_ws("", run["before"], node, run["after"]), 256)

    return aggregate(proof, leaf, parent)


def _build_manifest_from_leaves(
    documents: DataFrame, leaves: Column, shape: MerkleTreeShape
) -> DataFrame:
    """``leaves`` is a struct of the ``leaf`` and of anything else to return with it."""
    rows = documents.select(
        struct(col("source").cast("string").alias("source")).alias("tree"),
        leaves.withField("doc_id", col("doc_id").cast("long")).alias("item"),
        # Breaks ties, so that even a heap of equal rows is spread over many tasks.
        monotonically_increasing_id().alias("serial"),
    )
    rows = store(rows, "leaves").selectExpr("*", "item.doc_id", "item.leaf AS hash")
    by_source = _build_tiers(_rank_nodes(rows, ["doc_id", "hash", "serial"]), shape)
    subroots = by_source[-1].selectExpr("0 AS tree", "tree AS item", "hash")
    overall = _build_tiers(_rank_nodes(subroots, ["item"]), shape)

    start = f"struct(hash AS root, cast(array() AS {PROOF_SCHEMA}) AS proof) AS above"
    sources = _propagate_proofs(
        overall, overall[-1].selectExpr("tree", "rank", start), shape
    )
    start = "struct(hash AS subroot, above.root, above.proof) AS above"
    proven = _propagate_proofs(
        by_source, sources.selectExpr("item AS tree", "0L AS rank", start), shape
    )
    others = col("item").dropFields("doc_id").alias("others")
    return proven.select("item.doc_id", "tree.source", others, "above").select(
        "doc_id", "source", "others.*", "above.*"
    )


def _rank_nodes(rows: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their ``rank`` in their ``tree``, and its ``width``. Large trees are split."""
    numbered = number_rows(rows, ["tree", *order], "place")
    trees = numbered.groupBy("tree").agg(
        F.min("place").alias("first"), count("*").alias("width")
    )
    nodes = lookup_join(numbered, store(trees, "trees"), "tree", row_id="place")
    return nodes.selectExpr("tree", "width", "place - first AS rank", "hash", "item")


def _build_tiers(nodes: DataFrame, shape: MerkleTreeShape) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, and so on to one node for a tree."""
    tiers = [nodes]
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1 or len(tiers) == 1:
        tops = _nest_blocks(tiers[-1].withColumn("item", lit(0)), shape).selectExpr(
            "tree",
            f"(width - 1) DIV {shape.block_size} + 1 AS width",
            "block AS rank",
            "node.hash",
            "0 AS item",
        )
        tiers.append(store(tops, "tier"))
        widest = -(-widest // shape.block_size)
    return tiers


def _propagate_proofs(
    tiers: list[DataFrame], tops: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """The lowest tier's nodes with all that lies ``above`` them, given that of the ``tops``."""
    for nodes in reversed(tiers[:-1]):
        # What lies above a block travels as one more row of it, beside its first node.
        above = tops.selectExpr("tree", f"rank * {shape.block_size} AS rank", "above")
        tops = _unnest_blocks(
            _nest_blocks(nodes.unionByName(above, allowMissingColumns=True), shape),
            shape,
        )
        if nodes is not tiers[0]:
            tops = store(tops, "proofs")
    return tops


def _nest_blocks(nodes: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """One row for each ``block``, whose ``node`` nests all below it. Rows are shuffled once."""
    digits = [f"digit{level}" for level in range(shape.block_levels)]
    shared = [name for name in ("width", "above") if name in nodes.columns]
    rows = nodes.selectExpr(
        "tree",
        f"rank DIV {shape.block_size} AS block",
        *(
            f"rank DIV {shape.arity**n} % {shape.arity} AS {name}"
            for n, name in enumerate(digits)
        ),
        "if(hash IS NULL, NULL, struct(hash, rank, item)) AS node",
        *shared,
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        keys = ["tree", "block", *digits[level + 1 :]]
        child = f"if(node IS NULL, NULL, struct({digit}, node))"
        runs = rows.groupBy(*keys).agg(
            expr(f"sort_array(collect_list({child})).node AS children"),
            *(first(name, ignorenulls=True).alias(name) for name in shared),
        )
        joined = "sha2(concat_ws('', children.hash), 256)"
        digest = f"if(width > {shape.arity**level}, {joined}, children[0].hash)"
        rows = runs.selectExpr(
            *keys, *shared, f"struct({digest} AS hash, children) AS node"
        )
    return rows


def _unnest_blocks(blocks: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """The nodes of ``blocks``, each with its siblings at every level put before its block's."""
    rows, hashes = blocks, "node.children.hash"
    before = f"slice({hashes}, 1, place)"
    after = f"slice({hashes}, place + 2, {shape.arity})"
    child = (
        f"struct(child AS node, struct({before} AS before, {after} AS after) AS run)"
    )
    for level in reversed(range(shape.block_levels)):
        children = f"inline(transform(node.children, (child, place) -> {child}))"
        proof = f"if(width > {shape.arity**level}, concat(array(run), above.proof), above.proof)"
        rows = rows.selectExpr("tree", "width", "above", children)
        rows = rows.withColumn("above", col("above").withField("proof", expr(proof)))
    return rows.select("tree", "node.*", "above")
