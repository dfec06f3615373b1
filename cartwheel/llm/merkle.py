"""A Merkle manifest of a dataset, with a version of its tree for every changed row.

Rows are leaves; runs of `ARITY` nodes have one parent, level by level, until one node remains. Each
group (such as a source) has a tree of its own, and the groups' roots are the leaves of a last one.

Trees are built in aligned blocks of `BLOCK` nodes, each in one task, and the blocks' roots are the
nodes of the next round, so even the largest group is spread evenly. A node's siblings on the way
to the root come down the same way, a block at a time.

A changed leaf makes a new version of the tree. It copies only the leaf's ancestors and shares all
other nodes: the copies within the leaf's block are made from the block's own nodes, those above
from the siblings that the block was handed. The old tree and all other versions stay as they are.

Nulls in any column have a digest of their own. Rows of a group are in order of their key (null
first), repeated ones by their digests. No rows give no trees.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from cartwheel.llm.tables import documents
from cartwheel.session import new_run_dir

ARITY = 16
_LEVELS = 2
BLOCK = ARITY**_LEVELS
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Siblings of a node from its own level up: those left and right of it on each level.
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; a null as `-`."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add `place`, from 0 within each `tree` in this order, and `total`, the tree's rows.

    Rows are sorted into ranges, so a tree of any size is numbered by many tasks."""
    ranged = _written(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest_ranges")
    in_tree = Window.partitionBy("tree")  # one row for each range that the tree reaches into
    before = F.sum("n").over(in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    sizes = sizes.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(in_tree).alias("total"))
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    placed = ranged.withColumn("own", own).join(sizes, ["tree", "part"])
    return _written(placed.withColumn("place", F.col("own") + F.col("before")).drop("own", "before", "part"), "manifest_nodes")


def block_levels(digests: list[str], total: int) -> list[list[str]]:
    """The nodes of one block, level by level from the given ones, in a tree of `total` such nodes."""
    levels = [digests]
    while total > 1 and len(levels) <= _LEVELS:
        last, total = levels[-1], -(-total // ARITY)
        levels.append([_digest("".join(last[k : k + ARITY])) for k in range(0, len(last), ARITY)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[dict[str, str]]:
    """The siblings of a block's node on each level below the block's root."""
    out = []
    for level in levels[:-1]:
        run = place - place % ARITY
        out.append({"left": "".join(level[run:place]), "right": "".join(level[place + 1 : run + ARITY])})
        place //= ARITY
    return out


def copied_nodes(leaf: str, path: list[dict[str, str]]) -> list[str]:
    """The ancestors, up to the root, of a leaf that takes the place of the one with this path."""
    out = []
    for step in path:
        leaf = _digest(step["left"] + leaf + step["right"])
        out.append(leaf)
    return out


def _block_root(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    first, total = nodes["place"][0].as_py(), nodes["total"][0].as_py()
    root = block_levels(nodes["digest"].to_pylist(), total)[-1][0]
    return pa.table({"tree": nodes["tree"][:1], "place": [first // BLOCK], "total": [-(-total // BLOCK)], "digest": [root]})


def _block_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    levels = block_levels(nodes["digest"].to_pylist(), nodes["total"][0].as_py())
    upper = above["path"][0].as_py()
    paths = [siblings(levels, k) + upper for k in range(len(nodes))]
    return pa.table([nodes["tree"], nodes["place"], pa.array(paths, above.schema.field("path").type)], names=["tree", "place", "path"])


def _block_proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    levels = block_levels(leaves["digest"].to_pylist(), leaves["total"][0].as_py())
    proofs, versions, shared = [], [], {}
    for k, (leaf, changed) in enumerate(zip(levels[0], leaves["changed"].to_pylist())):
        if k // ARITY not in shared:
            path = siblings(levels, k)[1:] + above["path"][0].as_py()
            shared[k // ARITY] = path, "".join(step["left"] + step["right"] for step in path)
        path, text = shared[k // ARITY]
        own = siblings(levels[:2], k)
        proofs.append("".join(step["left"] + step["right"] for step in own) + text)
        versions.append(None if changed is None or changed == leaf else copied_nodes(changed, own + path))
    columns = [leaves[c] for c in ("tree", "key", "digest", "changed")]
    columns += [pa.array(proofs, pa.string()), pa.array(versions, pa.list_(pa.string())), pa.repeat(above["tree_root"][0], len(leaves))]
    return pa.table(columns, names=["tree", "key", "digest", "changed", "proof", "version", "tree_root"])


def _in_blocks(nodes: DataFrame) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def _with_tops(nodes: DataFrame, tops: DataFrame) -> PandasCogroupedOps:
    """Each block of `nodes` with its row of `tops`, by tree and place."""
    return _in_blocks(nodes).cogroup(tops.toDF("_tree", "_block", *tops.columns[2:]).groupBy("_tree", "_block"))


def _build(leaves: DataFrame) -> list[DataFrame]:
    """The numbered leaves and, for every further round, the roots of the blocks before: tree, place,
    total, digest. A tree's root is where its total is 1."""
    largest = leaves.agg(F.max("total")).first()[0] or 1
    rounds = [leaves]
    while largest > 1:
        below = rounds[-1].where("total > 1").select("tree", "place", "total", "digest")
        rounds.append(_written(_in_blocks(below).applyInArrow(_block_root, "tree string, place long, total long, digest string"), "manifest_nodes"))
        largest = -(-largest // BLOCK)
    return rounds


def _roots(rounds: list[DataFrame]) -> DataFrame:
    found = [nodes.where("total = 1").select("tree", "digest") for nodes in rounds]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _paths(rounds: list[DataFrame], of_roots: DataFrame) -> DataFrame:
    """The siblings on the way up from every node of the first round: tree, place, path. `of_roots`
    (tree, path) has those above every tree's root."""
    paths = None
    for nodes in reversed(rounds):
        found = nodes.where("total = 1").select("tree", "place").join(of_roots, "tree")
        if paths is not None:
            below = nodes.where("total > 1").select("tree", "place", "total", "digest")
            found = found.union(_with_tops(below, paths).applyInArrow(_block_paths, f"tree string, place long, path {_PATH}"))
        paths = found
    return paths


def manifest(leaves: DataFrame) -> DataFrame:
    """Build the trees over `leaves` (tree: string, key, digest, changed) and prove every leaf.

    Returns tree, key, digest, changed, and proof, the digests of the leaf's siblings up to the root, in
    a row; version, the copied ancestors of a leaf that changed, from its parent to the version's
    root (null where `changed` is null or the same); tree_root and root."""
    rounds = _build(_numbered(leaves, "key", "digest"))
    tree_roots = _written(_roots(rounds), "manifest_roots")
    top = _build(_numbered(tree_roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    root = _roots(top).first()
    no_path = F.array().cast(_PATH)
    up = _paths(top, top[0].sparkSession.range(1).select(F.lit("").alias("tree"), no_path.alias("path")))
    up = top[0].select("place", "name").join(up.select("place", "path"), "place").select(F.col("name").alias("tree"), "path")
    # A tree of one leaf is a block without levels.
    blocks = rounds[0].where("total = 1").select("tree", "place").join(up, "tree")
    if len(rounds) > 1:
        blocks = blocks.union(_paths(rounds[1:], up))
    kind = leaves.schema["key"].dataType.simpleString()
    proofs = _with_tops(rounds[0], blocks.join(tree_roots.withColumnRenamed("digest", "tree_root"), "tree")).applyInArrow(
        _block_proofs, f"tree string, key {kind}, digest string, changed string, proof string, version array<string>, tree_root string"
    )
    return proofs.withColumn("root", F.lit(root and root["digest"]).cast("string"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document within a tree for each source: doc_id, leaf, subroot (the source's), root
    and proof_sha256; folded_root, the root after a fifth of the texts are lower-cased, each in a version
    of its own; and verified, whether it still is the root."""
    docs = documents(spark, sf_dir)
    row = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lower = F.translate("text", _CAPITALS, _CAPITALS.lower())
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").alias("key"),
        row(F.col("text")).alias("digest"), F.when(tampered, row(lower)).alias("changed"),
    )
    proven = manifest(_written(leaves, "manifest_leaves"))
    folded = F.coalesce(F.element_at("version", -1), F.when(F.col("version").isNull(), F.col("root")).otherwise(F.col("changed")))
    return proven.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), F.col("tree_root").alias("subroot"), "root",
        F.sha2("proof", 256).alias("proof_sha256"), folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )
