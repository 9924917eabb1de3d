"""A Merkle manifest of a table: one digest vouches for every row, and each row has a proof of its place.

Rows are the leaves of one tree per group; the groups' roots are the leaves of
a last tree. Every run of 8 consecutive nodes is hashed into the node above.
A proof lists the runs between a leaf and the root. It is found by pointer
jumping: each node holds the runs up to some ancestor, and joining the nodes
with themselves doubles that distance, so a tree of billions of rows takes a
handful of joins. Leaves enter in the last join only, eight to a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.session import materialize

#: Nodes hashed into the one above them.
FAN = 8
#: Ancestors that are sent to every task; beyond that many they are shuffled. Below it, a few keys would draw all rows.
FEW_ANCESTORS = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Manifest:
    """``root`` is None for an empty table; ``rows`` are the input's with subroot and proof."""

    root: str | None
    rows: DataFrame


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the joined values, each written as its UTF-8 length, a colon and its text; ``-`` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def hash_run(run: Column) -> Column:
    """The digest of the node above a run of digests."""
    return F.sha2(F.array_join(run, ""), 256)


def siblings(step: Column) -> Column:
    """The digests beside the proven node in one step of its proof, from left to right."""
    return F.filter(step["run"], lambda _, i: i != step["place"])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    def up(below: Column, step: Column) -> Column:
        return hash_run(F.transform(step["run"], lambda d, i: F.when(i == step["place"], below).otherwise(d)))

    return F.aggregate(proof, leaf, up)


def number_in_order(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's place (from 0) in the order of the whole table, without sorting it in one task."""
    placed = materialize(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("_at", 33)
    # One row per partition of the sort, so small enough for one window and for every task.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn(
        name, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_at", "_part", "_start")


def grow(nodes: DataFrame, most: int, tree: str) -> tuple[DataFrame | None, DataFrame]:
    """Hash every tree up to its top.

    ``nodes`` are (tree, place, size, node, digest), size being the number of
    nodes on the tree's level and ``most`` the largest of them. Returns the
    links (node, above, level, steps) and the tops (tree, node, digest).
    """
    links, tops, level = None, nodes.where("size = 1").select("tree", "node", "digest"), 0
    while most > 1:
        level, most = level + 1, -(-most // FAN)
        runs = materialize(nodes.where("size > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("place")).agg(
            F.ceil(F.first("size") / FAN).alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "node"))).alias("below")).select(
            "tree", "place", "size", F.concat_ws("/", F.lit(tree), F.lit(level), "tree", "place").alias("node"), "below",
            hash_run(F.col("below.digest")).alias("digest")), "manifest-level")
        found = runs.select(F.explode("below").alias("child"), F.col("node").alias("above"), F.lit(level).alias("level"), F.col("below.digest").alias("run")).select(
            F.col("child.node").alias("node"), "above", "level",
            F.array(F.struct((F.col("child.place") % FAN).cast("int").alias("place"), "run")).alias("steps"))
        nodes = runs.select("tree", "place", "size", "node", "digest")
        links = found if links is None else links.unionByName(found)
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "node", "digest"))
    return links, tops


def jump(links: DataFrame) -> DataFrame:
    """Lengthen every node's steps until they reach the root; ``level`` rises along every way up."""
    paths = materialize(links, "manifest-paths")
    while True:
        above = paths.select(F.col("node").alias("_node"), F.col("above").alias("_above"), F.col("steps").alias("_steps")).join(
            paths.select(F.col("above").alias("_node")).distinct(), "_node", "left_semi")
        above = materialize(above, "manifest-ancestors")
        ancestors = above.count()
        if not ancestors:
            return paths
        above = F.broadcast(above) if ancestors <= FEW_ANCESTORS else above
        paths = materialize(paths.join(above, F.col("above") == F.col("_node"), "left").select(
            "node", F.coalesce("_above", "above").alias("above"),
            F.when(F.col("_node").isNull(), F.col("steps")).otherwise(F.concat("steps", "_steps")).alias("steps")), "manifest-paths")


def build(leaves: DataFrame, group: str = "lang", key: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """Hash a table's rows into one root and prove every row.

    Each value of ``group`` has a tree of its own, with leaves in the order of
    ``key``; nulls come first, and rows with equal keys are ordered by their
    digests. All columns come back, with ``subroot`` (of the group's tree) and
    ``proof`` (a list of place and run per step, from the leaf up) in place of
    any columns of those names. A table of one row is its own root, with an
    empty proof.
    """
    rows = leaves.drop("subroot", "proof")
    rows = rows.select(F.col(group).alias("_group"), F.col(key).alias("_key"), F.col(leaf).alias("_leaf"), F.struct(*rows.columns).alias("_row"))
    # Equal rows are told apart by a last number, so that no task has to sort all copies.
    rows = materialize(rows.withColumn("_copy", F.monotonically_increasing_id()), "manifest-leaves")
    rows = number_in_order(rows, [F.col("_group"), F.col("_key"), F.col("_leaf"), F.col("_copy")], "_position")
    rows = materialize(rows.select("_group", "_position", "_leaf", "_row"), "manifest-placed")
    groups = number_in_order(rows.groupBy("_group").agg(F.min("_position").alias("_first"), F.count("*").alias("size")), [F.col("_group")], "tree")
    groups = materialize(groups.withColumnRenamed("_group", "_of"), "manifest-groups")
    most, trees = groups.agg(F.max("size"), F.count("*")).first()
    if not trees:
        return Manifest(None, leaves.drop("subroot", "proof").withColumns({"subroot": F.lit(None).cast("string"), "proof": F.lit(None).cast(PROOF)}))

    placed = rows.join(groups, F.col("_group").eqNullSafe(F.col("_of"))).withColumn("place", F.col("_position") - F.col("_first"))
    runs = materialize(placed.groupBy("tree", F.expr(f"place div {FAN}").alias("place")).agg(
        F.first("size").alias("leaves"), F.sort_array(F.collect_list(F.struct("_position", "_leaf"))).alias("order"),
        F.collect_list(F.struct("_position", "_row")).alias("rows")).select(
        "tree", "place", "leaves", F.ceil(F.col("leaves") / FAN).alias("size"), F.concat_ws("/", F.lit("run"), "tree", "place").alias("node"),
        F.col("order._leaf").alias("run"), F.col("order")[0]["_position"].alias("_start"), "rows").withColumn(
        "digest", F.when(F.col("leaves") == 1, F.col("run")[0]).otherwise(hash_run(F.col("run")))), "manifest-runs")

    inner, tops = grow(runs.select("tree", "place", "size", "node", "digest"), -(-most // FAN), "group")
    tops = materialize(tops, "manifest-tops")
    outer, top = grow(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("size"), "node", "digest"), trees, "all")
    links = [x for x in (inner, outer) if x is not None]
    found = runs.join(tops.select("tree", F.col("digest").alias("subroot")), "tree")
    if links:
        paths = jump(links[0] if len(links) == 1 else links[0].unionByName(links[1]))
        found = found.join(paths.select("node", "steps"), "node", "left")
    else:
        found = found.withColumn("steps", F.lit(None).cast(PROOF))
    found = found.select("subroot", "_start", "run", "leaves", "steps", F.explode("rows").alias("_at"))
    own = F.array(F.struct((F.col("_at._position") - F.col("_start")).cast("int").alias("place"), "run"))
    none = F.array().cast(PROOF)
    proof = F.concat(F.when(F.col("leaves") > 1, own).otherwise(none), F.coalesce("steps", none))
    return Manifest(top.first()["digest"], found.select("_at._row.*", "subroot", proof.alias("proof")))


PROOF = "array<struct<place: int, run: array<string>>>"


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest and proof, and whether it still holds after a third of the texts were changed.

    The change lower-cases A-Z; a text without capitals stays as it was, and
    its proof holds.
    """
    documents = tables.read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents.select("doc_id", "lang", digest(*fields, F.col("text")).alias("leaf"), F.when(
        changed, digest(*fields, F.translate("text", UPPER, LOWER))).alias("changed_leaf"))
    manifest = build(leaves)
    beside = F.flatten(F.transform("proof", siblings))
    root = F.lit(manifest.root)
    return manifest.rows.select(
        "doc_id", "leaf", "subroot", root.alias("root"), hash_run(beside).alias("proof_sha256"),
        fold(F.coalesce("changed_leaf", "leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
