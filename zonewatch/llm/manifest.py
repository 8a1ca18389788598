"""A hash tree over a dataset, kept as an append log, with proofs for every row.

Each source has a tree of its rows, and one more tree joins the sources.  Up to
three consecutive nodes become the hash of their joined digests.  Builders work
side by side on aligned subtrees and write nodes in the order in which these
are completed (postorder), so a node's place in its builder's log follows from
the sizes of the subtrees before it.  Proofs are read from the log by such
places; no node is searched for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewatch.llm.common import materialize, read_table

#: Nodes that one hash joins, and levels above the leaves of the subtree that one builder completes.
RUN, HEIGHT = 3, 7
BLOCK = RUN ** HEIGHT

#: Columns of a document that its leaf covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 over ``values``, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def with_index(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``index``, the place of a row in its ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are dealt by ranges of ``tree`` and ``order``, so a tree that holds
    most rows spreads over many tasks.  ``tree`` must not be null.
    """
    placed = rows.withColumn("_copy", F.monotonically_increasing_id())
    keys = [tree, *order, "_copy"]
    # The id of a row names its task and, in the lower bits, its place there.
    dealt = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_copy").withColumn(
        "_at", F.monotonically_increasing_id()
    ).withColumn("_part", F.shiftright("_at", 33))
    dealt = materialize(dealt, "manifest-leaves")
    parts = dealt.groupBy(tree, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        tree, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"),
    )
    return dealt.join(starts, [tree, "_part"]).withColumn("index", F.col("_at") + F.col("_shift")).drop(
        "_at", "_part", "_shift"
    )


def subtree_levels(leaves: Column, height: Column) -> Column:
    """Digests of a subtree by level: ``leaves`` first, then ``height`` levels above them."""
    def above(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / RUN).cast("int"))
        level = F.transform(runs, lambda run: _joined(F.slice(below, run * RUN + 1, RUN)))
        return F.concat(levels, F.array(level))

    steps = F.slice(F.array(*[F.lit(k) for k in range(1, HEIGHT + 1)]), F.lit(1), height)
    return F.aggregate(steps, F.array(leaves), above)


def _steps(levels: int) -> Column:
    """``level`` and ``width``, the leaves under a complete node, of the lowest ``levels`` levels."""
    return F.array(*[F.struct(F.lit(k).alias("level"), F.lit(RUN ** k).alias("width")) for k in range(levels)])


def _under(leaf: Column, width: Column) -> Column:
    return F.floor(leaf / width).cast("int")


def completion_order(levels: Column, height: Column) -> Column:
    """All nodes of a subtree as its builder completes them: after a leaf, every
    node above it that waits for no later leaf."""
    def completed(_: Column, leaf: Column) -> Column:
        last = leaf + 1 == F.size(levels[0])
        done = F.filter(_steps(HEIGHT + 1), lambda s: (s["level"] <= height) & (last | ((leaf + 1) % s["width"] == 0)))
        return F.transform(done, lambda s: F.get(F.get(levels, s["level"]), _under(leaf, s["width"])))

    return F.flatten(F.transform(levels[0], completed))


def node_place(step: Column, index: Column, leaves: Column) -> Column:
    """Where node ``index`` of the level in ``step`` lies in the log of a subtree of ``leaves`` leaves.

    Before its last leaf come all leaves and complete subtrees to the left;
    after that leaf, the levels below the node.
    """
    last = F.least((index + 1) * step["width"], leaves) - 1
    widths = F.array(*[F.lit(RUN ** k) for k in range(1, HEIGHT)])
    return F.aggregate(widths, last, lambda place, width: place + _under(last, width)) + step["level"]


def append_log(nodes: DataFrame) -> DataFrame:
    """Complete the aligned subtrees over ``nodes`` and write them to the log.

    ``nodes`` has ``tree``, ``index``, ``size`` (nodes of the tree), ``digest``
    and ``row``, what the node stands for.  A log row is one builder's:
    ``tree``, ``block`` (its place among the tree's builders), ``size``,
    ``height``, ``rows`` of its leaves and ``nodes``, in completion order.
    """
    height = sum((F.col("size") > RUN ** k).cast("int") for k in range(HEIGHT))
    blocks = nodes.groupBy("tree", F.floor(F.col("index") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("index", "digest", "row"))).alias("leaves")
    ).withColumn("height", height)
    levels = blocks.withColumn("levels", subtree_levels(F.col("leaves.digest"), F.col("height")))
    return materialize(levels.select(
        "tree", "block", "size", "height", F.col("leaves.row").alias("rows"),
        completion_order(F.col("levels"), F.col("height")).alias("nodes"),
    ), "manifest-log")


def _siblings(leaf: Column) -> Column:
    """For each level above ``leaf``, the other nodes of its run: joined digests ``left`` and ``right`` of it."""
    leaves = F.size("rows")

    def others(step: Column) -> Column:
        own = _under(leaf, step["width"])
        # A level has a node for every started run of leaves.
        run = F.filter(
            F.transform(F.array(*[F.lit(k) for k in range(RUN)]), lambda k: own - own % RUN + k),
            lambda node: node <= _under(leaves - 1, step["width"]),
        )

        def side(of: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.filter(run, of), lambda n: F.get("nodes", node_place(step, n, leaves))), "")

        return F.struct(side(lambda n: n < own).alias("left"), side(lambda n: n > own).alias("right"))

    return F.transform(F.slice(_steps(HEIGHT), F.lit(1), F.col("height")), others)


def proofs(nodes: DataFrame) -> DataFrame:
    """Every node's ``tree``, ``row``, ``digest``, ``root`` (its tree's) and ``proof``.

    ``proof`` holds the siblings level by level, see ``folded``.  Trees larger
    than one builder's subtree go on with the builders' roots as leaves.
    """
    log = append_log(nodes)
    own = log.select("tree", "block", F.element_at("nodes", -1).alias("top"), F.inline(F.transform(
        F.sequence(F.lit(0), F.size("rows") - 1),
        lambda leaf: F.struct(
            F.get("rows", leaf).alias("row"), F.get("nodes", node_place(_steps(1)[0], leaf, F.size("rows"))).alias("digest"),
            _siblings(leaf).alias("proof"),
        ),
    )))
    if log.where(F.col("size") > BLOCK).isEmpty():
        return own.select("tree", "row", "digest", F.col("top").alias("root"), "proof")
    builders = log.select(
        "tree", F.col("block").alias("index"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.element_at("nodes", -1).alias("digest"), F.struct("block").alias("row"),
    )
    above = proofs(builders).select("tree", F.col("row.block").alias("block"), "root", F.col("proof").alias("_above"))
    return own.join(above, ["tree", "block"]).select(
        "tree", "row", "digest", "root", F.concat("proof", "_above").alias("proof")
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def manifest(rows: DataFrame, source: str, order: list[str], digest: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``rows``.

    Leaves are the rows' ``digest``; those of a source ascend by ``order``, and
    sources by code point, null first.  Rows equal in ``order`` stand by
    ``digest``; copies that agree in both keep a leaf each.  A null in ``order``
    comes first.  No rows give no rows.
    """
    # A null source is a tree of its own, apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.struct(*rows.columns).alias("row"), F.col(digest).alias("digest"),
        *[F.col(c).alias(f"_order_{i}") for i, c in enumerate(order)],
    )
    placed = with_index(leaves, "tree", [*[f"_order_{i}" for i in range(len(order))], "digest"])
    inside = materialize(proofs(placed), "manifest-proofs")
    subroots = inside.select("tree", "root").distinct().select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.struct("tree").alias("row"), F.col("root").alias("digest")
    )
    across = proofs(with_index(subroots, "tree", ["name"])).select(
        F.col("row.tree").alias("tree"), F.col("root").alias("_root"), F.col("proof").alias("_across")
    )
    # As many rows as sources: adaptive execution broadcasts them when they are few.
    return inside.join(across, "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("proof", "_across").alias("proof")
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf and proof, and whether a copy that lost the line
    breaks of every other document, by a hash of its id, still proves to be in the dataset."""
    docs = read_table(spark, data_dir, "documents")
    stripped = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    leaves = docs.select(
        "doc_id", "source", leaf_digest(*COVERED).alias("leaf"),
        F.when(stripped != F.col("text"), leaf_digest(*COVERED[:-1], stripped)).alias("altered"),
    )
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return manifest(leaves, "source", ["doc_id"], "leaf").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
