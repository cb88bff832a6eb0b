"""Merkle manifest of a dataset, and proofs that a row belongs to it.

The rows of each group form a binary hash tree over their rank, and the groups'
roots form another one above them.  Trees are stored as a content-addressed graph:
one record per segment, found by the digest of its top node and holding the digests
of up to ``2 ** BITS`` nodes ``BITS`` levels below it with all levels between.  The
digits of a row's rank in base ``2 ** BITS`` are its way down: from the root, each
step looks up a record by digest, picks the child that the next digit names and
collects the siblings it passes.  Requests for rows below the same node go down
together.  A path read from the leaf up is a proof.

All of it is DataFrame work: a segment is the largest group that is ever collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.storage import stored

# Levels of a tree in one record.
BITS = 7
WIDTH = 1 << BITS
# One step of a proof: the other node of a pair, if any, and the side it is on.
STEP = "struct<sibling: string, first: boolean>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts joined, nulls left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows(grp, ...)`` with ``rank``, their place from 0 in their group, and ``nodes``, the size of the group.

    Rows are range-partitioned by group and order.  Each partition numbers its own
    rows; what its groups hold in earlier partitions comes from a table of counts, so
    a group of any size is spread over partitions.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(parts, "grp", *order).withColumn("part", F.spark_partition_id()), "ranked")
    counts = dealt.groupBy("grp", "part").count()
    group = Window.partitionBy("grp")
    before = counts.select(
        F.col("grp").alias("g"), F.col("part").alias("p"), F.sum("count").over(group).alias("nodes"),
        (F.sum("count").over(group.orderBy("part")) - F.col("count")).alias("before"))
    local = F.row_number().over(Window.partitionBy("part", "grp").orderBy(*order)) - 1
    return (dealt.withColumn("local", local).join(before, F.col("grp").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
            .withColumn("rank", F.col("local") + F.col("before")).drop("g", "p", "part", "local", "before"))


def _levels(nodes: Column, count: Column) -> Column:
    """The nodes of a segment, then each level above until one node or ``BITS`` levels.

    ``count`` is the size of the whole level the nodes are from.  A level of one node ends a tree.
    """
    def above(state: Column, _: Column) -> Column:
        low = F.element_at(state["levels"], -1)
        pairs = F.transform(F.sequence(F.lit(0), F.floor((F.size(low) - 1) / 2).cast("int")), lambda i: F.sha2(
            F.concat(F.get(low, 2 * i), F.coalesce(F.get(low, 2 * i + 1), F.lit(""))), 256))
        return F.when(state["left"] <= 1, state).otherwise(F.struct(
            F.concat(state["levels"], F.array(pairs)).alias("levels"), F.ceil(state["left"] / 2).cast("bigint").alias("left")))

    start = F.struct(F.array(nodes).alias("levels"), count.cast("bigint").alias("left"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(BITS)), start, above, lambda state: state["levels"])


def build_trees(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Hash trees over ``nodes(grp, rank, nodes, digest)``.

    Returns ``roots(grp, digest, storey)`` and the records ``(digest, levels)`` of each
    storey of segments from the lowest up.  Equal segments are one record.
    """
    roots, records = [], []
    while True:
        storey = stored(
            nodes.groupBy("grp", F.shiftright("rank", BITS).alias("rank"))
            .agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("below"), F.first("nodes").alias("count"))
            .select("grp", "rank", F.ceil(F.col("count") / WIDTH).cast("bigint").alias("nodes"),
                    _levels(F.col("below.digest"), F.col("count")).alias("levels"))
            .withColumn("digest", F.get(F.element_at("levels", -1), F.lit(0))), "segments")
        roots.append(storey.where("nodes = 1").select("grp", "digest", F.lit(len(records)).alias("storey")))
        records.append(storey.select("digest", "levels").dropDuplicates(["digest"]))
        nodes = storey.where("nodes > 1").select("grp", "rank", "nodes", "digest")
        if nodes.isEmpty():
            return reduce(DataFrame.union, roots), records


def _siblings(levels: Column, digit: Column) -> Column:
    """Steps from the node of a segment that ``digit`` names up to the segment's top."""
    def step(i: int) -> Column:
        place = F.shiftright(digit, i)
        return F.when(F.size(levels) > i + 1, F.struct(
            F.get(F.get(levels, F.lit(i)), place.bitwiseXOR(F.lit(1))).alias("sibling"), (place % 2 == 1).alias("first")))
    return F.filter(F.array(*map(step, range(BITS))), lambda s: s.isNotNull())


def descend(roots: DataFrame, records: list[DataFrame], requests: DataFrame) -> DataFrame:
    """Follow ``requests(grp, rank, ...)`` from ``roots(grp, digest, storey, path, ...)`` down to their leaves.

    Returns the requests with the leaf's digest as ``found``, its whole ``path`` and the other columns of ``roots``.
    """
    carried = [c for c in roots.columns if c not in ("grp", "digest", "storey", "path")]
    reached = None
    for storey in reversed(range(len(records))):
        tops = roots.where(F.col("storey") == storey).select("grp", F.lit(0).cast("bigint").alias("at"), "digest", "path", *carried)
        here = tops if reached is None else reached.union(tops)
        here = here.join(records[storey], "digest").withColumnRenamed("grp", "g").drop("digest")
        wanted = (requests if storey == 0 else
                  requests.select("grp", F.shiftright("rank", BITS * storey).alias("rank")).distinct())
        digit = F.col("rank").bitwiseAND(F.lit(WIDTH - 1)).cast("int")
        step = wanted.join(here, F.col("grp").eqNullSafe(F.col("g")) & (F.shiftright("rank", BITS) == F.col("at"))).withColumns({
            "found": F.get(F.get("levels", F.lit(0)), digit), "path": F.concat(_siblings(F.col("levels"), digit), "path")})
        reached = step.select("grp", F.col("rank").alias("at"), F.col("found").alias("digest"), "path", *carried)
    return step.drop("g", "at", "levels")


def folded(leaf_digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    def up(node: Column, step: Column) -> Column:
        other = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["first"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)
    return F.aggregate(path, leaf_digest, up)


def prove_rows(rows: DataFrame, values: list[str], group: str = "lang", order: str = "doc_id",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Build the manifest of ``rows`` and prove every row.

    A leaf is the digest of the columns ``values``.  Leaves of a group ascend by ``order``
    (null first, then by digest); group roots ascend by ``group`` (null first) in the tree
    above.  Returns per row the column ``order``, those in ``keep``, ``leaf``, ``subroot``,
    ``root`` and ``path``, the steps from the leaf to the root.  Repeated rows are leaves of
    their own; an empty table gives no rows.
    """
    leaves = stored(ranked(rows.select(
        F.col(group).alias("grp"), F.col(order).alias("id"), leaf(*map(F.col, values)).alias("digest"),
        F.struct(*keep, F.lit(None).alias("_")).alias("kept")), ["id", "digest"]), "leaves")
    subroots, records = build_trees(leaves)
    subroots = stored(subroots, "subroots")
    above = ranked(subroots.select(F.lit(0).alias("grp"), "digest", F.col("storey").alias("below"), F.col("grp").alias("key")), ["key"])
    root, above_records = build_trees(above)
    root = root.select("grp", "digest", "storey", F.array().cast(f"array<{STEP}>").alias("path"), F.col("digest").alias("root"))
    tops = descend(root, above_records, above).select(
        F.col("key").alias("grp"), "digest", F.col("below").alias("storey"), "path", "root", F.col("digest").alias("subroot"))
    found = descend(stored(tops, "tops"), records, leaves.select("grp", "rank", "id", F.col("digest").alias("leaf"), "kept"))
    return found.select(F.col("id").alias(order), *(F.col("kept")[c].alias(c) for c in keep), "leaf", "subroot", "root", "path")
