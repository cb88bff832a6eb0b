"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``.

    ``component_id`` is the smallest id reachable.  Links with a null end and
    links of an id to itself are ignored; an id in no other link has no row.

    Each pass puts the ids in a new random order and merges every id into the
    first of itself and its neighbours, so a fixed share of the ids disappears
    per pass in chains and stars alike.  Neighbours are only ever reduced to a
    minimum: an id with very many links is no single task's burden.  Each pass is
    checkpointed.
    """
    work_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    passes = []
    while not edges.isEmpty():
        def place(column: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(passes)), column), F.col(column).alias("id"))

        both = edges.union(edges.select("b", "a"))
        parents = (both.groupBy("a").agg(F.min(place("b")).alias("first"))
                   .select(F.col("a").alias("id"), F.least("first", place("a"))["id"].alias("parent")).checkpoint())
        passes.append(parents)
        edges = (edges.join(parents.select(F.col("id").alias("a"), F.col("parent").alias("pa")), "a")
                 .join(parents.select(F.col("id").alias("b"), F.col("parent").alias("pb")), "b")
                 .where("pa <> pb")
                 .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                 .distinct().checkpoint())
    if not passes:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    found = passes.pop().withColumnRenamed("parent", "root")
    while passes:
        found = (passes.pop().join(found.select(F.col("id").alias("parent"), "root"), "parent", "left")
                 .select("id", F.coalesce("root", "parent").alias("root")).checkpoint())
    smallest = found.groupBy("root").agg(F.min("id").alias("component_id")).checkpoint()
    return found.join(smallest, "root").select("id", "component_id")
