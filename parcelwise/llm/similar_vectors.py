"""Groups of similar embedding vectors by an exact metric range join.

On unit vectors a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``, so finding similar vectors is a range join in a metric
space.  Each vector belongs to the cell of its nearest pivot.  By the triangle
inequality two vectors of different cells can only be within ``r`` when both lie
within ``r`` of the plane halfway between the two pivots; such vectors are copied
to the other cell.  Cells are then joined independently, in blocks of bounded
size, by matrix products.  The result is exact for any choice of pivots; pivots
only decide how much is copied.  Vectors without any cluster structure in many
dimensions lie near every boundary, and their join stays quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.components import connected_components
from parcelwise.llm.storage import stored

# Vectors of one side of a block, and rows of it compared at a time.
BLOCK, TILE = 8192, 512
# One pivot per this many distinct vectors, up to MAX_PIVOTS.
ROWS_PER_PIVOT, MAX_PIVOTS = 4096, 1024


def _unit(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    rows = np.frombuffer(b"".join(table.column(column).to_pylist()), np.float64).reshape(table.num_rows, -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes of doubles scaled to a largest component of 1; null if it has no direction."""
    for batch in batches:
        packed = []
        for vector in batch.column(1):
            row = None if not vector.is_valid else vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if row is None or vector.values.null_count or not len(row) or not np.isfinite(row).all() or not row.any():
                packed.append(None)
            else:
                # Scaling first keeps the norm of very large or small vectors finite.
                packed.append((row / np.abs(row).max() + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "vector"])


def _cells(pivots: np.ndarray, reach: float):
    """Own cell of each vector, and the lower-numbered cells whose boundary it is near."""
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    apart[apart == 0] = np.inf

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            dots = _unit(batch, "vector") @ pivots.T
            home = dots.argmax(axis=1)
            at = np.arange(len(home))
            near = (dots[at, home][:, None] - dots) / apart[home] <= reach + 1e-9
            near &= np.arange(len(pivots)) < home[:, None]
            near[at, home] = True
            row, cell = np.nonzero(near)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell.astype(np.int32)), pa.array(cell != home[row])],
                ["id", "copies", "vector", "cell", "visits"])
    return run


def _linked(least: float):
    """Links in one block: per vector and tile the number linked and the smallest id connected."""
    def run(table: pa.Table) -> pa.Table:
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
        unit = _unit(table, "vector")
        left, right = np.flatnonzero(side <= 1), np.flatnonzero(side != 1)
        found = []
        for start in range(0, len(left), TILE):
            a = left[start:start + TILE]
            close = unit[a] @ unit[right].T >= least
            # Inside one block every pair is met from both ends; count it from the later one.
            close &= (side[right] == 2) | (ids[a][:, None] > ids[right])
            rows, cols = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
            if not len(rows):
                continue
            close, a, b = close[np.ix_(rows, cols)], a[rows], right[cols]
            low_a, low_b = ids[a], ids[b]
            while True:
                next_a = np.minimum(low_a, np.where(close, low_b, np.iinfo(np.int64).max).min(axis=1))
                next_b = np.minimum(low_b, np.where(close, next_a[:, None], np.iinfo(np.int64).max).min(axis=0))
                if (next_a == low_a).all() and (next_b == low_b).all():
                    break
                low_a, low_b = next_a, next_b
            found.append((ids[a], low_a, close @ copies[b]))
            found.append((ids[b], low_b, copies[a] @ close))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("a", "b", "n"), columns)))
    return run


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Link all vectors with a cosine of at least ``least_cosine`` (above 0).

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (true for that smallest one).  Other columns are ignored.

    Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, nor do vectors of different lengths.  Rows that repeat an id are
    vectors of their own that share a component.  A row with a null id links with
    nothing and is kept.
    """
    source = vectors.select(F.col(id_col).cast("bigint").alias("id"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
    packed = stored(source.mapInArrow(_usable, "id bigint, vector binary"), "vectors")
    present = packed.where("id is not null and vector is not null")
    # Equal vectors are joined once, with their number as weight.
    distinct = (present.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                .select("id", "copies", "vector").withColumn("length", F.length("vector")))
    distinct = stored(distinct, "distinct-vectors")

    reach = float(np.sqrt(2 - 2 * least_cosine))
    links = None
    for (length, rows) in distinct.groupBy("length").count().collect():
        same = distinct.where(F.col("length") == length).drop("length")
        wanted = min(MAX_PIVOTS, 1 + rows // ROWS_PER_PIVOT)
        pivots = same.orderBy(F.xxhash64("vector"), "id").limit(wanted).toArrow()
        celled = stored(same.mapInArrow(
            _cells(_unit(pivots, "vector"), reach),
            "id bigint, copies bigint, vector binary, cell int, visits boolean"), "cells")
        sizes = F.broadcast(celled.groupBy("cell").agg(
            F.ceil(F.count_if(~F.col("visits")) / BLOCK).cast("int").alias("own"),
            F.ceil(F.count_if("visits") / BLOCK).cast("int").alias("visiting")))
        # Own block i meets own blocks j >= i and every visiting block, numbered after them.
        place = F.pmod(F.xxhash64("id"), F.when(F.col("visits"), F.col("visiting")).otherwise(F.col("own"))).cast("int")
        others = F.when(F.col("visits"), F.sequence(F.lit(0), F.col("own") - 1)).otherwise(
            F.sequence(F.lit(0), F.col("own") + F.col("visiting") - 1))
        block = F.when(F.col("visits"), F.col("own") + F.col("block")).otherwise(F.col("block"))
        meets = F.transform(others, lambda j: F.struct(
            F.least(block, j).alias("low"), F.greatest(block, j).alias("high"),
            F.when(block == j, 0).when(block < j, 1).otherwise(2).alias("side")))
        found = (celled.join(sizes, "cell").withColumn("block", place)
                 .select("cell", "id", "copies", "vector", F.explode(meets).alias("m"))
                 .select("cell", "m.low", "m.high", "m.side", "id", "copies", "vector")
                 .groupBy("cell", "low", "high").applyInArrow(_linked(least_cosine), "a bigint, b bigint, n bigint"))
        links = found if links is None else links.union(found)
    if links is None:
        links = packed.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).alias("n")).limit(0)
    links = stored(links, "vector-links")

    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    # Attach each distinct vector's figures to all rows that hold it.
    shared = (distinct.join(counts, distinct.id == counts.a, "left")
              .select("vector", F.col("id").alias("first"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
              .where("n_links > 0").checkpoint())
    members = stored(present.join(shared, "vector").select("id", "first", "n_links"), "vector-members")
    component = connected_components(
        links.select("a", "b").union(members.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return (packed.withColumn("known", F.col("id").isNotNull() & F.col("vector").isNotNull())
            .join(shared.select("vector", "n_links"), "vector", "left").join(component, "id", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("known"), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))
