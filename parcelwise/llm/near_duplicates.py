"""Near-duplicate documents by fast similarity sketching of word shingles.

A document is the set of its word shingles.  Its sketch has one coordinate per
bin, filled in rounds of hashed bin placement: round ``i`` throws every shingle
into a random bin with a value in ``[i, i + 1)`` and each bin keeps its minimum.
Later rounds only matter for bins still empty, and after as many rounds as there
are bins each further round sends all shingles to one fixed bin, so every
coordinate is certain to be filled.  The share of equal coordinates estimates
the Jaccard similarity with the concentration of independent sampling, at the
price of about one pass over the shingles of a long document.

Finding all groups takes these steps, none of which lists the pairs of a group:

1. equal shingle sets are folded into one representative, linked to its copies;
2. bands of sketch coordinates deal representatives into buckets, and each is
   compared with the smallest id of its bucket on the full shingle sets;
3. links found give components.  Buckets that still hold several components are
   searched in full, in blocks: members outside the largest component of their
   bucket meet all others.  Pairs with promising sketches are checked on the full
   sets unless a link found before has joined them, so a block never lists more
   links than it has members;
4. the final components are computed from all confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.components import connected_components
from parcelwise.llm.shingles import mix, shingle_set
from parcelwise.llm.storage import stored

# 40 bands of 6 coordinates: a pair at similarity 0.8 shares no band with
# probability 5e-6, at 0.9 with less than 1e-13.
BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
# Sketches of one block of a bucket compared with those of another.
BLOCK = 512
# Standard deviations below the threshold at which a sketch still counts as promising.
MARGIN = 5.5

_random = np.random.default_rng(77)
_ROUND = _random.integers(1, 2**63, 2 * BINS, dtype=np.uint64)
_BAND = _random.integers(1, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEED = _random.integers(1, 2**63, BANDS, dtype=np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The filled coordinates of a non-empty shingle set."""
    lowest = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    # Small sets need many rounds, so several are thrown at once.
    step = max(1, 2048 // len(shingles))
    for first in range(0, 2 * BINS, step):
        rounds = np.arange(first, min(first + step, 2 * BINS), dtype=np.uint64)[:, None]
        thrown = mix(shingles ^ _ROUND[rounds])
        bins = np.where(rounds < BINS, (thrown & np.uint64(0xFFFF)) % np.uint64(BINS), rounds % np.uint64(BINS))
        np.minimum.at(lowest, bins.ravel(), ((thrown >> np.uint64(16)) + (rounds << np.uint64(48))).ravel())
        if lowest.max() >> np.uint64(48) < first + step:
            break
    return lowest


def _signatures(width: int):
    """Per document: set size, two sums that identify the set, band keys, one byte per coordinate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, keys, marks = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, width)
                sizes.append(len(found))
                if len(found):
                    with np.errstate(over="ignore"):
                        sums.append((int(found.sum().view(np.int64)),
                                     int(mix(found ^ _ROUND[0]).sum().view(np.int64))))
                    low = sketch(found)
                    bands = mix((low.reshape(BANDS, ROWS) * _BAND).sum(axis=1) ^ _BAND_SEED)
                    keys.append(bands.view(np.int64))
                    marks.append((mix(low) & np.uint64(255)).astype(np.uint8).tobytes())
                else:
                    sums.append((None, None))
                    keys.append(None)
                    marks.append(None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array([a for a, _ in sums], pa.int64()), pa.array([b for _, b in sums], pa.int64()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "bands", "marks"])
    return run


def _sets(width: int):
    """The full shingle set of each text, as sorted 64-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    joint = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * joint >= percent * (len(a) + len(b) - joint) > 0


def _confirm(percent: int):
    """Keep the pairs whose full shingle sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ([np.frombuffer(s.as_py(), np.uint64) for s in batch.column(i)] for i in (2, 3))
            keep = pa.array([_alike(a, b, percent) for a, b in zip(*sets)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])
    return run


def _search(percent: int):
    """Links between components in one block of a bucket, no more than join all that are alike."""
    share = percent / 100
    least = max(0.0, share - MARGIN * (share * (1 - share) / BINS) ** 0.5)

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        group = table["component_id"].to_numpy().copy()
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, BINS)
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        side = table["side"].to_numpy()
        left, right = np.flatnonzero(side <= 1), np.flatnonzero(side != 1)
        found = []
        for i in left:
            apart = right[group[right] != group[i]]
            alike = (marks[apart] == marks[i]).mean(axis=1)
            near = np.flatnonzero(alike >= least)
            for j in apart[near[np.argsort(-alike[near])]]:
                if group[j] != group[i] and _alike(sets[i], sets[j], percent):
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id reachable over links, the own id without any) and ``kept``
    (true for the one document that stays).  Other columns are ignored.

    Null, empty and blank texts have no shingles and link with nothing.  Rows
    that repeat an id count as one document: a link of any of them links the id.
    A row with a null id links with nothing; its component is null and it is kept.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(source.mapInArrow(
        _signatures(width), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, marks binary"),
        "signatures")

    present = signed.where("id is not null and n_shingles > 0")
    copies = (present.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n").checkpoint())
    joined = present.join(copies, ["set_a", "set_b"], "left")
    same = joined.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    single = joined.where("first is null or id = first")
    banded = single.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader <> last").drop("last")
    bucketed = stored(banded.join(shared, "band"), "buckets")

    # Only documents that share a bucket are ever read again.
    sets = stored(source.join(bucketed.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
                  .mapInArrow(_sets(width), "id bigint, shingles binary"), "candidates")

    pairs = bucketed.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                   .select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), "a bigint, b bigint"), "links")
    grouped = (bucketed.join(connected_components(links), "id", "left")
               .withColumn("component_id", F.coalesce("component_id", "id")))
    mixed = (grouped.groupBy("band", "component_id").count().groupBy("band")
             .agg(F.max(F.struct("count", "component_id")).alias("main"), F.sum("count").alias("n"), F.count("*").alias("components"))
             .where("components > 1").select("band", "main.component_id", F.ceil(F.col("main.count") / BLOCK).cast("int").alias("blocks"),
                                             F.ceil((F.col("n") - F.col("main.count")) / BLOCK).cast("int").alias("other_blocks"))
             .withColumnRenamed("component_id", "main").checkpoint())
    # A member outside the largest component meets its own block (side 0) and, from either side, each other block;
    # one inside meets the blocks of those outside.
    inside = F.col("component_id") == F.col("main")
    own = F.pmod(F.xxhash64("id"), F.when(inside, F.col("blocks")).otherwise(F.col("other_blocks"))).cast("int")

    def meet(kind: str, low: Column, high: Column, side: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), low.alias("low"), high.alias("high"), side.alias("side"))

    others, mains = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("other_blocks", "blocks"))
    meets = F.when(inside, F.transform(others, lambda j: meet("main", own, j, F.lit(2)))).otherwise(F.concat(
        F.transform(mains, lambda j: meet("main", j, own, F.lit(1))),
        F.transform(others, lambda j: meet("other", F.least(own, j), F.greatest(own, j),
                                           F.when(own == j, 0).when(own < j, 1).otherwise(2)))))
    members = (grouped.join(mixed, "band").select("band", "id", "component_id", F.explode(meets).alias("m"))
               .join(single.select("id", "marks"), "id").join(sets, "id")
               .select("band", "m.*", "id", "component_id", "marks", "shingles"))
    links = links.union(stored(members.groupBy("band", "kind", "low", "high").applyInArrow(
        _search(percent), "a bigint, b bigint"), "links"))
    component = connected_components(links.union(same))
    return (signed.select("id", "n_shingles").join(component, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))
