"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents.  A document's virtual finish
time is the number of words of its source up to its end, divided by the
source's weight.  Serving all queues in order of virtual time and stopping when
the budget is used gives every source words in proportion to its weight.  A
source may be served several times over, up to a limit; what it then leaves of
its share goes to the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
# Documents of a source whose running total one task computes.
QUEUE_ROWS = 20_000


def _targets(sources: DataFrame, weights: tuple[float, ...], passes: int) -> DataFrame:
    """Per source: its weight, and the virtual time at which the budget is used.

    ``sources`` has one row per source with its size, so windows over all of it
    are small.  Sources run dry in order of ``passes * size / weight``.  If the
    first k are dry, the others share what is left; the k that is right is the
    one that gives the latest end, as any other leaves words of the budget over.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    dry = F.col("size") * passes / F.col("weight")
    ranked = (sources.withColumn("weight", F.element_at(cycle, F.pmod(rank, F.lit(len(weights))).cast("int") + 1))
              .withColumn("dry", dry))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("dry", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("size").over(everything) - F.coalesce(F.sum(F.col("size") * passes).over(before), F.lit(0))
    serving = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    timed = ranked.withColumn("end", left / serving)
    return timed.withColumn("end", F.max("end").over(everything)).withColumn(
        "target", F.least(F.col("size") * F.lit(float(passes)), F.col("weight") * F.col("end")))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), passes: int = 3, seed: int = 17,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code-point order, null last, get ``weights`` in turn.  The budget
    is the number of words of all documents.  Adds one struct column ``mix`` to
    ``docs``: ``size`` (words; 0 for a null text), ``source_size``, ``weight``,
    ``target``, ``taken`` (words, repeats counted) and ``start`` (virtual time at
    which the document is first served).

    The shuffle is a hash of id and ``seed``, so repeated runs agree.  The
    document being served when the budget ends is taken in part.
    """
    work_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    totals = (docs.select(F.col(source_col).cast("string").alias("source"), size.alias("size"))
              .groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).checkpoint())
    shares = _targets(totals, weights, passes).select(
        F.struct("source").alias("_key"), F.struct("size", "rows", "weight", "target").alias("_share")).checkpoint()

    # Each queue is cut into stretches of a bounded length by the shuffle's hash.
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    stretch = F.pmod(place, F.ceil(F.col("_share.rows") / QUEUE_ROWS).cast("bigint"))
    queued = (docs.withColumns({"_key": F.struct(F.col(source_col).cast("string").alias("source")), "_size": size})
              .join(F.broadcast(shares), "_key").withColumns({"_place": place, "_stretch": stretch}))
    whole = (queued.groupBy("_key", "_stretch").agg(F.sum("_size").alias("_size"))
             .withColumn("_before", F.coalesce(F.sum("_size").over(
                 Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .drop("_size").checkpoint())
    inner = (Window.partitionBy("_key", "_stretch").orderBy("_place", id_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.col("_before") + F.sum("_size").over(inner) - F.col("_size")
    goal = F.round(F.col("_share.target")).cast("bigint")
    full = F.when(F.col("_share.size") > 0, F.floor(goal / F.col("_share.size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("_size"), goal - full * F.col("_share.size") - F.col("_at")))
    return (queued.join(whole, ["_key", "_stretch"]).withColumn("_at", before)
            .withColumn("mix", F.struct(
                F.col("_size").alias("size"), F.col("_share.size").alias("source_size"),
                F.col("_share.weight").alias("weight"), F.col("_share.target").alias("target"),
                (full * F.col("_size") + part).cast("bigint").alias("taken"),
                (F.col("_at") / F.col("_share.weight")).alias("start")))
            .select(*docs.columns, "mix"))


def _first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    body = F.regexp_replace(text, "^" + SPACE, "")
    parts = F.split(body, SPACE, count + 1)
    rest = F.when(F.size(parts) > count, F.length(F.element_at(parts, -1))).otherwise(0)
    return F.rtrim(F.substring(body, F.lit(1), F.length(body) - rest))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), passes: int = 3, seed: int = 17,
                    text_col: str = "text", **columns: str) -> DataFrame:
    """The mix itself: the documents served, in order of virtual time.

    A document served in several passes gives several rows.  One document per
    source at most is cut, where the budget ends.  Documents without words are
    left out.  Columns are those of ``docs``.
    """
    planned = plan_mix(docs, weights, passes, seed, text_col=text_col, **columns)
    served = F.ceil(F.col("mix.taken") / F.col("mix.size")).cast("int")
    copies = (planned.where("mix.taken > 0")
              .withColumn("_pass", F.explode(F.sequence(F.lit(1), served)))
              .withColumn("_words", F.least("mix.size", F.col("mix.taken") - (F.col("_pass") - 1) * F.col("mix.size"))))
    cut = F.when(F.col("_words") < F.col("mix.size"), _first_words(F.col(text_col), F.col("_words").cast("int")))
    time = F.col("mix.start") + (F.col("_pass") - 1) * F.col("mix.source_size") / F.col("mix.weight")
    return (copies.withColumn(text_col, F.coalesce(cut, F.col(text_col))).withColumn("_time", time)
            .orderBy("_time").select(*docs.columns))
