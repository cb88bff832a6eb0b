"""Document fingerprints from randomised lexicon subsets (I-Match).

Terms that are neither common nor rare identify a document best, so only terms
within a band of inverse document frequency count.  Their lexicon is divided
at random into subsets, at two densities so that short and long documents both
have subsets with few of their terms.  For every subset the document's distinct
terms are sorted and hashed.  An edit changes only the hashes of the subsets it
touches, so the share of equal hashes tells how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.storage import stored
from parcelwise.session import work_dir

# Terms are told apart by hash class.  The lexicon is one bit per class, so its size is fixed.
CLASSES = 1 << 20
# The band: document frequencies from 0.1% to 4% (idf 3.2 to 6.9).
LOWEST_SHARE, HIGHEST_SHARE = 0.001, 0.04
# Subsets of each density, and the share of the lexicon that the sparse ones divide.
SUBSETS, SPARSE = 64, 16
# Hashes by which near copies are counted.
SEEDS = 3
# Hex digits per subset; a subset without terms has dots.
DIGITS = 4


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text: runs of letters and digits in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def _class(term: Column) -> Column:
    return F.pmod(term, F.lit(CLASSES)).cast("int")


def _marks(text: Column) -> Column:
    """Least hashes of three words in a row, one per seed: near copies of a text agree in most of them."""
    def least(words: Column) -> Column:
        runs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return _bound(runs, lambda found: F.array(*(
            F.array_min(F.transform(found, lambda run: F.xxhash64(F.lit(seed), run))) for seed in range(SEEDS))))
    return _bound(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), least)


def lexicon(docs: DataFrame, text_col: str = "text") -> Column:
    """One bit per hash class, 64 to a number: 1 if its document frequency lies within the band.

    Frequencies cover all documents, but each weighs one over the number of its near
    copies: a group of copies counts about once, as its own terms would otherwise look
    common.  In a corpus too small for the
    lower end of the band, a term must occur in two documents.  The numbers are one array, a
    scalar subquery over a stored row, so plans name it instead of spelling it out.
    Add it to a table as a column before passing it to ``fingerprint``.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    terms = stored(docs.select(F.monotonically_increasing_id().alias("row"), _marks(text).alias("marks"), F.array_distinct(
        F.transform(_terms(text), _class)).alias("classes")), "document-terms")
    marked = terms.select("row", F.posexplode("marks").alias("seed", "mark"))
    copies = marked.groupBy("seed", "mark").count().where("count > 1")
    weights = marked.join(copies, ["seed", "mark"]).groupBy("row").agg((1 / F.max("count")).alias("weight"))
    counted = terms.join(weights, "row", "left").select("classes", F.coalesce("weight", F.lit(1.0)).alias("weight"))
    total = weights.agg(F.coalesce(F.sum(F.col("weight") - 1), F.lit(0))).first()[0] + terms.count()
    low, high = max(2, LOWEST_SHARE * total), max(2, HIGHEST_SHARE * total)
    # Sums of fractions depend on their order in the last digits, which must not decide about a term.
    found = (counted.select("weight", F.explode("classes").alias("term")).groupBy("term").agg(F.round(F.sum("weight"), 6).alias("n"))
             .where(F.col("n").between(round(low, 6), round(high, 6)))
             .select(F.shiftright("term", 6).cast("bigint").alias("word"), F.expr("shiftleft(1L, term & 63)").alias("bit")))
    blank = docs.sparkSession.range(CLASSES // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bit"))
    words = found.union(blank).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    # One row of CLASSES / 64 numbers, whatever the size of the corpus.
    ordered = F.array_sort(F.collect_list(F.struct("word", "bits")))
    return words.agg(F.transform(ordered, lambda w: w["bits"]).alias("band")).checkpoint().scalar()


def fingerprint(text: Column, band: Column) -> Column:
    """The fingerprint of a text under the lexicon in column ``band``, as a string of ``2 * SUBSETS`` hashes.

    Equal texts have equal fingerprints.  A text without terms in the lexicon is
    known by all its terms, and one without any by its characters.  Null and empty
    texts have only dots.
    """
    def known(bits: Column, term: Column) -> Column:
        return F.getbit(F.get(bits, F.shiftright(_class(term), 6)), F.pmod(term, F.lit(64)).cast("int")) == 1

    def telling(terms: Column) -> Column:
        whole = F.filter(F.array(F.xxhash64(text)), lambda _: F.length(text) > 0)
        found = _bound(band, lambda bits: F.filter(terms, lambda t: known(bits, t)))
        return _bound(found, lambda f: F.when(F.size(f) > 0, f).when(F.size(terms) > 0, terms).otherwise(whole))

    inside = _bound(_terms(text), telling)

    def hashes(terms: Column) -> Column:
        # Eight groups first, so that each subset only looks through an eighth of the terms.
        groups = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda g: F.struct(
            g.alias("group"), F.filter(terms, lambda t: F.pmod(t, F.lit(8)) == g).alias("terms")))
        one = lambda g, s: F.filter(g["terms"], lambda t: F.pmod(F.shiftright(t, 3), F.lit(SUBSETS // 8)) == s)
        mark = lambda ts: F.when(F.size(ts) == 0, "." * DIGITS).otherwise(
            F.lpad(F.right(F.hex(F.xxhash64(ts)), F.lit(DIGITS)), DIGITS, "0"))
        return F.flatten(F.transform(groups, lambda g: F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS // 8 - 1)), lambda s: mark(one(g, s)))))
    def both(placed: Column) -> Column:
        sparse = F.filter(placed, lambda t: F.pmod(F.shiftright(t, 8), F.lit(SPARSE)) == 0)
        return F.array_join(F.concat(hashes(placed), _bound(sparse, hashes)), "")

    return _bound(F.array_sort(F.transform(inside, lambda t: F.xxhash64(t, F.lit(1)))), both)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among subsets that either document has terms in; 1 for equal fingerprints."""
    part = lambda f, i: F.substring(f, i * DIGITS + 1, F.lit(DIGITS))
    places = F.sequence(F.lit(0), F.lit(2 * SUBSETS - 1))
    empty = F.lit(b"." * DIGITS)

    def share(pair: Column) -> Column:
        used = F.filter(places, lambda i: (part(pair["a"], i) != empty) | (part(pair["b"], i) != empty))
        equal = lambda found: F.filter(found, lambda i: part(pair["a"], i) == part(pair["b"], i))
        return _bound(used, lambda found: F.when(F.size(found) == 0, 0.0).otherwise(F.size(equal(found)) / F.size(found)))

    # Bytes, unlike characters, are found without reading the string up to them.
    pair = F.struct(a.cast("binary").alias("a"), b.cast("binary").alias("b"))
    return F.when(a == b, 1.0).otherwise(_bound(pair, share))


def following(docs: DataFrame, id_col: str) -> DataFrame:
    """``(id, next_id)``: each distinct id with the next larger one, the largest with the smallest.

    Ids are range-partitioned and paired within each part; the first id of every
    part, a table of one row per part, completes the last pair of the one before.
    """
    work_dir(docs.sparkSession)
    ids = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = ids.repartitionByRange(parts, "id").withColumn("part", F.spark_partition_id()).checkpoint()
    edge = Window.orderBy("part")
    firsts = (ranged.groupBy("part").agg(F.min("id").alias("first"))
              .withColumn("after", F.coalesce(F.lead("first").over(edge), F.first("first").over(edge))))
    return (ranged.withColumn("next", F.lead("id").over(Window.partitionBy("part").orderBy("id")))
            .join(F.broadcast(firsts), "part").select("id", F.coalesce("next", "after").alias("next_id")).checkpoint())


def compare_with_spliced(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half is taken from the next document.

    The copy replaces the last ``floor(n / 2)`` characters by the first as many, or
    all, of the document with the next larger id.  Returns per row the id,
    ``n_chars``, ``edited`` (the copy), ``fingerprint``, ``edited_fingerprint`` and
    ``next_fingerprint``.  Null texts count as empty.  Where an id repeats, the
    document before it takes the smallest of its texts.  A row with a null id has
    no next document, so its copy is only cut.
    """
    band = lexicon(docs, text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    every = (docs.select(F.col(id_col).alias("id"), text.alias("text"), band.alias("band"))
             .select("id", "text", fingerprint(F.col("text"), F.col("band")).alias("fingerprint")))
    # Both sides of the join below are this one relation, so Spark shuffles the texts once.
    known = every.where("id is not null")
    pairs = following(docs, id_col)
    # Of the next document only as much travels as the longest text of this id can take over.
    needed = (docs.groupBy(F.col(id_col).alias("own")).agg(F.max(F.floor(F.length(text) / 2)).cast("int").alias("needed")))
    wanted = pairs.withColumnRenamed("id", "own").join(needed, "own").select("own", F.col("next_id").alias("id"), "needed").checkpoint()
    previous = known.join(wanted, "id").select(
        F.col("own").alias("id"), F.substring("text", F.lit(1), F.col("needed")).alias("next_text"),
        F.col("fingerprint").alias("next_fingerprint"))
    if docs.where(F.col(id_col).isNotNull()).count() > pairs.count():
        previous = previous.groupBy("id").agg(F.min(F.struct("next_text", "next_fingerprint")).alias("n")).select("id", "n.*")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    alone = every.where("id is null").withColumns({"next_text": F.lit(""), "next_fingerprint": F.lit(None).cast("string")})
    return (known.join(previous, "id", "left").union(alone).select(
                F.col("id").alias(id_col), F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint",
                F.coalesce("next_fingerprint", F.lit("." * DIGITS * 2 * SUBSETS)).alias("next_fingerprint"))
            .withColumn("band", band).withColumn("edited_fingerprint", fingerprint(F.col("edited"), F.col("band"))).drop("band"))
