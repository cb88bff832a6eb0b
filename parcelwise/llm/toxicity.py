"""Toxic passages as maximum-scoring segments of a text.

Every token has a score: the log-odds of toxic against clean documents with a
Dirichlet prior for tokens that are clearly and significantly toxic, and a penalty for
all others, large enough that clean text loses on average.  Beginnings of words count as tokens too, so inflected and compound
forms never seen in training score like their stem.  A linear-time scan finds every segment whose score cannot be raised
by extending or splitting it.  How surprising the best segment of a text of n
tokens is follows from extreme-value theory: in clean text a score of S or more
turns up with probability ``1 - exp(-K n exp(-lambda S))``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.labels import training_labels
from parcelwise.llm.storage import stored
from parcelwise.session import work_dir

TOKEN = re.compile(r"[^\W\d_]+")
# What a token that is not in the lexicon costs at least.
PENALTY = 0.02
# Weight of the Dirichlet prior in documents, standard errors a token must be toxic by, and its least
# log-odds: with many labels even the slightest difference is significant.
PRIOR_DOCS, LEAST_Z, LEAST_ODDS = 20.0, 4.0, 2.0
# Lengths of word beginnings that are tokens of their own, written with a final "*".
STEMS = range(3, 8)
# A lexicon token occurs in at least this share of toxic documents.  With m distinct
# tokens per document the lexicon then has at most m / LEAST_SHARE tokens at any corpus size.
LEAST_SHARE = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    scores: dict[str, float]  # lexicon token or stem -> log-odds
    rate: float               # lambda of the extreme-value law
    level: float              # ln K
    penalty: float = PENALTY  # cost of every other token


def segments(hits: list[tuple[int, float]], penalty: float = PENALTY) -> list[tuple[float, int, int]]:
    """All maximal segments as (score, first token, last token), in order.

    ``hits`` are the positions and scores of tokens with a positive score; every
    token between them costs ``penalty``.
    """
    # Total before, total after, first, last, and the nearest earlier segment that starts lower: with
    # these links every segment is passed over once, so the scan is linear.
    found: list[tuple[float, float, int, int, int]] = []
    total, after = 0.0, -1
    for at, score in hits:
        low = total - penalty * (at - after - 1)
        total, after = low + score, at
        first, link = at, len(found) - 1
        while True:
            while link >= 0 and found[link][0] >= low:
                link = found[link][4]
            # Join earlier segments as long as one starts lower and ends lower than this one.
            if link < 0 or found[link][1] >= total:
                break
            low, _, first, _, before = found[link]
            del found[link:]
            link = before
        found.append((low, total, first, at, link))
    return [(end - start, first, last) for start, end, first, last, _ in found]


class Scanner:
    def __init__(self, model: ToxicityModel):
        self.scores, self.penalty = model.scores, model.penalty
        self.heads = {t[:STEMS[0]].rstrip("*") for t in model.scores}

    def _score(self, token: str) -> float:
        forms = [token, *(f"{token[:n]}*" for n in STEMS if n < len(token))]
        return max(self.scores.get(form, 0.0) for form in forms)

    def scan(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """Number of tokens and the maximal segments of a text."""
        tokens = TOKEN.findall((text or "").lower())
        heads, size = self.heads, STEMS[0]
        hits, known = [], {}
        for i in [i for i, t in enumerate(tokens) if t[:size] in heads]:
            # A token scores alike wherever it stands, so no passage weakens a later one.
            if (score := known.get(tokens[i])) is None:
                score = known[tokens[i]] = self._score(tokens[i])
            if score > 0:
                hits.append((i, score))
        return len(tokens), segments(hits, self.penalty)


def _surprise(model: ToxicityModel, tokens: int, best: float) -> float:
    """lambda S - ln n: how far the best segment lies above what n clean tokens give."""
    return model.rate * best - math.log(tokens)


def _decay_rate(scores: dict[str, float], share: dict[str, float], penalty: float) -> float:
    """The positive lambda with mean exp(lambda score) = 1 over clean tokens, whose mean score must be negative."""
    rest = 1 - sum(share.values())

    def excess(rate: float) -> float:
        return rest * math.exp(-rate * penalty) + sum(
            share[t] * math.exp(min(rate * s, 700)) for t, s in scores.items()) - 1

    low, high = 1e-6, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit lexicon and extreme-value law on at most ``max_rows`` labelled documents.

    The sample is the first in order of a hash of the id.  Its ids are broadcast,
    so texts are not shuffled.  Without labels of both kinds the model finds nothing.
    """
    sample = training_labels(labels, label_col, id_col).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    known = stored(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
                   .join(F.broadcast(sample), "id"), "toxicity-sample")
    work_dir(docs.sparkSession)
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    # Near copies of a text mostly agree in the least hashes of three words in a row; they count once.
    least = lambda ws: F.struct(*(F.array_min(F.transform(ws, lambda w, i: F.xxhash64(
        F.lit(seed), w, F.get(ws, i + 1), F.get(ws, i + 2)))) for seed in range(2)))
    known = (known.withColumn("alike", F.get(F.transform(
        F.array(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), least), F.lit(0)))
             .dropDuplicates(["label", "alike"]).drop("alike").checkpoint())
    size = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic_docs, clean_docs = size.get(1, 0), size.get(0, 0)
    if not toxic_docs or not clean_docs:
        return ToxicityModel({}, 1.0, 0.0)

    words = F.array_distinct(words)

    def stems(n: int):
        return F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    tokens = known.select("label", F.explode(F.array_distinct(F.concat(words, *map(stems, STEMS)))).alias("token"))
    prior = PRIOR_DOCS / (toxic_docs + clean_docs)

    def odds(count: str, docs_of: int):
        mass = F.col(count) + F.col("prior")
        return F.log(mass / (docs_of + PRIOR_DOCS + 0.5 - mass))

    scored = (tokens.where("token <> ''").groupBy("token")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .where(F.col("toxic") >= max(2, LEAST_SHARE * toxic_docs))
              .withColumn("prior", (F.col("toxic") + F.col("clean")) * prior)
              .withColumn("score", odds("toxic", toxic_docs) - odds("clean", clean_docs))
              .withColumn("error", F.sqrt(1 / (F.col("toxic") + F.col("prior")) + 1 / (F.col("clean") + F.col("prior"))))
              .where(F.col("score") > F.greatest(F.lit(LEAST_ODDS), LEAST_Z * F.col("error"))).select("token", "score", "clean").collect())
    scores = {r.token: r.score for r in scored}
    if not scores:
        return ToxicityModel({}, 1.0, 0.0)
    length = known.where("label = 0").agg(F.avg(F.size(F.split("text", r"[^\p{L}]+")))).first()[0]
    share = {r.token: (r.clean + 0.5) / (clean_docs * length) for r in scored}
    penalty = max(PENALTY, 2 * sum(share[token] * score for token, score in scores.items()))
    model = ToxicityModel(scores, _decay_rate(scores, share, penalty), 0.0, penalty)

    # ln K puts the even score where the labelled documents are told apart best.
    def surprises(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(model)
        for batch in batches:
            scans = [scanner.scan(t) for t in batch.column("text").to_pylist()]
            best = [_surprise(model, n, max(found)[0]) if found else None for n, found in scans]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(best, pa.float64())], ["label", "best"])

    points = sorted((r.best, r.label) for r in known.mapInArrow(surprises, "label int, best double")
                    .where("best is not null").collect())
    wrong = best_wrong = sum(1 for _, label in points if not label)
    cut = points[0][0] - 1 if points else 0.0
    for i, (value, label) in enumerate(points):
        wrong += 1 if label else -1
        following = points[i + 1][0] if i + 1 < len(points) else value + 2
        if wrong < best_wrong and following > value:
            best_wrong, cut = wrong, (value + following) / 2
    return replace(model, level=cut + math.log(math.log(2)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every whole text.

    Returns one row per row of ``docs``: the id, the columns named in ``keep``, ``score`` (0 to 1: probability
    that a clean text of this length holds no such passage) and ``passages``, the
    segments of the text that are significant on their own, as character offsets
    (end exclusive) with their scores.  Null texts, and texts without a toxic
    token, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    head = docs.select(id_col, *keep).schema
    names = [*head.names, "score", "passages"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, scanner = shared.value, Scanner(shared.value)

        def clean(tokens: int, best: float) -> float:
            return math.exp(-math.exp(min(fitted.level - _surprise(fitted, tokens, best), 700)))

        for batch in batches:
            scores, passages = [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                tokens, found = scanner.scan(text)
                scores.append(clean(tokens, max(found)[0]) if found else 0.0)
                marked = [s for s in found if clean(tokens, s[0]) >= 0.5]
                # Lower-casing can change the length of a text, so offsets come from the text itself.
                at = [m.span() for m in TOKEN.finditer(text)] if marked else []
                passages.append([{"start": at[min(a, len(at) - 1)][0], "end": at[min(b, len(at) - 1)][1], "score": s}
                                 for s, a, b in marked])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array(
                passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in head)
    return docs.select(*head.names, F.col(text_col).cast("string").alias("_text")).mapInArrow(
        run, f"{schema}, score double, passages array<struct<start: int, end: int, score: double>>")
