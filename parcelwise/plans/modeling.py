"""Model jobs: split, train and compare, save, score and monitor.

Artefacts live under the job's shared work folder (``spark.checkpoint.dir``),
one sub-folder per raw extract:

* ``split``     the stored 80/20 split of the training frame (Parquet);
* ``model``     the selected ``PipelineModel``;
* ``baseline``  the train side with its label, the reference for drift;
* ``runs``      an append-only log of every candidate's parameters and metrics.

Each write is a new version folder and readers take the newest complete one,
so retraining never deletes an earlier model or split.

Writing the split and reading it back also cuts the lineage before the
iterative fits, so a lost executor recomputes from the stored table, not
from the raw files.
"""

from __future__ import annotations

import hashlib
import json
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise import schemas as S
from parcelwise.operators import metrics as M
from parcelwise.operators import requests as R
from parcelwise.operators import sampling
from parcelwise.operators.scoring import score_features
from parcelwise.operators import training as T
from parcelwise.plans.catalog import OrderData
from parcelwise.session import is_folder, path_exists, qualified, work_dir
from parcelwise.sources.raw import read_table
from parcelwise.sources.versions import latest_version, new_version
from parcelwise.streaming import scoring as stream_scoring

SEED = 42
TEST_SIZE = 0.2
TREES = 200


class ModelStore:
    """Where the artefacts of one raw extract are kept."""

    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None):
        self.spark = spark
        key = hashlib.md5(qualified(spark, raw_dir).encode()).hexdigest()[:16]
        self.base = f"{(root or work_dir(spark)).rstrip('/')}/parcelwise-models/{key}"

    def latest(self, name: str, marker: str = "_SUCCESS") -> str | None:
        """Newest complete version of the artefact ``name`` (split, model, baseline...)."""
        return latest_version(self.spark, f"{self.base}/{name}", marker)

    def fresh(self, name: str) -> str:
        """A new version folder for the artefact ``name``."""
        return new_version(f"{self.base}/{name}")

    @property
    def runs_path(self) -> str:
        return f"{self.base}/runs"

    def model_path(self) -> str | None:
        return self.latest("model", "metadata/_SUCCESS")

    def has_model(self) -> bool:
        return self.model_path() is not None


def load_model(path: str | None, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved pipeline model; a missing model is a clear error."""
    if path is None or (spark is not None and not path_exists(spark, f"{path}/metadata/_SUCCESS")):
        raise FileNotFoundError(f"no saved delay model at {path}; run train_delay_model first")
    return PipelineModel.load(path)


def training_frame(data: OrderData) -> DataFrame:
    return T.training_frame(data.fact)


def store_split(data: OrderData, store: ModelStore) -> DataFrame:
    """Compute, store (as a new version) and read back the stratified split of the training frame."""
    split = sampling.stratified_split(training_frame(data), S.LABEL, TEST_SIZE, SEED)
    path = f"{store.fresh('split')}-{data.state}"
    split.write.mode("errorifexists").parquet(path)
    return data.spark.read.parquet(path)


def stored_split(data: OrderData, store: ModelStore) -> DataFrame:
    """The stored split of the raw tables as they are now, computing one when they have changed or none exists."""
    path = store.latest("split")
    if path and path.endswith(data.state):
        return data.spark.read.parquet(path)
    return store_split(data, store)


def _side(split: DataFrame, side: str) -> DataFrame:
    return split.filter(F.col("split") == side).drop("split")


def evaluate(model: PipelineModel, test: DataFrame, threshold: float | None = None) -> DataFrame:
    """Held-out accuracy, precision, recall, F1 and exact ROC AUC (one row).

    The decision is the model's own class, or ``probability >= threshold`` when given.
    """
    scored = T.positive_probability(model, test)
    decision = F.col("prediction") if threshold is None else (F.col("score") >= threshold)
    scored = scored.select(S.LABEL, decision.cast("int").alias("prediction"), "score").persist()
    quality = M.classification_metrics(scored, S.LABEL, "prediction")
    auc = M.roc_auc(scored, S.LABEL, "score").select("roc_auc").scalar()
    return quality.select("accuracy", "precision", "recall", "f1", auc.alias("roc_auc"))


class Candidates:
    """The two weighted candidates fitted on one train side."""

    def __init__(self, train: DataFrame, trees: int = TREES):
        self.train = train
        self.weights = T.class_weights(train)
        self.encoder, self.encoding = T.fit_encoding(train)
        rows = self.weights.agg(F.sum("rows")).first()[0] or 0
        self.weighted = T.spread_evenly(T.with_weights(train, self.weights), rows).persist()
        self.total_weight = float(self.weighted.agg(F.sum(T.WEIGHT_COL)).first()[0])
        self.trees = trees

    def logistic(self) -> PipelineModel:
        return T.fit_pipeline(self.encoder, T.logistic_candidate(self.total_weight), self.weighted)

    def boosted(self) -> PipelineModel:
        return T.fit_pipeline(self.encoder, T.boosted_candidate(self.trees), self.weighted)

    def release(self) -> None:
        """Drop the cached training rows once the fits are done."""
        self.weighted.unpersist()

    def params(self) -> dict[str, dict]:
        return {
            "logistic_regression": {"C": 1.0, "penalty": "l2", "max_iter": 1000, "class_weight": "balanced"},
            "gradient_boosting": {"n_estimators": self.trees, "max_depth": 3, "learning_rate": 0.05,
                                  "random_state": SEED, "class_weight": "balanced"},
        }


def record_run(spark: SparkSession, path: str, name: str, params: dict, quality: dict) -> None:
    """Append one candidate's parameters and metrics to the run log."""
    row = [(name, json.dumps(params, sort_keys=True), json.dumps(quality, sort_keys=True),
            time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))]
    spark.createDataFrame(row, "model string, params string, metrics string, logged_at string") \
        .write.mode("append").parquet(path)


def train_delay_model(spark: SparkSession, raw_dir: str, trees: int = TREES) -> DataFrame:
    """Split, fit both candidates, keep the best held-out F1, save it and its baseline."""
    store = ModelStore(spark, raw_dir)
    return train_on_split(store_split(OrderData(spark, raw_dir), store), store, trees)


def train_on_split(split: DataFrame, store: ModelStore, trees: int = TREES) -> DataFrame:
    """Fit both candidates on a stored split, keep the best held-out F1, save it and its baseline in ``store``."""
    spark = split.sparkSession
    train, test = _side(split, "train"), _side(split, "test")
    cands = Candidates(train, trees)

    def fit_and_score(candidate):
        name, fit, cut = candidate
        model = fit()
        return name, model, evaluate(model, test, cut).first().asDict()

    candidates = (("logistic_regression", cands.logistic, 0.5), ("gradient_boosting", cands.boosted, None))
    # The two fits are independent jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = list(pool.map(fit_and_score, candidates))
    board = []
    models = {}
    for name, model, quality in fitted:
        record_run(spark, store.runs_path, name, cands.params()[name], quality)
        models[name] = model
        board.append((name, quality))
    cands.release()
    best = max(range(len(board)), key=lambda i: (board[i][1]["f1"], -i))
    best_name = board[best][0]
    models[best_name].write().save(store.fresh("model"))
    train.write.mode("errorifexists").parquet(store.fresh("baseline"))
    rows = [(name, q["accuracy"], q["precision"], q["recall"], q["f1"], q["roc_auc"], i == best)
            for i, (name, q) in enumerate(board)]
    return spark.createDataFrame(
        rows, "model string, accuracy double, precision double, recall double, f1 double, "
              "roc_auc double, selected boolean")


def saved_model(spark: SparkSession, raw_dir: str) -> PipelineModel:
    """The newest model saved for this extract; an error if none has been trained."""
    path = ModelStore(spark, raw_dir).model_path()
    if path is None:
        raise FileNotFoundError(f"no delay model has been saved for {raw_dir}; run train_delay_model first")
    return load_model(path, spark)


# ------------------------------------------------------------ named queries

def stratified_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return store_split(OrderData(spark, raw_dir), ModelStore(spark, raw_dir))


def training_frame_query(spark: SparkSession, raw_dir: str, snapshot: str | None = None) -> DataFrame:
    """The model input from the delivery fact, or from a fact snapshot file when one is configured."""
    data = OrderData(spark, raw_dir)
    if snapshot:
        from parcelwise.plans.jobs import warehouse_for
        from parcelwise.sources.marts import read_mart

        fact = read_mart(spark, warehouse_for(spark, raw_dir), "fct_delivery_performance",
                         schema=data.fact.schema, snapshot=snapshot)
        return T.training_frame(fact)
    return training_frame(data)


def class_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = OrderData(spark, raw_dir)
    return T.class_weights(_side(stored_split(data, ModelStore(spark, raw_dir)), "train"))


def feature_encoding(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = OrderData(spark, raw_dir)
    train = _side(stored_split(data, ModelStore(spark, raw_dir)), "train")
    _, enc = T.fit_encoding(train)
    return T.encoding_table(spark, enc)


def logistic_coefficients(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = OrderData(spark, raw_dir)
    cands = Candidates(_side(stored_split(data, ModelStore(spark, raw_dir)), "train"))
    return T.coefficient_table(spark, cands.logistic(), cands.encoding)


def fit_logistic_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = OrderData(spark, raw_dir)
    split = stored_split(data, ModelStore(spark, raw_dir))
    return evaluate(Candidates(_side(split, "train")).logistic(), _side(split, "test"), threshold=0.5)


def fit_boosted_trees_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = OrderData(spark, raw_dir)
    split = stored_split(data, ModelStore(spark, raw_dir))
    return evaluate(Candidates(_side(split, "train")).boosted(), _side(split, "test"))


def cross_validated_auc(spark: SparkSession, raw_dir: str, k: int = 5, trees: int = TREES,
                        weighted: bool = False, parallelism: int = 5) -> DataFrame:
    """Five stratified, shuffled folds of the train side, AUC mean and population deviation.

    Fold fits are unweighted by default, as in the original model comparison;
    ``weighted=True`` applies the class weights of the whole train side, as the final fit does.
    Both figures are NULL if a fold has no AUC because it lacks a class.
    The folds are independent jobs, submitted from up to ``parallelism`` threads at
    once, as Spark's own cross-validator does, and fewer when one fills the cluster.
    """
    data = OrderData(spark, raw_dir)
    store = ModelStore(spark, raw_dir)
    train = _side(stored_split(data, store), "train")
    folds_path = store.fresh("folds")
    sampling.fold_assignment(train, S.LABEL, k, SEED).write.mode("errorifexists").parquet(folds_path)
    folds = spark.read.parquet(folds_path)
    weights = T.class_weights(folds) if weighted else None
    fold_rows = folds.count() * (k - 1) // k

    def fold_auc(f: int) -> list[tuple[str, int, float]]:
        fit_rows = folds.filter(F.col("fold") != f).drop("fold")
        if weighted:
            fit_rows = T.with_weights(fit_rows, weights)
        fit_rows = T.spread_evenly(fit_rows, fold_rows).persist()
        held = folds.filter(F.col("fold") == f).drop("fold")
        encoder, _ = T.fit_encoding(fit_rows)
        n = float(fit_rows.agg(F.sum(T.WEIGHT_COL)).first()[0]) if weighted else float(fit_rows.count())
        found = []
        for name, candidate in (("logistic_regression", T.logistic_candidate(n, weighted=weighted)),
                                ("gradient_boosting", T.boosted_candidate(trees, weighted=weighted))):
            model = T.fit_pipeline(encoder, candidate, fit_rows)
            scored = T.positive_probability(model, held).select(S.LABEL, "score").persist()
            found.append((name, f, M.roc_auc(scored, S.LABEL, "score").first()["roc_auc"]))
            scored.unpersist()
        fit_rows.unpersist()
        return found

    with ThreadPoolExecutor(max_workers=T.fits_at_once(spark, fold_rows, max(1, parallelism))) as pool:
        results = [row for found in pool.map(fold_auc, range(k)) for row in found]
    rows = spark.createDataFrame(results, "model string, fold int, auc double")
    whole = F.count("auc") == F.count(F.lit(1))
    return rows.groupBy("model").agg(F.when(whole, F.avg("auc")).alias("cv_auc_mean"),
                                     F.when(whole, F.stddev_pop("auc")).alias("cv_auc_std")).orderBy(
        F.when(F.col("model") == "logistic_regression", 0).otherwise(1))


def cross_validated_auc_weighted(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cross-validated AUC of the candidates as they are deployed, with class weights."""
    return cross_validated_auc(spark, raw_dir, weighted=True)


def score_delivered_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    model = saved_model(spark, raw_dir)
    return score_features(training_frame(OrderData(spark, raw_dir)), model)


def fairness_by_state(spark: SparkSession, raw_dir: str, min_rows: int = 30) -> DataFrame:
    """Recall and precision per customer state on the test side, flagging underserved states."""
    model = saved_model(spark, raw_dir)
    store = ModelStore(spark, raw_dir)
    test = _side(stored_split(OrderData(spark, raw_dir), store), "test")
    scored = T.positive_probability(model, test).withColumn("prediction", F.col("prediction").cast("int"))
    seg = M.underserved_segments(scored, "customer_state", min_rows, 0.7)
    return seg.select("customer_state", "n", "positives", "recall", "precision", "overall_recall",
                      "flagged").orderBy("recall", "customer_state")


# ------------------------------------------------------- scoring requests

def validate_score_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.validate_requests(read_table(spark, raw_dir, S.SCORE_REQUESTS))


def request_error_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.error_counts(validate_score_requests(spark, raw_dir))


def score_valid_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score the valid requests in batch; rejected ones are written apart with their errors."""
    model = saved_model(spark, raw_dir)
    store = ModelStore(spark, raw_dir)
    validated = validate_score_requests(spark, raw_dir)
    validated.filter("NOT valid").select("request_id", "received_at", "errors") \
        .write.mode("errorifexists").parquet(store.fresh("batch_rejected"))
    return score_features(validated.filter("valid"), model, keep=("request_id", "received_at"))


def score_request_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the request table through validation and scoring; return the scored sink."""
    model = saved_model(spark, raw_dir)
    store = ModelStore(spark, raw_dir)
    schema = read_table(spark, raw_dir, S.SCORE_REQUESTS).schema
    table = f"{S.SCORE_REQUESTS}.parquet"
    if is_folder(spark, f"{raw_dir.rstrip('/')}/{table}"):
        stream = stream_scoring.request_stream(spark, f"{raw_dir.rstrip('/')}/{table}", schema)
    else:
        stream = stream_scoring.request_stream(spark, raw_dir, schema, table)
    # A new model scores from the first request on, so its results and progress are its own.
    base = f"{store.base}/stream/{store.model_path().rsplit('/', 1)[-1]}"
    paths = stream_scoring.StreamPaths(f"{base}/scored", f"{base}/rejected", f"{base}/checkpoints")
    stream_scoring.run_until_caught_up(stream, model, paths)
    return spark.read.parquet(paths.scored)
