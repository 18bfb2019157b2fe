"""Production jobs: train and save the price and direction models, then score with them.

Both models train on causal features (no look-ahead) labelled with the next
bar, and are saved as PipelineModels holding their own scaler, so scoring
applies exactly the transformation used in training.  A manifest next to each
model records its feature list in order, the label and that the features are
causal.  Scoring jobs load the models saved last for the input folder, by
this application or an earlier one with the same work folder; when none is
stored yet, they run the training job first.
"""

from __future__ import annotations

import random
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.columns import direction_label, right_sized
from ohlcflow.models.persist import load_model, newest_model, save_model
from ohlcflow.models.stages import PlattCalibrationModel, PopulationScaler
from ohlcflow.models.svc import SvcSearch, search_svc
from ohlcflow.operators import splits
from ohlcflow.operators.metrics import classification_report
from ohlcflow.operators.profile import equal_width_histogram
from ohlcflow.plans.bars import load_bars
from ohlcflow.plans.features import feature_rows, labelled_causal_rows
from ohlcflow.schema import CLF_FEATURES, REG_FEATURES
from ohlcflow.session import output_dir, output_pattern
from ohlcflow.sources.store import materialize

KEY = ["symbol", "ts"]
PRICE = "price"
DIRECTION = "direction"

# Production direction search: the grid, 10 candidates drawn with seed 42, 3 folds.
SVC_GRID = {"C": [1.0, 10.0, 50.0, 100.0], "gamma": [1.0, 0.1, 0.01, 0.001], "kernel": ["rbf", "linear"]}
SVC_CANDIDATES = 10
SVC_FOLDS = 3
SEED = 42

PRICE_MANIFEST = {"features": REG_FEATURES, "label": "target_close", "causal": True}
DIRECTION_MANIFEST = {"features": CLF_FEATURES, "label": "target_movement", "causal": True}


def save_version(spark: SparkSession, data_dir: str, name: str, model: PipelineModel, manifest: dict) -> PipelineModel:
    """Save a model in a folder of its own, beside its earlier versions, and return it as loaded from there.

    The manifest is written last and makes the version the current one, for this and every later
    process with the same work folder; versions that other jobs are reading stay as they are.
    """
    path = output_dir(spark, data_dir, "models", name, uuid4().hex)
    save_model(spark, model, path, manifest)
    _FITTED[output_dir(spark, data_dir, name)] = model, path
    return load_model(spark, path)[0]


def current_model(spark: SparkSession, data_dir: str, name: str) -> tuple[PipelineModel, dict]:
    """The version saved last by any process, with its manifest; an error if there is none."""
    path = newest_model(spark, output_pattern(spark, data_dir, "models", name, "*"))
    if path is None:
        raise LookupError(f"no saved model {name!r} for {data_dir}: train it first")
    return load_model(spark, path)


_WRITTEN: set[str] = set()
_WRITE_LOCK = threading.Lock()


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causal labelled rows, written once per run to the work folder for the multi-pass jobs.

    Both training jobs (possibly running concurrently) read the same stored
    table; the lock makes sure only the first writes it.
    """
    path = output_dir(spark, data_dir, "labelled_causal")
    with _WRITE_LOCK:
        if path not in _WRITTEN:
            materialize(labelled_causal_rows(spark, data_dir), path)
            _WRITTEN.add(path)
    return spark.read.parquet(path)


def price_pipeline() -> Pipeline:
    """Scaler on the 17 regression features, then 100 boosted trees of depth 5, rate 0.1."""
    scaler = PopulationScaler(inputCols=REG_FEATURES, suffix="_zp")
    return Pipeline(stages=[
        scaler,
        VectorAssembler(inputCols=[c + "_zp" for c in REG_FEATURES], outputCol="price_features"),
        GBTRegressor(featuresCol="price_features", labelCol="target_close", predictionCol="predicted_close",
                     maxIter=100, maxDepth=5, stepSize=0.1, lossType="squared", seed=SEED,
                     subsamplingRate=1.0, featureSubsetStrategy="all"),
    ])


# Models fitted in this process with their storage paths: the round-trip check compares
# them with their reloaded copies.
_FITTED: dict[str, tuple[PipelineModel, str]] = {}


def price_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.random_split(labelled_rows(spark, data_dir), KEY, 0.2, SEED)


def direction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_split(labelled_rows(spark, data_dir), KEY, "target_movement", 0.2, SEED)


def fit_price_model(train: DataFrame, side_by_side: int = 1) -> PipelineModel:
    """Scaler and boosted trees for the next close, fitted to the given rows alone.

    ``side_by_side`` is the number of such fits that run at the same time.
    """
    train = right_sized(train.select(*REG_FEATURES, "target_close"), train.count(), side_by_side=side_by_side).persist()
    try:
        return price_pipeline().fit(train)
    finally:
        train.unpersist()


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the next-close model; return its predictions on the held-out rows.

    The predictions come from the model reloaded from storage, so they are
    exactly what later scoring jobs will produce.
    """
    rows = price_split(spark, data_dir)
    model = fit_price_model(rows.where(F.col("split") == "train"))
    loaded = save_version(spark, data_dir, PRICE, model, {**PRICE_MANIFEST, "split": "random 80/20 seed 42"})
    return loaded.transform(rows.where(F.col("split") == "test")).select(*KEY, "target_close", "predicted_close")


def svc_candidates() -> list[tuple[float, float, str]]:
    grid = [(c, g, k) for c in SVC_GRID["C"] for g in SVC_GRID["gamma"] for k in SVC_GRID["kernel"]]
    return random.Random(SEED).sample(grid, SVC_CANDIDATES)


def platt_scaling(oof: DataFrame) -> tuple[float, float]:
    """Fit p = 1 / (1 + exp(a m + b)) on out-of-fold margins, with a <= 0 (monotone in m)."""
    from pyspark.ml.linalg import Matrices
    lr = LogisticRegression(featuresCol="m_vec", labelCol="label", regParam=0.0, maxIter=200,
                            lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]))
    model = lr.fit(VectorAssembler(inputCols=["margin"], outputCol="m_vec").transform(oof))
    return -float(model.coefficients[0]), -float(model.intercept)


def fit_direction_model(train: DataFrame) -> tuple[PipelineModel, SvcSearch]:
    """Scaler, best support-vector classifier and calibration, chosen and fitted on the given rows alone.

    The rows hold both classes.  Probabilities are calibrated on margins of rows that the fold's
    model had not seen.
    """
    scaler = PopulationScaler(inputCols=CLF_FEATURES, suffix="_zd").fit(train)
    prep = PipelineModel([scaler, VectorAssembler(inputCols=[c + "_zd" for c in CLF_FEATURES], outputCol="direction_features")])
    data = splits.kfold(prep.transform(train).withColumn("label", F.col("target_movement").cast("double")),
                        KEY, SVC_FOLDS, SEED, label="target_movement").select(*KEY, "direction_features", "label", "fold").persist()
    try:
        found = search_svc(data, svc_candidates(), SVC_FOLDS, "direction_features", seed=SEED)
        oof = [model.transform(data.where(F.col("fold") == f)).select(vector_to_array("rawPrediction")[1].alias("margin"), "label")
               for f, model in found.fold_models.items()]
        a, b = platt_scaling(reduce(DataFrame.unionByName, oof))
    finally:
        data.unpersist()
    calibration = PlattCalibrationModel(inputCol="rawPrediction", outputCol="p_up", marginCol="margin", a=a, b=b)
    return PipelineModel([*prep.stages, found.model, calibration]), found


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random search over SVC candidates with stratified 3-fold CV; refit, calibrate, save.

    Returns one row per tried candidate with its mean CV accuracy; the chosen
    one also carries its accuracy on the held-out rows, scored by the saved
    and reloaded model.  The manifest records all of these scores.
    """
    rows = direction_split(spark, data_dir)
    model, found = fit_direction_model(rows.where(F.col("split") == "train"))
    loaded = save_version(spark, data_dir, DIRECTION, model,
                          {**DIRECTION_MANIFEST, **searched(found), "split": "stratified 80/20 seed 42"})
    test = rows.where(F.col("split") == "test")
    test_acc = loaded.transform(test).agg(F.avg((F.col("prediction") == F.col("target_movement")).cast("double"))).first()[0]
    out = [(*x, score, x == found.best, test_acc if x == found.best else None) for x, score in found.scores.items()]
    return spark.createDataFrame(out, "c double, gamma double, kernel string, cv_accuracy double, "
                                      "chosen boolean, test_accuracy double")


def searched(found: SvcSearch) -> dict:
    """What a manifest records of a search: the choice and every candidate's score."""
    return {"candidate": dict(zip(("C", "gamma", "kernel"), found.best)),
            "candidates": [{"C": c, "gamma": g, "kernel": k, "cv_accuracy": score} for (c, g, k), score in found.scores.items()]}


def production_models(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, PipelineModel]:
    """The saved price and direction models for ``data_dir``, training the missing ones.

    The two training jobs are independent, so missing models train
    concurrently: each job's small per-iteration stages leave cores idle that
    the other can use.
    """
    trainers = {PRICE: train_price_model, DIRECTION: train_direction_model}

    missing = [name for name in trainers if not newest_model(spark, output_pattern(spark, data_dir, "models", name, "*"))]
    if missing:
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            list(pool.map(lambda name: trainers[name](spark, data_dir).count(), missing))
    return current_model(spark, data_dir, PRICE)[0], current_model(spark, data_dir, DIRECTION)[0]


def score(features: DataFrame, price: PipelineModel, direction: PipelineModel, keep: list[str]) -> DataFrame:
    """Predicted next close and direction for every row, each model on its own feature list."""
    p = price.transform(features)
    p = p.select(*keep, *[c for c in p.columns if c in set(CLF_FEATURES)
                         and c not in keep], "predicted_close")
    d = direction.transform(p)
    return d.select(*keep, "predicted_close", F.col("prediction").cast("int").alias("predicted_movement"),
                    direction_label("prediction").alias("direction"), "margin", "p_up")


def train_models_until_yesterday(spark: SparkSession, data_dir: str, hours: int = 24) -> datetime:
    """Train and save both models on the bars up to ``hours`` before the newest one; return that time.

    Both are trained on the training rows of their usual splits.  Their manifests record the time,
    so a later process knows which bars they have not seen.
    """
    until = load_bars(spark, data_dir).agg(F.max("ts")).first()[0]
    if until is None:
        raise ValueError(f"no bars in {data_dir}")
    until -= timedelta(hours=hours)
    rows = materialize(labelled_causal_rows(spark, data_dir, until), output_dir(spark, data_dir, "labelled_until", uuid4().hex))
    about = {"trained_to": until.isoformat()}

    def price() -> None:
        train = splits.random_split(rows, KEY, 0.2, SEED).where(F.col("split") == "train")
        save_version(spark, data_dir, f"{PRICE}_until", fit_price_model(train), {**PRICE_MANIFEST, **about})

    def direction() -> None:
        train = splits.stratified_split(rows, KEY, "target_movement", 0.2, SEED).where(F.col("split") == "train")
        model, found = fit_direction_model(train)
        save_version(spark, data_dir, f"{DIRECTION}_until", model, {**DIRECTION_MANIFEST, **searched(found), **about})

    with ThreadPoolExecutor(max_workers=2) as pool:
        for job in [pool.submit(price), pool.submit(direction)]:
            job.result()
    return until


def forecast_unseen_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for the bars that came after the saved models were trained.

    Trains nothing: the models are those that ``train_models_until_yesterday`` saved last, in this
    process or another one, and a missing one is a LookupError.
    """
    price, about = current_model(spark, data_dir, f"{PRICE}_until")
    direction, _ = current_model(spark, data_dir, f"{DIRECTION}_until")
    unseen = F.col("ts") > F.lit(about["trained_to"]).cast("timestamp_ntz")
    feats = feature_rows(spark, data_dir, causal=True).where(unseen)
    return score(feats, price, direction, KEY).select(*KEY, "predicted_close", "predicted_movement", "direction")


def train_then_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's two jobs in a row: train on the bars up to a day ago, then forecast the rest from the saved models."""
    train_models_until_yesterday(spark, data_dir)
    return forecast_unseen_bars(spark, data_dir)


def score_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every causal feature row (newest bar included) with the saved models; write and return the scores."""
    from ohlcflow.plans.features import prepare_causal_features
    price, direction = production_models(spark, data_dir)
    feats = prepare_causal_features(spark, data_dir)
    scores = score(feats, price, direction, KEY).select(*KEY, "predicted_close", "predicted_movement", "direction")
    return materialize(scores, output_dir(spark, data_dir, "scores", uuid4().hex))


def direction_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direction job's held-out rows scored by the saved direction model."""
    _, direction = production_models(spark, data_dir)
    return direction.transform(direction_split(spark, data_dir).where(F.col("split") == "test"))


def direction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the production direction model on its held-out rows."""
    scored = direction_test_rows(spark, data_dir).select(
        "target_movement", F.col("prediction").cast("int").alias("predicted"))
    return classification_report(scored, "target_movement", "predicted")


def calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and calibrated probability of an up move for each held-out row."""
    return direction_test_rows(spark, data_dir).select(*KEY, "margin", "p_up")


def price_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved price model's predictions on its held-out rows."""
    price, _ = production_models(spark, data_dir)
    test = price_split(spark, data_dir).where(F.col("split") == "test")
    return price.transform(test).select(*KEY, "target_close", "predicted_close")


def price_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histogram per symbol of the price model's errors on its held-out rows."""
    return equal_width_histogram(price_test_predictions(spark, data_dir).select(
        "symbol", (F.col("target_close") - F.col("predicted_close")).alias("residual")), "residual", 50)


def prediction_slice(spark: SparkSession, data_dir: str, start: int = 20, stop: int = 70) -> DataFrame:
    """Held-out price predictions at positions start..stop-1 in (ts, symbol) order, for plotting.

    Ordering with a limit plans as a per-partition top-k, so only ``stop`` rows
    ever reach the final single-partition numbering.
    """
    top = price_test_predictions(spark, data_dir).orderBy("ts", "symbol").limit(stop)
    from pyspark.sql import Window
    numbered = top.withColumn("position", (F.row_number().over(Window.orderBy("ts", "symbol")) - 1).cast("int"))
    return numbered.where(F.col("position") >= start).select(
        "position", *KEY, "target_close", "predicted_close")


def backtest(spark: SparkSession, data_dir: str, start: int = 25) -> DataFrame:
    """Replay each symbol: the forecast at feature row p (p >= start) judged against row p + 1.

    Two verdicts: the replay page's (did the next bar close above its open?)
    and the training label's (did the next close exceed this close?).
    """
    from pyspark.sql import Window
    from ohlcflow.plans.features import prepare_causal_features
    price, direction = production_models(spark, data_dir)
    feats = prepare_causal_features(spark, data_dir)
    scored = score(feats.withColumnRenamed("close", "close").select("*"), price, direction,
                   [*KEY, "open", "close"])
    w = Window.partitionBy("symbol").orderBy("ts")
    j = scored.select(
        "symbol", "predicted_close", "predicted_movement", "close",
        (F.row_number().over(w) - 1).alias("p"),
        F.lead("ts").over(w).alias("next_ts"), F.lead("close").over(w).alias("next_close"),
        F.lead("open").over(w).alias("next_open"))
    j = j.where((F.col("p") >= start) & F.col("next_ts").isNotNull())
    bar_move = F.when(F.col("next_close") > F.col("next_open"), 1).otherwise(0)
    close_move = F.when(F.col("next_close") > F.col("close"), 1).otherwise(0)
    return j.select(
        "symbol", F.col("next_ts").alias("ts"), "predicted_close", F.col("next_close").alias("actual_close"),
        "predicted_movement", bar_move.alias("actual_bar_movement"), close_move.alias("actual_close_movement"),
        (F.col("predicted_movement") == bar_move).alias("correct_bar"),
        (F.col("predicted_movement") == close_move).alias("correct_close"))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol hit rates of both verdicts and the mean absolute price error."""
    b = backtest(spark, data_dir)
    return b.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col("correct_bar").cast("double")).alias("hit_rate_bar"),
        F.avg(F.col("correct_close").cast("double")).alias("hit_rate_close"),
        F.avg(F.abs(F.col("predicted_close") - F.col("actual_close"))).alias("mae"))


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for every scorable what-if bar with the saved models."""
    from ohlcflow.plans.scenarios import scenario_feature_table
    price, direction = production_models(spark, data_dir)
    feats = scenario_feature_table(spark, data_dir)
    return score(feats, price, direction, ["scenario_id"]).select(
        "scenario_id", "predicted_close", "predicted_movement", "direction")


def latest_forecasts(spark: SparkSession, data_dir: str, lookback: int = 100) -> DataFrame:
    """One forecast per symbol from causal features of its newest ``lookback`` bars alone."""
    from ohlcflow.operators.features import build_features
    from ohlcflow.operators.series import newest_bars
    price, direction = production_models(spark, data_dir)
    recent = newest_bars(load_bars(spark, data_dir), lookback)
    feats = build_features(recent, causal=True, carry=("recency",)).where(F.col("recency") == 1)
    return score(feats, price, direction, KEY).select(*KEY, "predicted_close", "predicted_movement", "direction")


def point_in_time_forecasts(spark: SparkSession, data_dir: str, lookback: int = 100) -> DataFrame:
    """Answer each request with the forecast that could have been made at its as-of time.

    Requests are reduced to distinct anchors (symbol, number of bars known at
    as-of): repeated and hot-symbol requests share one feature computation.
    Each anchor's newest ``lookback`` bars are fetched by position with an
    equi-join, features are computed per anchor, and the newest bar is scored.
    """
    from ohlcflow.operators.features import build_features
    from ohlcflow.operators.series import count_at_or_before, slices_ending_at
    from ohlcflow.plans.series import positioned_bars
    from ohlcflow.sources.tables import read_table
    price, direction = production_models(spark, data_dir)
    bars = positioned_bars(spark, data_dir)
    req = read_table(spark, data_dir, "forecast_requests").where(F.col("as_of").isNotNull()) \
        .select("request_id", "symbol", "as_of")
    anchored = count_at_or_before(bars, req, "as_of")
    anchors = anchored.where(F.col("n_before") >= 26).select("symbol", "n_before").distinct()
    sl = slices_ending_at(bars, anchors, lookback)
    sl = sl.withColumn("anchor", F.concat_ws("#", "symbol", F.col("n_before").cast("string")))
    feats = build_features(sl, causal=True, key="anchor", carry=("rank", "n_before")).where(F.col("rank") == 1)
    scored = score(feats, price, direction, ["symbol", "n_before", "ts"])
    return anchored.join(scored, ["symbol", "n_before"], "inner").select(
        "request_id", "symbol", "as_of", F.col("ts").alias("bar_ts"), "predicted_close", "predicted_movement")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every causal feature row with each model as fitted and as reloaded; count differences.

    The reload uses a fresh session, so nothing but the stored files carries
    the model across.
    """
    from ohlcflow.plans.features import prepare_causal_features
    trainers = {PRICE: train_price_model, DIRECTION: train_direction_model}
    missing = [trainer for name, trainer in trainers.items() if output_dir(spark, data_dir, name) not in _FITTED]
    with ThreadPoolExecutor(max_workers=len(trainers)) as pool:
        list(pool.map(lambda trainer: trainer(spark, data_dir), missing))
    feats = prepare_causal_features(spark, data_dir)
    checks = []
    for name in (PRICE, DIRECTION):
        fitted, path = _FITTED[output_dir(spark, data_dir, name)]
        reloaded = PipelineModel.read().session(spark.newSession()).load(path)
        cols = ["predicted_close"] if name == PRICE else ["prediction", "p_up"]
        a = fitted.transform(feats).select(*KEY, *[F.col(c).alias(f"a_{c}") for c in cols])
        b = reloaded.transform(feats).select(*KEY, *[F.col(c).alias(f"b_{c}") for c in cols])
        differ = F.lit(False)
        for c in cols:
            differ = differ | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        j = a.join(b, KEY, "full_outer")
        checks.append(j.agg(F.lit("price" if name == PRICE else "direction").alias("model"),
                            F.count(F.lit(1)).cast("bigint").alias("rows_scored"),
                            F.count_if(differ).cast("bigint").alias("mismatches")))
    return checks[0].unionByName(checks[1])
