"""Model experiments on the standard feature table: fits, searches and leaderboards.

All fits are distributed Spark jobs over the stored feature table.  Inputs
are z-scored with statistics of the training rows only (population
deviation), inside the fitted pipeline.  Linear least squares, naive Bayes
and PCA need only moment aggregates, so each is one aggregation pass plus a
solve whose size depends on the feature count, never on the row count.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.functions.columns import right_sized
from ohlcflow.models.deep_trees import deep_tree_predictions
from ohlcflow.models.forests import ForestNodes, nested_accuracy
from ohlcflow.models.linear import fit_least_squares, fit_least_squares_by, linear_prediction
from ohlcflow.models.logistic import fit_logistic_folds, logistic_fold_accuracy
from ohlcflow.models.regression import RadialKernelRegressor
from ohlcflow.models.stages import PopulationScaler
from ohlcflow.models.svc import search_svc
from ohlcflow.operators import splits
from ohlcflow.operators.metrics import regression_metrics
from ohlcflow.plans.features import stored_feature_rows
from ohlcflow.schema import CLF_FEATURES, REG_FEATURES

KEY = ["symbol", "ts"]
SEED = 42

# Results of the cross-validated searches in this process, by (run, data folder, search):
# a leaderboard run after a search reuses its chosen model's score instead of refitting.
_SEARCHES: dict[tuple, list] = {}


def _remember(spark: SparkSession, data_dir: str, name: str, compute):
    from ohlcflow.session import dataset_tag, run_id
    key = (run_id(spark), dataset_tag(data_dir), name)
    if key not in _SEARCHES:
        _SEARCHES[key] = compute()
    return _SEARCHES[key]


def _z(cols: list[str]) -> list[str]:
    return [c + "_z" for c in cols]


def standard_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard feature rows with the seeded 80/20 random split."""
    return splits.random_split(stored_feature_rows(spark, data_dir), KEY, 0.2, SEED)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard feature rows with the per-symbol time hold-out (last 20% of each symbol)."""
    return splits.time_holdout(stored_feature_rows(spark, data_dir))


def standardized(rows: DataFrame, cols: list[str], out: str = "features") -> tuple[PipelineModel, DataFrame]:
    """Scaler fitted on the 'train' rows, applied to all rows, assembled into ``out``."""
    scaler = PopulationScaler(inputCols=cols, suffix="_z").fit(rows.where(F.col("split") == "train"))
    prep = PipelineModel([scaler, VectorAssembler(inputCols=_z(cols), outputCol=out)])
    return prep, prep.transform(rows)


# ---------------------------------------------------------------- least squares

def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of next close on the standardized regression features (time hold-out)."""
    _, rows = standardized(time_split(spark, data_dir), REG_FEATURES)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    beta, b0 = fit_least_squares(train, _z(REG_FEATURES), "target_close")
    pred = linear_prediction(_z(REG_FEATURES), beta, b0)
    r2 = regression_metrics(test.withColumn("_p", pred), "target_close", "_p").collect()[0]["r2"]
    terms = [(f, float(b)) for f, b in zip(REG_FEATURES, beta)] + [("intercept", float(b0))]
    return spark.createDataFrame([(t, c, r2) for t, c in terms], "term string, coefficient double, test_r2 double")


def per_symbol_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares next-close fit per symbol on raw features, with in-sample R^2 and RMSE."""
    rows = stored_feature_rows(spark, data_dir)
    fits = fit_least_squares_by(rows, ["symbol"], REG_FEATURES, "target_close")
    scored = rows.join(fits.select("symbol", "beta", "intercept"), "symbol") \
        .withColumn("_p", linear_prediction(REG_FEATURES, "beta", "intercept"))
    m = regression_metrics(scored, "target_close", "_p", key="symbol")
    return m.select("symbol", "n", "r2", "rmse")


def walk_forward_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per symbol and fold, fit on all earlier rows and score R^2 on the fold's test block."""
    rows = splits.walk_forward_folds(stored_feature_rows(spark, data_dir), k)
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    b = F.floor(F.col("_n") / (k + 1))
    # each row trains every fold whose test block starts after it
    trains = rows.where(b > 0).select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold")) \
        .where(F.col("position") < F.col("_n") - (k + 1 - F.col("fold")) * b)
    fits = fit_least_squares_by(trains, ["symbol", "fold"], REG_FEATURES, "target_close")
    tests = rows.where(F.col("test_fold").isNotNull()).withColumnRenamed("test_fold", "fold")
    scored = tests.join(fits, ["symbol", "fold"]).withColumn("_p", linear_prediction(REG_FEATURES, "beta", "intercept"))
    m = regression_metrics(scored, "target_close", "_p", key=["symbol", "fold"])
    return m.join(fits.select("symbol", "fold", F.col("n").cast("bigint").alias("train_rows")), ["symbol", "fold"]) \
        .select("symbol", F.col("fold").cast("int"), "train_rows", F.col("n").alias("test_rows"), "r2")


# ---------------------------------------------------------------- moment models

def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-class means and variances of the standardized classifier features."""
    rows = time_split(spark, data_dir)
    scaler = PopulationScaler(inputCols=CLF_FEATURES, suffix="_z").fit(rows.where(F.col("split") == "train"))
    train = scaler.transform(rows.where(F.col("split") == "train"))
    zc = _z(CLF_FEATURES)
    eps = 1e-9 * max(v or 0.0 for v in train.agg(*[F.var_pop(c) for c in zc]).collect()[0])
    per = train.groupBy("target_movement").agg(F.count(F.lit(1)).alias("_n"),
                                               *[F.avg(c).alias(f"m{i}") for i, c in enumerate(zc)],
                                               *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(zc)])
    total = F.sum("_n").over(Window.partitionBy())
    per = per.withColumn("prior", F.col("_n") / total)
    stack = ", ".join(f"'{f}', m{i}, v{i}" for i, f in enumerate(CLF_FEATURES))
    return per.select(F.col("target_movement").cast("int").alias("class"), "prior",
                      F.expr(f"stack({len(CLF_FEATURES)}, {stack}) as (feature, mean, variance)")) \
        .select("class", "feature", "prior", "mean", (F.col("variance") + F.lit(eps)).alias("variance"))


def pca_projection(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Training rows projected on the top-k principal components of the standardized features.

    Spark ML's PCA estimates the components from one distributed covariance
    aggregation; its transform does not centre, so the projection subtracts
    the training means explicitly.
    """
    from pyspark.ml.feature import PCA
    rows = time_split(spark, data_dir)
    _, data = standardized(rows, CLF_FEATURES)
    train = data.where(F.col("split") == "train").checkpoint()
    pcs_matrix = PCA(k=k, inputCol="features", outputCol="_pca").fit(train).pc.toArray()
    zc = _z(CLF_FEATURES)
    mean = train.agg(*[F.avg(c) for c in zc]).collect()[0]
    pcs = []
    for n in range(k):
        expr = F.lit(0.0)
        for j, c in enumerate(zc):
            expr = expr + F.lit(float(pcs_matrix[j, n])) * (F.col(c) - F.lit(float(mean[j])))
        pcs.append(expr.alias(f"pc{n + 1}"))
    out = train.select(*KEY, F.col("target_movement").cast("int"), *pcs)
    return out


def kmeans_elbow(spark: SparkSession, data_dir: str, ks=range(1, 11)) -> DataFrame:
    """Clusters of the standardized training rows for every k, with their sizes, centres and inertia.

    Each k is clustered from Spark's random start and from the centres of the k before it plus the
    point farthest from them; the better result counts, so inertia never rises with k.  The random
    starts need nothing of each other and are followed side by side.
    """
    from ohlcflow.models.clusters import refine_centres
    _, data = standardized(time_split(spark, data_dir), CLF_FEATURES)
    train = data.where(F.col("split") == "train").select("features")
    train = right_sized(train, train.count()).persist()
    points = train.select(vector_to_array("features").alias("x")).persist()

    def from_random_start(k: int):
        start = np.zeros((1, len(CLF_FEATURES))) if k == 1 else np.array(
            KMeans(k=k, seed=SEED, maxIter=300, tol=0.0, featuresCol="features").fit(train).clusterCenters())
        return refine_centres(points, start)

    out, best = [], None
    with ThreadPoolExecutor(max_workers=4) as pool:
        for k, found in zip(ks, pool.map(from_random_start, ks)):
            results = [found] if best is None else [found, refine_centres(points, np.vstack([best.centres, best.farthest]))]
            # rows that are all alike fill fewer clusters than asked for
            best = min(results, key=lambda found: (found.inertia, -len(found.centres)))
            out += [(k, c, int(size), centre.tolist(), best.inertia) for c, (size, centre) in enumerate(zip(best.sizes, best.centres))]
    points.unpersist()
    train.unpersist()
    return spark.createDataFrame(out, "k int, cluster int, size bigint, centre array<double>, inertia double")


# ---------------------------------------------------------------- classifiers and regressors

def _prediction_rows(model, data: DataFrame, label: str, pred_name: str, as_int: bool) -> DataFrame:
    test = model.transform(data.where(F.col("split") == "test"))
    p = F.col("prediction").cast("int") if as_int else F.col("prediction")
    return test.select(*KEY, F.col(label).cast("int") if as_int else F.col(label), p.alias(pred_name))


def _fit_regressor(spark, data_dir, estimator) -> DataFrame:
    _, data = standardized(standard_split(spark, data_dir), REG_FEATURES)
    model = estimator.fit(data.where(F.col("split") == "train"))
    return _prediction_rows(model, data, "target_close", "predicted_close", False)


def _fit_classifier(spark, data_dir, estimator) -> DataFrame:
    _, data = standardized(standard_split(spark, data_dir), CLF_FEATURES)
    data = data.withColumn("label", F.col("target_movement").cast("double"))
    model = estimator.fit(data.where(F.col("split") == "train"))
    return _prediction_rows(model, data, "target_movement", "predicted", True)


def tree_regressor_estimator():
    return DecisionTreeRegressor(featuresCol="features", labelCol="target_close", maxDepth=30, maxBins=256,
                                 minInstancesPerNode=1, seed=SEED)


def forest_regressor_estimator():
    return RandomForestRegressor(featuresCol="features", labelCol="target_close", numTrees=100, maxDepth=12,
                                 maxBins=64, featureSubsetStrategy="all", bootstrap=True, seed=SEED)


def boosted_regressor_estimator():
    return GBTRegressor(featuresCol="features", labelCol="target_close", maxIter=100, maxDepth=5, stepSize=0.1,
                        seed=SEED, featureSubsetStrategy="all")


def kernel_regressor_estimator(gamma: float):
    return RadialKernelRegressor(featuresCol="features", labelCol="target_close", C=1.0, gamma=gamma,
                                 numFeatures=128, seed=SEED)


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single deep regression tree for next close; predictions on the test rows."""
    _, data = standardized(standard_split(spark, data_dir), REG_FEATURES)
    return deep_tree_predictions(data, tree_regressor_estimator(), KEY).withColumnRenamed("prediction", "predicted_close")


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree random forest for next close; predictions on the test rows."""
    return _fit_regressor(spark, data_dir, forest_regressor_estimator())


def kernel_gamma(data: DataFrame) -> float:
    """1 / (features * variance of all standardized training inputs)."""
    arr = F.explode(vector_to_array("features"))
    var = data.where(F.col("split") == "train").select(arr.alias("v")).agg(F.var_pop("v")).collect()[0][0]
    return 1.0 / (len(REG_FEATURES) * (var or 1.0))


def kernel_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radial-kernel epsilon-insensitive regression (random Fourier features) for next close."""
    _, data = standardized(standard_split(spark, data_dir), REG_FEATURES)
    model = kernel_regressor_estimator(kernel_gamma(data)).fit(data.where(F.col("split") == "train"))
    return _prediction_rows(model, data, "target_close", "predicted_close", False)


def tree_classifier_estimator():
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini", maxDepth=30, maxBins=1024,
                                  minInstancesPerNode=1, seed=SEED)


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single deep Gini tree for next direction; predictions on the test rows."""
    _, data = standardized(standard_split(spark, data_dir), CLF_FEATURES)
    data = data.withColumn("label", F.col("target_movement").cast("double"))
    found = deep_tree_predictions(data, tree_classifier_estimator(), KEY)
    return found.select(*KEY, F.col("label").cast("int").alias("target_movement"), F.col("prediction").cast("int").alias("predicted"))


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 boosted trees of depth 5 at rate 0.01 for next direction; predictions on the test rows."""
    return _fit_classifier(spark, data_dir, GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=200, maxDepth=5, stepSize=0.01, lossType="logistic",
        seed=SEED))


def logistic_classifier(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Ridge logistic regression, 0.5|w|^2 + C * sum(log loss): coefficients and test accuracy."""
    _, data = standardized(standard_split(spark, data_dir), CLF_FEATURES)
    data = data.withColumn("label", F.col("target_movement").cast("double"))
    train = data.where(F.col("split") == "train")
    n = train.count()
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * n),
                               elasticNetParam=0.0, maxIter=1000, tol=1e-12, standardization=False,
                               fitIntercept=True).fit(train)
    acc = model.transform(data.where(F.col("split") == "test")).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    coef = [float(x) for x in model.coefficients] + [float(model.intercept)]
    return spark.createDataFrame([(t, v, float(acc)) for t, v in zip(CLF_FEATURES + ["intercept"], coef)],
                                 "term string, coefficient double, test_accuracy double")


def cross_val_scores(spark: SparkSession, data_dir: str, c: float = 1.0, k: int = 5) -> DataFrame:
    """Five-fold CV accuracy of scaler + logistic regression, the scaler refitted in every fold."""
    rows = splits.kfold(stored_feature_rows(spark, data_dir), KEY, k, SEED)
    rows = rows.select(*[F.col(name).cast("double") for name in CLF_FEATURES], "fold", F.col("target_movement").cast("double").alias("y")).persist()
    scalers = [PopulationScaler(inputCols=CLF_FEATURES).fit(rows.where(F.col("fold") != f)) for f in range(k)]
    scales = [(np.array(s.getOrDefault(s.means)), np.array(s.getOrDefault(s.scales))) for s in scalers]
    points = rows.select(F.array(*CLF_FEATURES).alias("x"), "y", F.col("fold").cast("int").alias("fold"))
    found = logistic_fold_accuracy(points, scales, fit_logistic_folds(points, scales, c))
    out = [(f, *found[f]) for f in range(k)]
    rows.unpersist()
    mean = sum(a for _, _, a in out) / len(out)
    return spark.createDataFrame([(f, n, a, mean) for f, n, a in out],
                                 "fold int, rows bigint, accuracy double, mean_accuracy double")


def _svc_search(spark: SparkSession, data_dir: str, candidates: list, folds: int) -> list[tuple]:
    """Candidates with their CV accuracy on stratified folds of the training rows; the best with its test accuracy."""
    _, data = standardized(standard_split(spark, data_dir), CLF_FEATURES)
    data = data.withColumn("label", F.col("target_movement").cast("double"))
    train = splits.kfold(data.where(F.col("split") == "train"), KEY, folds, SEED, label="target_movement")
    found = search_svc(train.select(*KEY, "features", "label", "fold"), candidates, folds, seed=SEED)
    accuracy = _accuracy(found.model, data.where(F.col("split") == "test"))
    return [(*x, score, x == found.best, accuracy if x == found.best else None) for x, score in found.scores.items()]


def linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVC with C chosen from {1, 10} by stratified 3-fold CV on the training rows."""
    cands = [(1.0, None, "linear"), (10.0, None, "linear")]
    rows = _remember(spark, data_dir, "linear_svc", lambda: _svc_search(spark, data_dir, cands, 3))
    return spark.createDataFrame([(c, *rest) for c, _, _, *rest in rows],
                                 "c double, cv_accuracy double, chosen boolean, test_accuracy double")


KERNEL_SVC_GRID = [(c, g, k) for c in (199.0, 200.0, 201.0) for g in (0.01, 0.1) for k in ("linear", "rbf")]


def kernel_svc_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final SVC search: C x gamma x kernel with stratified 5-fold CV, then the test accuracy."""
    rows = _remember(spark, data_dir, "kernel_svc_search", lambda: _svc_search(spark, data_dir, KERNEL_SVC_GRID, 5))
    return spark.createDataFrame(rows, "c double, gamma double, kernel string, cv_accuracy double, chosen boolean, "
                                       "test_accuracy double")


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of five next-close regressors on one split, ranked by test R^2."""
    _, data = standardized(standard_split(spark, data_dir), REG_FEATURES)
    data = data.persist()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    scored = {}
    beta, b0 = fit_least_squares(train, _z(REG_FEATURES), "target_close")
    scored["linear_regression"] = test.withColumn("prediction", linear_prediction(_z(REG_FEATURES), beta, b0))
    scored["tree_regressor"] = deep_tree_predictions(data, tree_regressor_estimator(), KEY)
    for name, est in (("forest_regressor", forest_regressor_estimator()),
                      ("kernel_regressor", kernel_regressor_estimator(kernel_gamma(data))),
                      ("boosted_regressor", boosted_regressor_estimator())):
        scored[name] = est.fit(train).transform(test)
    rows = []
    for name, s in scored.items():
        m = regression_metrics(s, "target_close", "prediction").collect()[0]
        rows.append((name, m["mae"], m["mse"], m["rmse"], m["r2"]))
    data.unpersist()
    ranked = sorted(rows, key=lambda r: -(r[4] if r[4] is not None else float("-inf")))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(ranked)],
                                 "model string, mae double, mse double, rmse double, r2 double, rank int")


# Forest search grid: trees x max depth x features per split x max leaves (None = unlimited).
FOREST_GRID = {"trees": [50, 100, 200], "max_depth": [None, 5, 10], "features_per_split": ["sqrt", "log2"],
               "max_leaves": [None, 5, 10]}
UNLIMITED_DEPTH = 30


def forest_depth(max_depth: int | None, max_leaves: int | None) -> int:
    """Spark forests have no leaf cap; a cap of L leaves is met through depth floor(log2 L)."""
    depth = UNLIMITED_DEPTH if max_depth is None else max_depth
    if max_leaves is not None:
        depth = min(depth, int(np.floor(np.log2(max_leaves))))
    return depth


def forest_grid_search(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated grid over random-forest direction classifiers; refit and save the best.

    Candidates that map to the same Spark forest (a leaf cap met through
    depth) are reported once.  One deep forest of 200 trees for each fold and
    choice of features per split stands for all candidates that have fewer or
    shallower trees (see ``models.forests``); these fits run concurrently.
    """
    rows = _remember(spark, data_dir, "forest_grid_search", lambda: _forest_search(spark, data_dir, folds))
    return spark.createDataFrame(rows, "trees int, max_depth int, features_per_split string, max_leaves int, "
                                       "cv_accuracy double, chosen boolean, test_accuracy double")


def _accuracy(model, rows: DataFrame) -> float:
    return float(model.transform(rows).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0])


def _forest_search(spark: SparkSession, data_dir: str, folds: int) -> list:
    """Rows of the forest search: one per distinct candidate."""
    from ohlcflow.models.persist import save_model
    from ohlcflow.session import output_dir
    _, data = standardized(standard_split(spark, data_dir), CLF_FEATURES)
    data = data.withColumn("label", F.col("target_movement").cast("double"))
    train = splits.kfold(data.where(F.col("split") == "train"), KEY, folds, SEED)
    train = train.select(*KEY, "features", "label", "fold").persist()
    grid = [(t, d, f, leaves) for t in FOREST_GRID["trees"] for d in FOREST_GRID["max_depth"]
            for f in FOREST_GRID["features_per_split"] for leaves in FOREST_GRID["max_leaves"]]
    distinct: dict = {}
    for cand in grid:
        distinct.setdefault((cand[2], forest_depth(cand[1], cand[3]), cand[0]), cand)

    def make(trees: int, depth: int, features: str) -> RandomForestClassifier:
        return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                                      featureSubsetStrategy=features, seed=SEED, cacheNodeIds=True)

    depths, most, work = sorted({key[1] for key in distinct}), max(FOREST_GRID["trees"]), output_dir(spark, data_dir, "forests", uuid4().hex)

    def grow(job: tuple[str, int]) -> ForestNodes:
        features, fold = job
        model = make(most, max(depths), features).fit(right_sized(train.where(F.col("fold") != fold), train_rows))
        return ForestNodes.of(spark, model, f"{work}/{features}-{fold}")

    train_rows = train.count()
    jobs = [(features, fold) for features in FOREST_GRID["features_per_split"] for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        forests = dict(zip(jobs, pool.map(grow, jobs)))
    found = nested_accuracy(train, forests, depths, FOREST_GRID["trees"])
    scores = {cand: found[key] for key, cand in distinct.items()}
    best = max(scores, key=lambda cand: scores[cand])  # the first, if several are equal
    model = make(best[0], forest_depth(best[1], best[3]), best[2]).fit(right_sized(train, train_rows))
    save_model(spark, PipelineModel([model]), output_dir(spark, data_dir, "models", "forest_search"),
               {"features": CLF_FEATURES, "candidate": list(best)}, overwrite=True)
    acc = _accuracy(model, data.where(F.col("split") == "test"))
    train.unpersist()
    return [(*cand, score, cand == best, acc if cand == best else None) for cand, score in scores.items()]


# ---------------------------------------------------------------- nearest neighbours

def _knn_inputs(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Standardized classifier features as arrays: training and test rows (time hold-out by default)."""
    _, data = standardized(time_split(spark, data_dir) if rows is None else rows, CLF_FEATURES)
    data = data.select(*KEY, "split", F.col("target_movement").cast("int").alias("target_movement"),
                       F.array(*_z(CLF_FEATURES)).alias("x"))
    train = data.where(F.col("split") == "train").select(*KEY, "x", F.col("target_movement").alias("label"))
    test = data.where(F.col("split") == "test").select(*KEY, "x", "target_movement")
    return train, test


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact k-nearest-neighbour direction vote for every test row against all training rows."""
    from ohlcflow.operators.neighbours import majority_vote, neighbours
    train, test = _knn_inputs(spark, data_dir)
    nb = neighbours(train, test, k, KEY)
    votes = majority_vote(nb, KEY, k)
    return test.join(votes, KEY, "left").select(*KEY, "target_movement",
                                                F.coalesce("predicted", F.lit(0)).cast("int").alias("predicted"))


def approx_knn_classifier(spark: SparkSession, data_dir: str, k: int = 5, probe: int = 8) -> DataFrame:
    """Approximate k-NN vote: only the ``probe`` nearest index cells of each test row are searched."""
    from ohlcflow.operators.neighbours import majority_vote, neighbours
    train, test = _knn_inputs(spark, data_dir)
    nb = neighbours(train, test, k, KEY, probe=probe)
    votes = majority_vote(nb, KEY, k)
    return test.join(votes, KEY, "left").select(*KEY, "target_movement",
                                                F.coalesce("predicted", F.lit(0)).cast("int").alias("predicted"))


def knn_sweep(spark: SparkSession, data_dir: str, max_k: int = 100, rows: DataFrame | None = None) -> DataFrame:
    """Test accuracy for every k = 1..100 from one exact 100-neighbour search; the smallest best k."""
    from ohlcflow.operators.neighbours import neighbours, sweep_accuracy
    train, test = _knn_inputs(spark, data_dir, rows)
    nb = neighbours(train, test, max_k, KEY)
    acc = sweep_accuracy(nb, test.select(*KEY, "target_movement"), KEY, max_k)
    ks = spark.range(1, max_k + 1).select(F.col("id").cast("int").alias("k"))
    acc = ks.join(acc, "k", "left")
    # one row per k (max_k rows): rank them to flag the smallest k with the best accuracy
    top = F.row_number().over(Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("k")))
    return acc.select(F.col("k").cast("int"), "accuracy", (top == 1).alias("best"))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard: hold-out accuracy of seven direction classifiers on one random split.

    Nearest neighbours use the best k of a 1..100 sweep on this split; the
    forest and both support-vector entries are the chosen models of their
    cross-validated searches.
    """
    from pyspark.ml.classification import NaiveBayes
    rows = standard_split(spark, data_dir)
    _, data = standardized(rows, CLF_FEATURES)
    data = data.withColumn("label", F.col("target_movement").cast("double")).persist()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")

    def chosen(job) -> float:
        return job(spark, data_dir).where("chosen").first()["test_accuracy"]

    jobs = {
        "forest_grid_search": lambda: chosen(forest_grid_search),
        "kernel_svc_search": lambda: chosen(kernel_svc_search),
        "linear_svc": lambda: chosen(linear_svc),
        "knn": lambda: knn_sweep(spark, data_dir, rows=rows).where("best").first()["accuracy"],
        "gaussian_nb": lambda: _accuracy(NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian").fit(train), test),
        "tree_classifier": lambda: deep_tree_predictions(data, tree_classifier_estimator(), KEY).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0],
        "logistic_classifier": lambda: logistic_classifier(spark, data_dir).first()["test_accuracy"],
    }
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        acc = dict(zip(jobs, pool.map(lambda job: float(job()), jobs.values())))
    data.unpersist()
    ranked = sorted(acc.items(), key=lambda kv: -kv[1])
    return spark.createDataFrame([(m, a, i + 1) for i, (m, a) in enumerate(ranked)],
                                 "model string, accuracy double, rank int")
