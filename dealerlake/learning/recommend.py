"""The learning pipeline over the warehouse: categories, features, models, scores.

Each step writes into a layer of the warehouse (see ``Warehouse.layer``) and
is skipped when its layer is already complete, so a model trained once is
reused by later steps until the inputs change (a new warehouse).
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import columns as fn
from dealerlake.learning import boosting as BO
from dealerlake.learning import classifiers as CL
from dealerlake.learning import clustering as CU
from dealerlake.learning import forest_search as FS
from dealerlake.learning import forests as FO
from dealerlake.learning import kernel_machine as KM
from dealerlake.learning import mixture
from dealerlake.learning.features import (
    CAR_FEATURES, PERSON_FEATURES, car_features, customer_features, prospect_features, scaling_stats, standard_scale,
    train_test_split,
)
from dealerlake.operators import keys as K
from dealerlake.operators.changes import key_text
from dealerlake.plans import views as V
from dealerlake.plans.warehouse import CAR_KEY, PERSON_KEY, SCHEMAS, Warehouse
from dealerlake.storage import TableStore

log = logging.getLogger(__name__)

#: Labels of a report that are logged, the most frequent ones.
REPORTED = 30
SCALED_FEATURES = [c.replace("f_", "s_", 1) for c in PERSON_FEATURES]


def categorized(wh: Warehouse, k: int = 6, seed: int = 42) -> Warehouse:
    """Cluster the cars into k categories, name them, and store both (categories first)."""
    layer = wh.layer("categorized")
    if layer.done("cluster_cars"):
        return layer
    cars = wh.table("catalog_car")
    clustered = CU.cluster_cars(car_features(cars), CAR_FEATURES, k, seed)
    patch = clustered.select("id", "category_id")
    with_cat = K.update_by_key(cars, patch, ["id"], ["category_id"])
    names = CU.name_categories(CU.category_profile(with_cat))
    version = layer.store.next_version(["catalog_car_category", "catalog_car"])
    layer.write("catalog_car_category", names.select(F.col("category_id").alias("id"), "name"), version)
    layer.write("catalog_car", with_cat, version)
    layer.mark_done("cluster_cars")
    return layer


def feature_rows(wh: Warehouse) -> DataFrame:
    """Customer features of the categorized warehouse, saved once and reused; also
    exported as CSV with a header."""
    cat = categorized(wh)
    store = cat.store
    if not store.has("customer_features"):
        rows = customer_features(V.view_customers(cat))
        saved = store.write("customer_features", rows)
        saved.write.mode("overwrite").option("header", True).csv(f"{store.root}/exports/customer_features")
    return store.read("customer_features")


def split_rows(wh: Warehouse) -> DataFrame:
    return train_test_split(feature_rows(wh), PERSON_KEY)


def model_path(wh: Warehouse, name: str) -> str:
    return f"{categorized(wh).store.root}/_models/{name}"


def _saved(wh: Warehouse, name: str) -> PipelineModel | None:
    from dealerlake.storage import exists

    path = model_path(wh, name)
    return PipelineModel.load(path) if exists(wh.spark, f"{path}/metadata") else None


def train_classifier(wh: Warehouse, name: str, target: str, stages_for) -> tuple[PipelineModel, DataFrame]:
    """Fit (or reuse) a classifier on the training rows; returns it and its test predictions."""
    rows = CL.labelled(split_rows(wh), target)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    key = f"{name}_{target}"
    model = _saved(wh, key)
    if model is None:
        model = CL.fit(train, stages_for(train))
        model.write().overwrite().save(model_path(wh, key))
        model = PipelineModel.load(model_path(wh, key))
    predictions = CL.predict(model, test)
    log.info("%s accuracy on test rows: %.4f", key, CL.accuracy(predictions))
    return model, predictions


#: Fully grown trees as the two forest recommenders grow them.
FORESTS = {"random_forest": FO.Growth(), "extra_trees": FO.Growth(random_thresholds=True, bootstrap=False)}


def forest(wh: Warehouse, name: str, target: str) -> DataFrame:
    """A forest of FORESTS fitted to the training rows, saved as a table of nodes and reused."""
    store = TableStore(wh.spark, model_path(wh, f"{name}_{target}"))
    if not store.has("forest"):
        train = CL.labelled(split_rows(wh), target).where(F.col("split") == "train")
        FO.fit(train, PERSON_FEATURES, FORESTS[name], store, "forest")
    return store.read("forest")


def _forest_predictions(wh: Warehouse, name: str, target: str) -> DataFrame:
    """Person key, label and prediction of the test rows; saved, and logged with the report for every label."""
    store = TableStore(wh.spark, model_path(wh, f"{name}_{target}"))
    if not store.has("predictions"):
        test = CL.labelled(split_rows(wh), target).where(F.col("split") == "test").withColumn("_k", key_text(PERSON_KEY))
        predicted = FO.predict(forest(wh, name, target), test, ["_k"], PERSON_FEATURES)
        found = store.write("predictions", test.join(predicted, "_k").select(*PERSON_KEY, "label", "prediction"))
        log.info("%s, %s: accuracy on test rows %.4f", name, target, CL.accuracy(found))
        for row in CL.classification_report(found).orderBy(F.desc("support")).limit(REPORTED).collect():
            log.info("%-30s precision %.3f, recall %.3f, F1 %.3f, support %d", *(row[c] for c in ("class", "precision", "recall", "f1", "support")))
    return store.read("predictions")


def random_forest(wh: Warehouse, target: str = "category") -> DataFrame:
    return _forest_predictions(wh, "random_forest", target)


def extra_trees(wh: Warehouse, target: str = "category") -> DataFrame:
    return _forest_predictions(wh, "extra_trees", target)


def gradient_boosting(wh: Warehouse, target: str = "category") -> DataFrame:
    _, predictions = train_classifier(wh, "gradient_boosting", target, lambda train: [CL.gradient_boosting()])
    return predictions


def mlp_classifier(wh: Warehouse, target: str = "category") -> DataFrame:
    _, predictions = train_classifier(wh, "mlp", target, lambda train: CL.mlp(train))
    return predictions


# --- model search ---------------------------------------------------------------------------

def _in_parallel(fn, items, workers: int = 4) -> list:
    """Run independent model fits as concurrent Spark jobs (the grid points of a search)."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def _cv_accuracy(folds: DataFrame, k: int, stages_for) -> float:
    scores = []
    for f in range(k):
        train = folds.where(F.col("fold") != f)
        held = folds.where(F.col("fold") == f)
        model = CL.fit(train, stages_for(train))
        scores.append(CL.accuracy(CL.predict(model, held)))
    return sum(scores) / len(scores)


TREE_GRID = [(t, d, m) for t in (50, 100, 150) for d in (None, 10, 20) for m in (1, 2, 4)]


def tune_random_forest(wh: Warehouse, target: str = "category", grid=TREE_GRID, folds: int = 3) -> DataFrame:
    """3-fold stratified search over trees, depth and leaf size; refit and save the best."""
    layer = categorized(wh)
    name = f"tuning_random_forest_{target}"
    if layer.store.has(name):
        return layer.store.read(name)
    rows = CL.labelled(split_rows(wh), target)
    train = CL.stratified_folds(rows.where(F.col("split") == "train"), folds).persist()
    train.count()

    counts, depths = {t for t, _, _ in grid}, {d or CL.MAX_DEPTH for _, d, _ in grid}

    def fit_and_score(leaf_and_fold):
        leaf, fold = leaf_and_fold
        model = CL.fit(train.where(F.col("fold") != fold), [CL.random_forest(max(counts), max(depths), leaf)])
        path = model_path(wh, f"{name}_leaf{leaf}_fold{fold}")
        model.write().overwrite().save(path)
        nodes = wh.spark.read.parquet(f"{path}/stages/2_*/data")
        return FS.accuracies(nodes, model.stages[0].labels, train.where(F.col("fold") == fold), PERSON_FEATURES, counts, depths)

    leaves = sorted({m for _, _, m in grid})
    fits = [(m, f) for m in leaves for f in range(folds)]
    shares = dict(zip(fits, _in_parallel(fit_and_score, fits)))
    results = [(t, d, m, sum(shares[m, f][t, d or CL.MAX_DEPTH] for f in range(folds)) / folds) for t, d, m in grid]
    best = max(results, key=lambda r: (r[3], -r[0]))
    model = CL.fit(train.drop("fold"), [CL.random_forest(num_trees=best[0], max_depth=best[1] or CL.MAX_DEPTH, min_leaf=best[2])])
    model.write().overwrite().save(model_path(wh, f"tuned_random_forest_{target}"))
    train.unpersist()
    table = wh.spark.createDataFrame(
        [(t, d, m, a, (t, d, m) == best[:3]) for t, d, m, a in results],
        "num_trees int, max_depth int, min_leaf int, cv_accuracy double, best boolean",
    )
    return layer.store.write(name, table)


def feature_importance(wh: Warehouse, target: str = "category", top: int = 5) -> DataFrame:
    """The most important features of the tuned forest (importances sum to 1)."""
    tune_random_forest(wh, target)
    model = PipelineModel.load(model_path(wh, f"tuned_random_forest_{target}"))
    forest = model.stages[2]
    values = forest.featureImportances.toArray().tolist()
    rows = sorted(zip(PERSON_FEATURES, values), key=lambda r: (-r[1], r[0]))[:top]
    return wh.spark.createDataFrame([(f, float(v)) for f, v in rows], "feature string, importance double")


def kernel_svm(wh: Warehouse, target: str = "category", costs=(50.0, 100.0, 150.0), gammas=(0.01, 0.1, "scale"),
               kernels=("rbf", "poly"), folds: int = 3) -> DataFrame:
    """Class-balanced kernel classifier chosen by 3-fold accuracy (see ``kernel_machine``)."""
    from dealerlake.storage import exists

    rows = CL.labelled(split_rows(wh), target)
    path = model_path(wh, f"kernel_svm_{target}")
    if not exists(wh.spark, f"{path}/_SUCCESS"):
        _train_kernel_svm(rows.where(F.col("split") == "train"), costs, gammas, kernels, folds).write.mode("overwrite").parquet(path)
    model = wh.spark.read.parquet(path).orderBy("label").collect()  # one row per label
    stats = {c: (m, s) for c, m, s in zip(PERSON_FEATURES, model[0].means, model[0].deviations)}
    test = standard_scale(rows.where(F.col("split") == "test"), PERSON_FEATURES, stats)
    mapped = KM.feature_map(model[0].kernel, model[0].gamma, len(PERSON_FEATURES))
    predicted = KM.predicted_label([F.col(c) for c in SCALED_FEATURES], mapped, np.array([r.weights for r in model]), [r.label for r in model])
    return test.select(*PERSON_KEY, "label", predicted.alias("prediction"))


def _train_kernel_svm(train: DataFrame, costs, gammas, kernels, folds: int) -> DataFrame:
    """The setting with the best cross-validated accuracy, fitted on all rows: one row per label."""
    stats = scaling_stats(train, PERSON_FEATURES)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc").fit(train)
    rows = standard_scale(indexer.transform(CL.class_weights(train)), PERSON_FEATURES, stats)
    rows = CL.stratified_folds(rows, folds).select(*SCALED_FEATURES, "label_idx", "weight", "fold").persist()
    by_variance = 1.0 / len(PERSON_FEATURES)  # standardised features have variance 1
    settings = [(k, by_variance if g == "scale" else float(g)) for k in kernels for g in gammas]
    maps = [KM.feature_map(*s, len(PERSON_FEATURES)) for s in settings]
    labels = range(len(indexer.labels))
    searched = KM.fit(rows, SCALED_FEATURES, maps, [
        KM.Problem(m, c, f, k) for m in range(len(maps)) for c in costs for f in range(folds) for k in labels])
    accuracy = KM.held_out_accuracy(rows, SCALED_FEATURES, maps, searched)
    best, cost = max(accuracy, key=accuracy.get)
    log.info("kernel %s, gamma %.3f, cost %.0f: accuracy %.4f over %d folds", *settings[best], cost, accuracy[best, cost], folds)
    final = KM.fit(rows, SCALED_FEATURES, maps, [KM.Problem(best, cost, -1, k) for k in labels])
    rows.unpersist()
    means, deviations = zip(*((float(m), float(s)) for m, s in (stats[c] for c in PERSON_FEATURES)))
    return train.sparkSession.createDataFrame(
        [(*settings[best], cost, list(means), list(deviations), indexer.labels[p.label], w.tolist()) for p, w in final.items()],
        "kernel string, gamma double, cost double, means array<double>, deviations array<double>, label string, weights array<double>")


def stacking(wh: Warehouse, target: str = "category", folds: int = 3) -> DataFrame:
    """Out-of-fold class scores of a forest, boosting and extra trees feed a 50-tree forest.

    The two forests fitted on all training rows are those of ``random_forest`` and ``extra_trees``; boosting
    fits all folds and all rows together. The final forest and everything it needs are saved and reused.
    """
    store = TableStore(wh.spark, model_path(wh, f"stacking_{target}"))
    rows = CL.labelled(split_rows(wh), target).withColumn("_k", key_text(PERSON_KEY)).select("_k", *PERSON_KEY, *PERSON_FEATURES, "label", "split")
    if not store.has("stacked"):
        train = store.write("train", CL.stratified_folds(rows.where(F.col("split") == "train"), folds))
        names = [f"{name}_{f}" for name in FORESTS for f in range(folds)]
        kept_out = lambda n: FO.fit(train.where(F.col("fold") != int(n[-1])), PERSON_FEATURES, FORESTS[n[:-2]], store, n)
        fits = [lambda n=n: kept_out(n) for n in names] + [lambda: BO.fit(train, PERSON_FEATURES, folds, store, "boosting")]
        fits += [lambda n=n: forest(wh, n, target) for n in FORESTS]
        _in_parallel(lambda fit: fit(), fits)
        scores = []
        for f in range(folds):
            out = train.where(F.col("fold") == f)
            scores += [_side_by_side(out, {n: store.read(f"{n}_{f}") for n in FORESTS}, store.read("boosting"), f)]
        scores = store.write("scores", reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scores).na.fill(0.0))
        columns = sorted(c for c in scores.columns if c.startswith("s_"))
        FO.fit(scores.join(train.select("_k", "label"), "_k"), columns, FO.Growth(trees=50), store, "stacked")
    columns = sorted(c for c in store.read("scores").columns if c.startswith("s_"))
    test = rows.where(F.col("split") == "test")
    scores = _side_by_side(test, {n: forest(wh, n, target) for n in FORESTS}, store.read("boosting"), folds)
    scores = scores.select("_k", *(F.coalesce(c, F.lit(0.0)).alias(c) if c in scores.columns else F.lit(0.0).alias(c) for c in columns))
    return FO.predict(store.read("stacked"), scores, ["_k"], columns).join(test, "_k").select(*PERSON_KEY, "label", "prediction")


def _side_by_side(rows: DataFrame, forests: dict[str, DataFrame], boosted: DataFrame, part: int) -> DataFrame:
    """A column for each model and label with the model's score for it, by ``_k``."""
    found = [FO.label_shares(nodes, rows, ["_k"], PERSON_FEATURES).withColumn("model", F.lit(name)) for name, nodes in forests.items()]
    found.append(BO.label_shares(boosted, rows, "_k", PERSON_FEATURES, part).withColumn("model", F.lit("boosting")))
    labels = sorted(r[0] for r in boosted.select("label").distinct().collect())
    names = {(model, label): f"s_{model}_{n:05d}" for model in (*forests, "boosting") for n, label in enumerate(labels)}
    scores = reduce(DataFrame.unionByName, found)
    return scores.groupBy("_k").agg(*(
        F.coalesce(F.max(F.when((F.col("model") == m) & (F.col("label") == l), F.col("share"))), F.lit(0.0)).alias(c) for (m, l), c in names.items()))


def classification_report(wh: Warehouse, target: str = "category") -> DataFrame:
    return CL.classification_report(random_forest(wh, target))


def regression_metrics(wh: Warehouse) -> DataFrame:
    """A 100-tree forest regressor predicting the owned car's price, scored on test rows."""
    cat = categorized(wh)
    priced = V.view_customers(cat).select(key_text(PERSON_KEY).alias("_k"), F.col("car.price").cast("double").alias("label"))
    rows = split_rows(wh).withColumn("_k", key_text(PERSON_KEY)).join(priced.where("label is not null"), "_k")  # a part of the key may be null
    store = TableStore(wh.spark, model_path(wh, "price_forest"))
    if not store.has("forest"):
        train = rows.where(F.col("split") == "train").withColumn("label", F.col("label").cast("string"))
        FO.fit(train, PERSON_FEATURES, FO.Growth(numeric=True), store, "forest")
    test = rows.where(F.col("split") == "test")
    predicted = FO.estimate(store.read("forest"), test, ["_k"], PERSON_FEATURES)
    return CL.regression_metrics(test.select("_k", "label").join(predicted, "_k"))


# --- clustering of customers ------------------------------------------------------------------

def cluster_customers(wh: Warehouse) -> DataFrame:
    return CU.cluster_customers(feature_rows(wh), PERSON_FEATURES)


def silhouette(wh: Warehouse) -> DataFrame:
    return CU.silhouette(cluster_customers(wh), PERSON_FEATURES, "segment")


def bayesian_mixture(wh: Warehouse, target: str = "category", k: int = 10) -> DataFrame:
    """Components of a variational mixture mapped to their majority training label, used as a classifier."""
    rows = CL.labelled(split_rows(wh), target)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = mixture.fit(train, PERSON_FEATURES, k)
    assigned = model.assign(train)
    votes = assigned.groupBy("component", "label").agg(F.count(F.lit(1)).alias("n"))
    majority = votes.groupBy("component").agg(F.max_by("label", F.struct(F.col("n"), F.col("label"))).alias("prediction"))
    scored = model.assign(test).join(majority, "component", "left")
    fallback = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "label").first()["label"]
    return scored.select(*PERSON_KEY, "component", "label",
                         F.coalesce("prediction", F.lit(fallback)).alias("prediction"))


def mean_shift(wh: Warehouse) -> DataFrame:
    assigned, _, _ = CU.mean_shift(feature_rows(wh).select(*PERSON_KEY, *PERSON_FEATURES), PERSON_FEATURES)
    return assigned.select(*PERSON_KEY, "mode")


def spectral_forest(wh: Warehouse, target: str = "category", clusters: int = 13, folds: int = 4) -> DataFrame:
    """Scaled, PCA-reduced features, a landmark spectral embedding, k-means into
    ``clusters`` clusters, then a forest on the cluster id tuned by 4-fold accuracy."""
    from pyspark.ml.feature import PCA, VectorAssembler

    from dealerlake.learning.features import scaling_stats, standard_scale

    rows = CL.labelled(split_rows(wh), target)
    train = rows.where(F.col("split") == "train")
    stats = scaling_stats(train, PERSON_FEATURES)
    scaled_cols = [c.replace("f_", "s_", 1) for c in PERSON_FEATURES]
    scaled = standard_scale(rows, PERSON_FEATURES, stats)
    pca = PCA(k=3, inputCol="sv", outputCol="pcs").fit(
        VectorAssembler(inputCols=scaled_cols, outputCol="sv").transform(scaled.where(F.col("split") == "train")))
    projected = pca.transform(VectorAssembler(inputCols=scaled_cols, outputCol="sv").transform(scaled))
    projected = CU.vector_column_to_doubles(projected, "pcs", ["pc1", "pc2", "pc3"]).drop("sv", "pcs")
    keep = projected.select(*PERSON_KEY, "label", "split", "pc1", "pc2", "pc3")
    embedded = CU.spectral_embedding(keep, ["pc1", "pc2", "pc3"], dims=clusters)
    ecols = [c for c in embedded.columns if c.startswith("e") and c[1:].isdigit()]
    km = CU.kmeans(embedded.where(F.col("split") == "train"), ecols, clusters)
    clustered = km.transform(CU.assemble(embedded, ecols)).drop("features").withColumn("cluster_f", F.col("cluster").cast("double"))
    cv_rows = CL.stratified_folds(clustered.where(F.col("split") == "train"), folds).persist()
    cv_rows.count()
    points = [(trees, depth) for trees in (100, 200, 300) for depth in (10, 20, 30)]
    accs = _in_parallel(lambda p: _cv_accuracy_features(cv_rows, folds, *p), points)
    best = max(zip(points, accs), key=lambda pa: (pa[1], -pa[0][0], -pa[0][1]))[0]
    cv_rows.unpersist()
    model = CL.fit(clustered.where(F.col("split") == "train"), [CL.random_forest(num_trees=best[0], max_depth=best[1])], features=["cluster_f"])
    test = clustered.where(F.col("split") == "test")
    out = model.transform(test).select(*PERSON_KEY, F.col("cluster").cast("int").alias("cluster"), "label", F.col("predicted").alias("prediction"))
    return out


def _cv_accuracy_features(folds_df: DataFrame, k: int, trees: int, depth: int) -> float:
    scores = []
    for f in range(k):
        train = folds_df.where(F.col("fold") != f)
        held = folds_df.where(F.col("fold") == f)
        model = CL.fit(train, [CL.random_forest(num_trees=trees, max_depth=depth)], features=["cluster_f"])
        scores.append(CL.accuracy(CL.predict(model, held)))
    return sum(scores) / len(scores)


# --- scoring prospects ----------------------------------------------------------------------

def scored(wh: Warehouse) -> Warehouse:
    """Predict a car model and a category for every prospect and upsert the predictions."""
    cat = categorized(wh)
    layer = cat.layer("scored")
    if layer.done("score_prospects"):
        return layer
    prospects = prospect_features(cat.table("customer_marketing"))
    best = lambda target, name: FO.predict(forest(wh, "random_forest", target), prospects, ["id"], PERSON_FEATURES).withColumnRenamed("prediction", name)
    by_model, by_cat = best("carmodel", "_model"), best("category", "_cat")
    cars = cat.table("catalog_car").groupBy(fn.concat_label("brand", "name").alias("_model")).agg(F.min("id").alias("catalog_car_id"))
    pred = by_model.join(cars, "_model", "left").join(by_cat, "id").select(
        F.col("id").alias("customer_marketing_id"),
        F.col("_cat").cast("int").alias("catalog_car_category_id"),
        "catalog_car_id",
    )
    current = cat.table("prospect_prediction")
    merged = K.merge_latest(current, pred.withColumn("_first", F.lit(0)), ["customer_marketing_id"],
                            ["catalog_car_category_id", "catalog_car_id"])
    saved = layer.write("prospect_prediction", merged, layer.store.next_version(["prospect_prediction"]))
    saved.write.mode("overwrite").option("header", True).csv(f"{layer.store.root}/exports/prospect_prediction")
    layer.mark_done("score_prospects")
    return layer
