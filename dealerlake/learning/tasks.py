"""Entry points of the learning jobs, each taking ``(spark, source_dir)``.

They run on the warehouse loaded from ``source_dir`` (see ``dealerlake.jobs``);
models and derived tables are kept in layers of that warehouse and reused.
Targets default to the car category; the car-model target is a parameter of
the functions in :mod:`dealerlake.learning.recommend`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.learning import clustering as CU
from dealerlake.learning import features as FE
from dealerlake.learning import recommend as RC
from dealerlake.plans import cleaning as cl
from dealerlake.plans import views as V
from dealerlake.plans.warehouse import CAR_KEY, PERSON_KEY, built_warehouse
from dealerlake.sources.raw import read_table

PREDICTION_OUT = [*PERSON_KEY, "label", "prediction"]


def _wh(spark: SparkSession, source_dir: str):
    return built_warehouse(spark, source_dir)


def car_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.car_features(_wh(spark, source_dir).table("catalog_car")).drop("id")


def kmeans_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.kmeans_elbow(FE.car_features(_wh(spark, source_dir).table("catalog_car")), FE.CAR_FEATURES)


def cluster_cars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each car's stored category (k-means, 6 clusters, numbered by mean price)."""
    return RC.categorized(_wh(spark, source_dir)).table("catalog_car").select(*CAR_KEY, "category_id")


def category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.category_profile(RC.categorized(_wh(spark, source_dir)).table("catalog_car"))


def name_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = RC.categorized(_wh(spark, source_dir)).table("catalog_car_category")
    return cat.select(F.col("id").alias("category_id"), "name")


def view_cars(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.view_cars(RC.categorized(_wh(spark, source_dir)))


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.feature_rows(_wh(spark, source_dir))


def prospect_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.prospect_features(_wh(spark, source_dir).table("customer_marketing"))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.split_rows(_wh(spark, source_dir)).select(*PERSON_KEY, "split")


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = RC.feature_rows(_wh(spark, source_dir))
    scaled = FE.standard_scale(rows, FE.PERSON_FEATURES)
    return scaled.select(*PERSON_KEY, *[c.replace("f_", "s_", 1) for c in FE.PERSON_FEATURES])


def pca_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled customer features projected on their three principal components."""
    from pyspark.ml.feature import PCA, VectorAssembler

    scaled = standard_scale(spark, source_dir)
    cols = [c.replace("f_", "s_", 1) for c in FE.PERSON_FEATURES]
    vec = VectorAssembler(inputCols=cols, outputCol="sv").transform(scaled)
    model = PCA(k=3, inputCol="sv", outputCol="pcs").fit(vec)
    out = CU.vector_column_to_doubles(model.transform(vec), "pcs", ["pc1", "pc2", "pc3"])
    return out.select(*PERSON_KEY, "pc1", "pc2", "pc3")


def model_frequency_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.model_frequency_index(cl.clean_registrations(read_table(spark, source_dir, "registration_file_rows")))


def random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.random_forest(_wh(spark, source_dir), "category").select(*PREDICTION_OUT)


def tune_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.tune_random_forest(_wh(spark, source_dir), "category")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.feature_importance(_wh(spark, source_dir), "category")


def mlp_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.mlp_classifier(_wh(spark, source_dir), "category").select(*PREDICTION_OUT)


def kernel_svm(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.kernel_svm(_wh(spark, source_dir), "category").select(*PREDICTION_OUT)


def gradient_boosting(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.gradient_boosting(_wh(spark, source_dir), "category").select(*PREDICTION_OUT)


def extra_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.extra_trees(_wh(spark, source_dir), "category").select(*PREDICTION_OUT)


def stacking(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.stacking(_wh(spark, source_dir), "category").select(*PREDICTION_OUT)


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.classification_report(_wh(spark, source_dir), "category")


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.regression_metrics(_wh(spark, source_dir))


def score_prospects(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = RC.scored(_wh(spark, source_dir))
    return scored.table("prospect_prediction").select(
        F.col("customer_marketing_id").alias("id"), "catalog_car_id", "catalog_car_category_id")


def view_prospects(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.view_prospects(RC.scored(_wh(spark, source_dir)))


def cluster_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.cluster_customers(_wh(spark, source_dir)).select(*PERSON_KEY, "segment")


def silhouette(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.silhouette(_wh(spark, source_dir))


def bayesian_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.bayesian_mixture(_wh(spark, source_dir), "category")


def mean_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.mean_shift(_wh(spark, source_dir))


def spectral_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.spectral_forest(_wh(spark, source_dir), "category")
