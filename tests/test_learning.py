"""Laws of the learning jobs: converged k-means, exact silhouette, scaling, PCA,
deterministic splits, metrics on made-up predictions and category naming."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dealerlake.learning import clustering as CU
from dealerlake.learning import features as FE
from dealerlake.learning import recommend as RC
from dealerlake.learning import tasks
from dealerlake.plans.warehouse import PERSON_KEY, built_warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return built_warehouse(spark, data_dir("sf0.001"))


def test_kmeans_centres_are_means_of_their_rows(spark, wh):
    cars = FE.car_features(wh.table("catalog_car"))
    model = CU.kmeans(cars, FE.CAR_FEATURES, 4)
    assigned = model.transform(CU.assemble(cars, FE.CAR_FEATURES)).select("cluster", *FE.CAR_FEATURES).toPandas()
    centers = np.array(model.clusterCenters())
    x = np.nan_to_num(assigned[FE.CAR_FEATURES].to_numpy(float))  # unknown features count as 0
    nearest = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == assigned["cluster"].to_numpy()).all()
    for k in range(len(centers)):
        members = x[nearest == k]
        if len(members):
            assert np.allclose(members.mean(axis=0), centers[k], rtol=1e-6, atol=1e-6)
    inertia = ((x - centers[nearest]) ** 2).sum()
    assert CU.inertia(cars, FE.CAR_FEATURES, model.clusterCenters()) == pytest.approx(inertia, rel=1e-6)


def test_cluster_cars_numbered_by_mean_price(spark, wh):
    clustered = CU.cluster_cars(FE.car_features(wh.table("catalog_car")), FE.CAR_FEATURES, 6)
    prices = clustered.groupBy("category_id").agg(F.avg("f_price").alias("p")).orderBy("category_id").collect()
    assert [r["category_id"] for r in prices] == list(range(6))
    assert [r["p"] for r in prices] == sorted(r["p"] for r in prices)


def test_silhouette_matches_exact_computation(spark, wh):
    rows = RC.cluster_customers(wh).select("segment", *FE.PERSON_FEATURES).toPandas()
    x = rows[FE.PERSON_FEATURES].to_numpy()
    lab = rows["segment"].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s[i] = (b - a) / max(a, b)
    got = CU.silhouette(spark.createDataFrame(rows), FE.PERSON_FEATURES, "segment").first()["silhouette"]
    assert got == pytest.approx(s.mean(), abs=1e-9)


def test_silhouette_does_not_depend_on_where_zero_is(spark):
    near = [(0.0, 0), (1.0, 0), (10.0, 1), (12.0, 1)]
    score = lambda shift: CU.silhouette(spark.createDataFrame([(x + shift, s) for x, s in near], "x double, s int"), ["x"], "s").first()["silhouette"]
    assert score(0.0) == pytest.approx(score(1e9), abs=1e-9)


def test_sampled_silhouette_is_close(spark, wh):
    rows = RC.cluster_customers(wh).select("segment", *FE.PERSON_FEATURES)
    exact = CU.silhouette(rows, FE.PERSON_FEATURES, "segment").first()["silhouette"]
    sampled = CU.silhouette(rows, FE.PERSON_FEATURES, "segment", sample_per_cluster=200).first()["silhouette"]
    assert abs(exact - sampled) < 0.01


def test_split_is_deterministic_and_near_twenty_percent(spark):
    df = spark.range(20000).select(
        (F.col("id") % 83).cast("int").alias("age"), F.lit("M").alias("gender"), (F.col("id") / 7).cast("decimal(18,2)").alias("debt_rate"),
        F.lit("single").alias("marital_status"), (F.col("id") % 5).cast("int").alias("dependent_children"),
        (F.col("id") % 2 == 0).alias("has_second_car"))
    a = FE.train_test_split(df, PERSON_KEY)
    b = FE.train_test_split(df.repartition(7), PERSON_KEY)
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("split") == "test").count() / 20000
    assert abs(share - 0.2) < 0.01


def test_standard_scale_law(spark, wh):
    scaled = tasks.standard_scale(spark, data_dir("sf0.001"))
    for c in [c.replace("f_", "s_", 1) for c in FE.PERSON_FEATURES]:
        m, v = scaled.agg(F.avg(c), F.var_pop(c)).first()
        assert abs(m) < 1e-9
        assert v == pytest.approx(1.0, abs=1e-9) or v == pytest.approx(0.0, abs=1e-12)


def test_pca_components_are_uncorrelated_with_top_eigenvalues(spark):
    folder = data_dir("sf0.001")
    pcs = tasks.pca_project(spark, folder).select("pc1", "pc2", "pc3").toPandas().to_numpy()
    scaled = tasks.standard_scale(spark, folder).select(*[c.replace("f_", "s_", 1) for c in FE.PERSON_FEATURES]).toPandas().to_numpy()
    eig = np.sort(np.linalg.eigvalsh(np.cov(scaled.T, bias=True)))[::-1][:3]
    cov = np.cov(pcs.T, bias=True)
    assert np.allclose(np.diag(cov), eig, rtol=1e-6)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0.0, atol=1e-6)


def test_category_names_follow_rule_order(spark):
    # Made-up category profiles for the test.
    rows = [(0, 80.0, 12000.0, 9, 1, 0, 0), (1, 120.0, 20000.0, 2, 5, 1, 0), (2, 150.0, 26000.0, 0, 3, 4, 1),
            (3, 200.0, 35000.0, 0, 1, 3, 6), (4, 260.0, 50000.0, 0, 0, 2, 2), (5, 320.0, 70000.0, 0, 0, 1, 3)]
    profile = spark.createDataFrame(rows, "category_id int, avg_power double, avg_price double, n_short long, n_medium long, n_long long, n_very_long long")
    names = {r["category_id"]: r["name"] for r in CU.name_categories(profile).collect()}
    assert names[1] == "economic" and names[4] == "sport" and names[5] == "luxury" and names[0] == "standard"
    assert names[3] == "family" and names[2] == "city"
    assert sorted(names.values()) == sorted(["economic", "sport", "luxury", "standard", "family", "city"])


def test_model_frequency_index_ranks(spark):
    codes = tasks.model_frequency_index(spark, data_dir("sf0.001")).orderBy("code").collect()
    assert [r["code"] for r in codes] == list(range(len(codes)))
    keys = [(-r["registrations"], r["label"]) for r in codes]
    assert keys == sorted(keys)


def test_mean_shift_modes_are_window_means(spark, wh):
    feats = RC.feature_rows(wh).select(*PERSON_KEY, *FE.PERSON_FEATURES)
    assigned, modes, h = CU.mean_shift(feats, FE.PERSON_FEATURES)
    x = feats.select(*FE.PERSON_FEATURES).toPandas().to_numpy()
    for m in modes:
        inside = np.sqrt(((x - m) ** 2).sum(axis=1)) <= h
        assert np.allclose(x[inside].mean(axis=0), m, atol=1e-6 * max(1.0, np.abs(m).max()))
    assert set(r["mode"] for r in assigned.select("mode").distinct().collect()) <= set(range(len(modes)))


def test_rows_with_unknown_features_are_clustered_too(spark):
    rows = [(i, float(i % 2) if i % 5 else None, float(i)) for i in range(40)]
    cars = spark.createDataFrame(rows, "id int, f_used double, f_price double")
    assert CU.cluster_cars(cars, ["f_used", "f_price"], k=3).where("category_id is not null").count() == len(rows)
    elbow = {r.k: r.inertia for r in CU.kmeans_elbow(cars, ["f_used", "f_price"], ks=(3, 6)).collect()}
    assert elbow[3] > elbow[6] > 0


def test_kernel_machines_learn_what_no_line_can_part(spark):
    import numpy as np

    from dealerlake.learning import kernel_machine as KM

    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 2))
    rows = [(float(a), float(b), float(a * b > 0), 1.0, k % 3) for k, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, label_idx double, weight double, fold int").repartition(4).cache()
    maps = [KM.feature_map("rbf", 0.5, 2), KM.feature_map("poly", 0.5, 2)]
    weights = KM.fit(df, ["a", "b"], maps, [KM.Problem(m, 50.0, f, k) for m in (0, 1) for f in range(3) for k in (0, 1)])
    accuracy = KM.held_out_accuracy(df, ["a", "b"], maps, weights)
    assert accuracy[0, 50.0] > 0.9 > accuracy[1, 50.0]  # an odd function can't tell a·b from its sign
    cubic = maps[1](x)[:, :-1]
    assert np.allclose(cubic @ cubic.T, (0.5 * x @ x.T) ** 3)


def test_every_prospect_is_scored_with_a_car_and_a_category_of_the_warehouse(spark, wh):
    scored = RC.scored(wh)
    found = scored.table("prospect_prediction").collect()
    prospects = FE.prospect_features(scored.table("customer_marketing"))
    assert sorted(r.customer_marketing_id for r in found) == sorted(r.id for r in prospects.select("id").collect())
    assert {r.catalog_car_id for r in found} <= {r.id for r in scored.table("catalog_car").collect()}
    assert {r.catalog_car_category_id for r in found} <= {r.id for r in scored.table("catalog_car_category").collect()}


def test_mixture_classifies_test_rows_by_training_labels(spark, wh):
    rows = RC.bayesian_mixture(wh).toPandas()
    labels = {r["label"] for r in RC.CL.labelled(RC.split_rows(wh), "category").where("split = 'train'").select("label").distinct().collect()}
    assert len(rows) == RC.CL.labelled(RC.split_rows(wh), "category").where("split = 'test'").count() > 0
    assert set(rows["prediction"]) <= labels and rows["component"].between(0, 9).all()
    assert (rows.groupby("component")["prediction"].nunique() == 1).all()
