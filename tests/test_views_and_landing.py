"""Views, pages, JSON folding and landing: round trips and laws on the test tables."""

import json

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from dealerlake import jobs
from dealerlake.plans import views as V
from dealerlake.plans.warehouse import built_warehouse


def test_paginate_matches_slice_of_ordered_view(spark):
    folder = data_dir("sf0.01")
    wh = built_warehouse(spark, folder)
    rows = [tuple(r) for r in wh.table("brand_co2_emissions").collect()]
    rows.sort(key=lambda r: (r[0].encode(), r[1].encode()))
    for page, size in [(1, 10), (2, 10), (4, 10), (1, 0), (0, 5), (99, 10)]:
        eff_page, eff_size = max(page, 1), size if size >= 1 else 100
        got = V.paginate_view(wh, "brand_co2_emission", page, size).first()
        want = rows[(eff_page - 1) * eff_size: eff_page * eff_size]
        assert [tuple(r) for r in got["result"]] == want
        assert got["hasMore"] == (len(rows) > eff_page * eff_size)
        assert (got["page"], got["pageSize"]) == (eff_page, eff_size)


def test_unknown_view_is_an_error(spark):
    wh = built_warehouse(spark, data_dir("sf0.001"))
    try:
        V.view(wh, "nope")
    except KeyError:
        return
    raise AssertionError("unknown view accepted")


def test_result_as_json_round_trips_the_flagship(spark):
    folder = data_dir("sf0.001")
    text = jobs.result_as_json(spark, folder).first()["json"]
    parsed = json.loads(text)
    flagship = {r["brand"]: r.asDict() for r in jobs.brand_overview(spark, folder).collect()}
    assert [p["brand"] for p in parsed] == sorted(flagship)
    for p in parsed:
        want = flagship[p["brand"]]
        assert set(p) == set(want)
        assert p["countclients"] == want["countclients"] and p["male"] == want["male"]
        assert (p["maxemissions"] is None) == (want["maxemissions"] is None)


def test_empty_result_folds_to_empty_array(spark):
    df = spark.createDataFrame([], "brand string, n long")
    assert V.result_as_json(df, "brand").first()["json"] == "[]"


def test_brand_gender_long_reshapes_flagship(spark):
    folder = data_dir("sf0.001")
    wide = {r["brand"]: (r["male"], r["female"]) for r in jobs.brand_overview(spark, folder).collect()}
    long = {(r["brand"], r["gender"]): r["value"] for r in jobs.brand_gender_long(spark, folder).collect()}
    assert long == {**{(b, "male"): m for b, (m, f) in wide.items()}, **{(b, "female"): f for b, (m, f) in wide.items()}}


def test_view_counts_follow_the_tables(spark):
    folder = data_dir("sf0.001")
    wh = built_warehouse(spark, folder)
    counts = {r["view_name"]: r["row_count"] for r in V.view_row_counts(wh).collect()}
    assert counts["cars"] == wh.table("catalog_car").count()
    assert counts["customers"] == V.view_customers(wh).count()
    assert counts["car_categories"] == 0


def test_nested_car_is_null_as_a_whole_on_a_miss(spark):
    # Made-up rows for the test: one car with a category, one without.
    cars = spark.createDataFrame([(1, 0), (2, None)], "id long, category_id int")
    cats = spark.createDataFrame([(0, "city")], "id int, name string")
    cat = cats.select(F.col("id").alias("_cat_id"), F.struct("id", "name").alias("cat"))
    out = {r["id"]: r["cat"] for r in cars.join(cat, cars["category_id"] == cat["_cat_id"], "left").collect()}
    assert out[2] is None and out[1]["name"] == "city"


def test_facet_filter_without_genders_gives_nothing(spark):
    wh = built_warehouse(spark, data_dir("sf0.001"))
    assert V.eco_facet_filter(wh, [], ["single"]).count() == 0
    assert V.eco_facet_filter(wh, ["M", "F"], []).count() > 0


def test_land_prospect_list_round_trip(spark):
    folder = data_dir("odd")
    landed = jobs.land_prospect_list(spark, folder).orderBy("seq").collect()
    raw = pd.read_parquet(f"{folder}/prospect_file_rows.parquet").sort_values("row_seq")
    assert [r["seq"] for r in landed] == list(range(len(raw)))
    keys = ["age", "sexe", "taux", "situationFamiliale", "nbEnfantsAcharge", "2eme voiture"]
    cols = ["age", "sexe", "taux", "situation_familiale", "nb_enfants_acharge", "deuxieme_voiture"]
    for r, (_, row) in zip(landed, raw.iterrows()):
        decoded = json.loads(r["value"])
        assert [decoded[k] for k in keys] == [None if pd.isna(row[c]) else row[c] for c in cols]


def test_land_raw_files_counts_every_row(spark):
    folder = data_dir("sf0.001")
    summary = {r["name"]: r["rows"] for r in jobs.land_raw_files(spark, folder).collect()}
    for name, rows in summary.items():
        assert rows == len(pd.read_parquet(f"{folder}/{name}.parquet")), name


def test_unknown_landing_target_is_rejected(spark, tmp_path):
    from dealerlake.sources.landing import land_raw_files

    try:
        land_raw_files(spark, data_dir("sf0.001"), str(tmp_path), [("co2_sheet_rows", "ftp")])
    except ValueError:
        return
    raise AssertionError("unknown target accepted")


def test_cars_and_prospects_are_nested_in_the_named_views(spark, small_dir):
    wh = built_warehouse(spark, small_dir)
    cars, prospects = V.view(wh, "cars"), V.view(wh, "customer_marketing")
    assert cars.where("cat.name is null").count() == wh.table("catalog_car").count()
    assert prospects.select("analytics.catalog_car_id").count() == wh.table("customer_marketing").count()
