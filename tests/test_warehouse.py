"""The warehouse load and the reports against the DuckDB reference statements."""

import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dealerlake import jobs
from dealerlake.plans import cleaning as cl
from dealerlake.plans import reports_reference as RR
from dealerlake.plans.warehouse import TABLES, LoadInputs, Warehouse, built_warehouse, car_rules
from dealerlake.operators import constraints as C
from dealerlake.operators import keys as K
from dealerlake.sources.raw import read_table
from dealerlake.storage import TableStore, shared_root

RAW = ["catalog_documents", "prospect_records", "registration_file_rows", "co2_sheet_rows", "client_file_rows"]


def duck(folder):
    con = duckdb.connect()
    for t in RAW:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(None if v is None else (float(f"{v:.9g}") if isinstance(v, float) else str(v)) for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_matches_reference(spark, scale):
    folder = data_dir(scale)
    wh = built_warehouse(spark, folder)
    con = duck(folder)
    for t in ["catalog_car", "brand_co2_emissions", "customer_car_registration", "dealer_customer", "customer_marketing"]:
        got = wh.table(t)
        want = con.sql(f"WITH {RR.WAREHOUSE_CTES} SELECT {', '.join(got.columns)} FROM w_{t}").fetchall()
        assert norm(got.collect()) == norm(want), t


@pytest.mark.parametrize("name", sorted(RR.REPORTS))
def test_report_matches_reference(spark, name):
    folder = data_dir("sf0.001")
    got = getattr(jobs, name)(spark, folder)
    want = duck(folder).sql(RR.over_raw_tables(name)).fetchall()
    assert norm(got.collect()) == norm(want)


def test_ordered_reports_keep_their_order(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    for name in ["price_by_color", "co2_histogram", "prospects_by_debt", "brand_energy_cost", "top_income_ages"]:
        got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
        want = con.sql(RR.over_raw_tables(name)).fetchall()
        assert [r[0] for r in got] == [r[0] for r in want], name


def test_reload_changes_nothing_and_keeps_ids(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(TableStore(spark, f"{shared_root(spark)}/reload-{uuid.uuid4().hex}"))
    wh.load(LoadInputs.from_folder(spark, folder))
    before = {t: norm(wh.table(t).collect()) for t in TABLES}
    wh.load(LoadInputs.from_folder(spark, folder))
    after = {t: norm(wh.table(t).collect()) for t in TABLES}
    assert before == after


def test_quarantine_plus_accepted_equals_cleaned(spark):
    folder = data_dir("sf0.001")
    cleaned = cl.clean_customers(read_table(spark, folder, "client_file_rows"))
    assert C.accepted(cleaned).count() + C.rejected(cleaned).count() == cleaned.count()
    assert C.rejected(cleaned).where(F.size("reasons") == 0).count() == 0


def test_constraint_violations_match_rule_by_rule_check(spark):
    folder = data_dir("sf0.01")
    docs = cl.clean_catalog_documents(read_table(spark, folder, "catalog_documents")).collect()
    expected = {}
    for d in docs:
        broken = []
        checks = {
            "brand_not_null": d.brand is not None, "name_not_null": d.name is not None,
            "power_not_null": d.power is not None, "length_not_null": d.length is not None,
            "seating_not_null": d.seating_capacity is not None, "doors_not_null": d.number_doors is not None,
            "color_not_null": d.color is not None, "price_not_null": d.price is not None,
            "brand_length": d.brand is None or len(d.brand) <= 32, "name_length": d.name is None or len(d.name) <= 255,
            "power_range": d.power is None or 50 <= d.power <= 1500,
            "seating_range": d.seating_capacity is None or 2 <= d.seating_capacity <= 9,
            "doors_range": d.number_doors is None or 3 <= d.number_doors <= 5,
            "price_range": d.price is None or 5000 <= d.price <= 150000,
            "length_enum": d.length in ("short", "medium", "long", "very_long"),
            "color_enum": d.color in ("white", "blue", "grey", "black", "red"),
        }
        broken = sorted(k for k, ok in checks.items() if not ok)
        if broken:
            expected[d.doc_id] = broken
    got = {r.doc_id: list(r.violations) for r in jobs.constraint_violations(spark, folder).collect()}
    assert got == expected
    assert len(car_rules()) == 16


def test_load_cleans_each_line_once(spark, small_dir):
    inputs = LoadInputs.from_folder(spark, small_dir)
    lines, seen = inputs.registration_file_rows, spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    inputs.registration_file_rows = lines.mapInArrow(counted, lines.schema)
    wh = Warehouse(TableStore(spark, f"{shared_root(spark)}/once-{uuid.uuid4().hex}"))
    wh.load(inputs)
    assert seen.value == lines.count()
    assert wh.table("customer_car_registration").count() > 0


def test_rows_get_the_names_of_all_broken_rules_in_order(spark):
    rules = [C.at_least("small", "x", 5), C.in_range("far", "x", 3, 9), C.not_null("missing", "y")]
    rows = spark.createDataFrame([(1, None), (4, 1), (6, 1), (None, 1)], "x int, y int")
    assert [r.reasons for r in C.with_reasons(rows, rules).collect()] == [["far", "missing", "small"], ["small"], [], []]


def test_latest_numbers_are_found_without_sorting_all_rows(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 3, None), ("a", 2, 7), ("b", 1, 4)], "k string, pos long, v int")
    latest = K.latest_by_key(rows, ["k"], "pos", ["v"], last="_last")
    assert sorted(map(tuple, latest.collect())) == [("a", None, 1, 3), ("b", 4, 1, 1)]
    first = K.first_by_key(rows, ["k"], "pos", ["v"])
    assert sorted(map(tuple, first.collect())) == [("a", 5, 1), ("b", 4, 1)]
    for found in (latest, first):
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_prospect_record_is_filtered_by_one_parse(spark):
    record = '{"age": "%s", "sexe": "M", "taux": "479", "situationFamiliale": "Seul", "nbEnfantsAcharge": "1", "2eme voiture": "false"}'
    texts = [record % "67", record % "N/D", '{"age": "N/D"}', "N/D"]  # made up for this test
    cleaned = cl.clean_prospects_records(spark.createDataFrame(list(enumerate(texts)), "seq long, value string"))
    assert {r.seq: "not_a_complete_record" in r.reasons for r in cleaned.collect()} == {0: False, 2: True, 3: True}
    condition = next(x for x in cleaned._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x)
    assert condition.count("from_json(StructField(age") == 1 and condition.count("from_json(StructField(sexe") == 0
