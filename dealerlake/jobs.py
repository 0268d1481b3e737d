"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder of landed raw tables (``<name>.parquet``). Jobs that
report on the warehouse load it once from that folder into the session's shared
folder (``spark.checkpoint.dir``) and reuse it while the inputs are unchanged.
Cleaning jobs write their typed rows and quarantine there too and return the
typed rows read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.plans import cleaning as cl
from dealerlake.plans import files as FI
from dealerlake.plans import pages as PG
from dealerlake.plans import publish as PB
from dealerlake.plans import reports as R
from dealerlake.plans import views as V
from dealerlake.plans.warehouse import (
    LOAD_SOURCES, PERSON_KEY, LoadInputs, Warehouse, brand_co2_average as _brand_co2_average, built_warehouse, car_rules,
)
from dealerlake.operators import changes as CH
from dealerlake.operators import constraints as C
from dealerlake.plans import feed as FD
from dealerlake.sources.raw import read_table, table_path
from dealerlake.storage import TableStore, input_signature, shared_root


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return built_warehouse(spark, source_dir)


def _job_store(spark: SparkSession, source_dir: str, inputs: list[str]) -> TableStore:
    sig = input_signature(spark, [table_path(source_dir, n) for n in inputs])
    return TableStore(spark, f"{shared_root(spark)}/jobs/{sig}")


def _write_split(spark: SparkSession, source_dir: str, inputs: list[str], name: str, df: DataFrame, out_cols: list[str]) -> DataFrame:
    """Write typed rows and quarantined rows in one pass; return the typed rows."""
    store = _job_store(spark, source_dir, inputs)
    if "reasons" in df.columns:
        marked = df.withColumn("status", F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined"))
        written = store.write(name, marked, partition_by=["status"])
        return written.where(F.col("status") == "accepted").select(*out_cols)
    return store.write(name, df).select(*out_cols)


# --- cleaning -----------------------------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cl.clean_customers(read_table(spark, source_dir, "client_file_rows"))
    return _write_split(spark, source_dir, ["client_file_rows"], "clean_customers", df, cl.CUSTOMER_OUT)


def clean_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cl.clean_registrations(read_table(spark, source_dir, "registration_file_rows"))
    return _write_split(spark, source_dir, ["registration_file_rows"], "clean_registrations", df, cl.REGISTRATION_OUT)


def clean_co2(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cl.clean_co2(read_table(spark, source_dir, "co2_sheet_rows"))
    return _write_split(spark, source_dir, ["co2_sheet_rows"], "clean_co2", df, cl.CO2_OUT)


def clean_catalog_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cl.clean_catalog_documents(read_table(spark, source_dir, "catalog_documents"))
    return _write_split(spark, source_dir, ["catalog_documents"], "clean_catalog_documents", df, cl.CATALOG_OUT)


def clean_catalog_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cl.clean_catalog_csv(read_table(spark, source_dir, "catalog_documents"))
    return _write_split(spark, source_dir, ["catalog_documents"], "clean_catalog_csv", df, cl.CATALOG_OUT)


def clean_prospects_records(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cl.clean_prospects_records(read_table(spark, source_dir, "prospect_records"))
    return _write_split(spark, source_dir, ["prospect_records"], "clean_prospects_records", df, cl.PROSPECT_RECORD_OUT)


def clean_prospects_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cl.clean_prospects_csv(read_table(spark, source_dir, "prospect_file_rows"))
    return _write_split(spark, source_dir, ["prospect_file_rows"], "clean_prospects_csv", df, cl.PROSPECT_CSV_OUT)


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog documents breaking a warehouse rule, with every rule name they break."""
    docs = cl.clean_catalog_documents(read_table(spark, source_dir, "catalog_documents"))
    checked = C.with_reasons(docs, car_rules(), "violations")
    return checked.where(F.size("violations") > 0).select("doc_id", "violations")


# --- warehouse ----------------------------------------------------------------------------

def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("catalog_car")


def brand_co2_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return _brand_co2_average(_wh(spark, source_dir).table("brand_co2_emissions"))


def orphan_customer_plates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers whose non-NULL plate names no warehouse registration."""
    customers = C.accepted(cl.clean_customers(read_table(spark, source_dir, "client_file_rows")))
    plates = _wh(spark, source_dir).table("customer_car_registration").select("registration_id")
    orphans = customers.where(F.col("current_registration_id").isNotNull()).join(
        plates, customers["current_registration_id"] == plates["registration_id"], "left_anti")
    return orphans.select("row_seq", "current_registration_id")


# --- dashboards ---------------------------------------------------------------------------

def cars_per_brand(spark, source_dir): return R.cars_per_brand(_wh(spark, source_dir))
def price_by_income_low(spark, source_dir): return R.price_by_income_low(_wh(spark, source_dir))
def price_by_income_mid(spark, source_dir): return R.price_by_income_mid(_wh(spark, source_dir))
def price_by_income_high(spark, source_dir): return R.price_by_income_high(_wh(spark, source_dir))
def power_co2_pairs(spark, source_dir): return R.power_co2_pairs(_wh(spark, source_dir))
def brand_price_stats(spark, source_dir): return R.brand_price_stats(_wh(spark, source_dir))
def top_registered_brands(spark, source_dir): return R.top_registered_brands(_wh(spark, source_dir))
def brand_price_vs_co2(spark, source_dir): return R.brand_price_vs_co2(_wh(spark, source_dir))
def brand_owner_profile(spark, source_dir): return R.brand_owner_profile(_wh(spark, source_dir))
def registrations_by_body(spark, source_dir): return R.registrations_by_body(_wh(spark, source_dir))
def brand_avg_power(spark, source_dir): return R.brand_avg_power(_wh(spark, source_dir))
def co2_table(spark, source_dir): return R.co2_table(_wh(spark, source_dir))
def co2_models_per_brand(spark, source_dir): return R.co2_models_per_brand(_wh(spark, source_dir))
def co2_avg_emitters(spark, source_dir): return R.co2_avg_emitters(_wh(spark, source_dir))
def brand_energy_cost(spark, source_dir): return R.brand_energy_cost(_wh(spark, source_dir))
def bonus_malus_split(spark, source_dir): return R.bonus_malus_split(_wh(spark, source_dir))
def cheapest_energy_models(spark, source_dir): return R.cheapest_energy_models(_wh(spark, source_dir))
def costliest_energy_models(spark, source_dir): return R.costliest_energy_models(_wh(spark, source_dir))
def co2_histogram(spark, source_dir): return R.co2_histogram(_wh(spark, source_dir))
def bonus_malus_coverage(spark, source_dir): return R.bonus_malus_coverage(_wh(spark, source_dir))
def customers_age_gender(spark, source_dir): return R.customers_age_gender(_wh(spark, source_dir))
def second_car_gender(spark, source_dir): return R.second_car_gender(_wh(spark, source_dir))
def marital_gender(spark, source_dir): return R.marital_gender(_wh(spark, source_dir))
def debt_by_income(spark, source_dir): return R.debt_by_income(_wh(spark, source_dir))
def customers_by_age(spark, source_dir): return R.customers_by_age(_wh(spark, source_dir))
def customers_by_children(spark, source_dir): return R.customers_by_children(_wh(spark, source_dir))
def customers_by_gender(spark, source_dir): return R.customers_by_gender(_wh(spark, source_dir))
def income_by_marital(spark, source_dir): return R.income_by_marital(_wh(spark, source_dir))
def cars_by_color(spark, source_dir): return R.cars_by_color(_wh(spark, source_dir))
def price_by_color(spark, source_dir): return R.price_by_color(_wh(spark, source_dir))
def power_distribution(spark, source_dir): return R.power_distribution(_wh(spark, source_dir))
def power_vs_co2(spark, source_dir): return R.power_vs_co2(_wh(spark, source_dir))
def longest_cars(spark, source_dir): return R.longest_cars(_wh(spark, source_dir))
def prospects_by_age_band(spark, source_dir): return R.prospects_by_age_band(_wh(spark, source_dir))
def prospects_by_gender(spark, source_dir): return R.prospects_by_gender(_wh(spark, source_dir))
def prospects_by_children(spark, source_dir): return R.prospects_by_children(_wh(spark, source_dir))
def prospects_by_debt(spark, source_dir): return R.prospects_by_debt(_wh(spark, source_dir))
def top_income_ages(spark, source_dir): return R.top_income_ages(_wh(spark, source_dir))
def catalog_table(spark, source_dir): return R.catalog_table(_wh(spark, source_dir))
def customer_table(spark, source_dir): return R.customer_table(_wh(spark, source_dir))
def prospect_table(spark, source_dir): return R.prospect_table(_wh(spark, source_dir))
def brand_overview(spark, source_dir): return R.brand_overview(_wh(spark, source_dir))
def brand_gender_long(spark, source_dir): return R.brand_gender_long(_wh(spark, source_dir))


# --- views and the query endpoint -----------------------------------------------------------

def view_customers(spark, source_dir): return V.view_customers(_wh(spark, source_dir))
def view_registrations(spark, source_dir): return V.view_registrations(_wh(spark, source_dir))
def view_row_counts(spark, source_dir): return V.view_row_counts(_wh(spark, source_dir))
def list_tables(spark, source_dir): return V.list_tables(_wh(spark, source_dir))
def brand_summary_nested(spark, source_dir): return V.brand_summary_nested(_wh(spark, source_dir))
def owned_model_eco_points(spark, source_dir): return V.owned_model_eco_points(_wh(spark, source_dir))
def facet_domains(spark, source_dir): return V.facet_domains(_wh(spark, source_dir))


def paginate_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page 2 of 100 rows of the CO2 view, in (brand, car_name) order."""
    return V.paginate_view(_wh(spark, source_dir), "brand_co2_emission", page=2, size=100)


def result_as_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship result folded into one JSON array ordered by brand."""
    return V.result_as_json(R.brand_overview(_wh(spark, source_dir)), "brand")


def query_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example endpoint call: cars over 20,000 euros grouped by colour, having more than one car."""
    wh = _wh(spark, source_dir)
    return V.query_view(
        V.view(wh, "cars"), where="price > 20000", group_by=["color"],
        aggs={"cars": "count(1)", "avg_price": "avg(cast(price as double))"}, having="cars > 1",
        sort_by=["color"], limit=100,
    )


def adhoc_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example caller SQL over the named views: owners per car colour and gender."""
    wh = _wh(spark, source_dir)
    text = (
        "SELECT car.color AS color, gender, count(*) AS owners "
        "FROM customers WHERE car.price >= :min_price GROUP BY car.color, gender"
    )
    return V.adhoc_sql(spark, wh, text, {"min_price": 0})


def eco_facet_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example chart filter: women who are single or married, with eco values."""
    return V.eco_facet_filter(_wh(spark, source_dir), ["F"], ["single", "married"])


# --- the change feed ----------------------------------------------------------------------

def _routed(spark: SparkSession, source_dir: str) -> DataFrame:
    return CH.route_changes(read_table(spark, source_dir, "change_messages"))


def route_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid messages, written partitioned by table; invalid ones dead-lettered with reasons."""
    store = _job_store(spark, source_dir, ["change_messages"])
    routed = store.write("routed_messages", _routed(spark, source_dir))
    store.write("dead_letters", routed.where(F.size("reasons") > 0))
    valid = routed.where(F.size("reasons") == 0).drop("reasons")
    return store.write("change_log", valid, partition_by=["target_table"]).select(
        "seq", "target_table", "mode", "key_columns", "body")


def apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed applied to an empty warehouse; the resulting customer table."""
    store = _job_store(spark, source_dir, ["change_messages"])
    wh = Warehouse(TableStore(spark, f"{store.root}/feed_warehouse"))
    return FD.apply_feed(wh, _routed(spark, source_dir)).select(*FD.CUSTOMER_OUT)


def upsert_with_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _job_store(spark, source_dir, ["change_messages"])
    wh = Warehouse(TableStore(spark, f"{store.root}/lookup_warehouse"))
    return FD.upsert_with_lookup(wh, _routed(spark, source_dir))


def retry_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer messages still waiting for their registration when the feed ends."""
    store = _job_store(spark, source_dir, ["change_messages"])
    failing = FD.retry_rejected(_routed(spark, source_dir))
    return store.write("customer_dead_letters", failing)


def emit_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration rows published as upsert messages, skipping unchanged repeats.

    Each call is one publishing run with its own, initially empty, ledger. The
    messages are written first; the per-plate ledger of fingerprints advances
    only after that write (see :func:`dealerlake.plans.feed.publish_changes`).
    """
    store = TableStore(spark, f"{shared_root(spark)}/publish/{uuid.uuid4().hex}")
    rows = cl.clean_registrations(read_table(spark, source_dir, "registration_file_rows"))
    return FD.publish_changes(store, rows)


def refresh_brand_co2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded catalog after the feed's CO2 messages, cars of touched brands recomputed."""
    wh = _wh(spark, source_dir)
    store = _job_store(spark, source_dir, LOAD_SOURCES + ["change_messages"])
    out = Warehouse(TableStore(spark, f"{store.root}/co2_refresh"))
    cars = FD.refresh_co2_from_feed(wh, _routed(spark, source_dir), out)
    return cars.select(*FD.CAR_KEY, "bonus_malus", "co2_emissions", "energy_cost")


# --- landing ------------------------------------------------------------------------------

def land_prospect_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prospect CSV rows as the ordered JSON record list, replacing any earlier list."""
    from dealerlake.sources.landing import land_prospect_list as _land

    store = _job_store(spark, source_dir, ["prospect_file_rows"])
    return store.write("prospect_list", _land(read_table(spark, source_dir, "prospect_file_rows")))


def land_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every raw input of the default manifest into its store."""
    from dealerlake.sources.landing import land_raw_files as _land

    from dealerlake.sources.landing import DEFAULT_MANIFEST

    store = _job_store(spark, source_dir, [n for n, _ in DEFAULT_MANIFEST])
    return _land(spark, source_dir, f"{store.root}/landing")


# --- files, pages and publishing ----------------------------------------------------------

def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def load_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw inputs as files, load a new warehouse from those files alone, and return its customers."""
    folder = _new_folder(spark, "files")
    FI.write_files(LoadInputs.from_folder(spark, source_dir), folder)
    wh = Warehouse(TableStore(spark, f"{folder}/warehouse"))
    wh.load(FI.read_files(spark, folder))
    return wh.table("dealer_customer").drop("customer_id")


def publish_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned rows of all sources as change messages, in a new change log."""
    publisher = PB.Publisher(TableStore(spark, _new_folder(spark, "publish")))
    return PB.publish_sources(LoadInputs.from_folder(spark, source_dir), publisher)


def flatten_view_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer view written as pages and read back as one flat table."""
    path, view = _new_folder(spark, "pages"), V.view_customers(_wh(spark, source_dir))
    PG.write_pages(view, PERSON_KEY, path)
    return PG.read_pages(spark, path, view.schema)
