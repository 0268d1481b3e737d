"""The warehouse: table specs, rules, and the batch load that merges raw inputs.

A load reads the raw inputs, cleans them, checks the warehouse rules, merges
changed rows by natural key into the current tables (ids of existing keys are
kept, new keys get fresh ids in order of first appearance), enriches cars with
their brand's CO2 averages and writes a new version of every table, parents
before children. Rejected rows are written to ``quarantine/<table>`` with the
names of the rules they break.

Nothing is collected: per-key "later wins" is a ``groupBy`` with ``max_by``,
foreign keys are joins, and only scalars (current maximum ids) reach the driver.
Each input is cleaned and checked once: the checked rows are written to
``checked/<table>`` and the one row of each key to ``incoming/<table>``, and
the later steps read those.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
)

from dealerlake.functions import rules
from dealerlake.operators import constraints as C
from dealerlake.operators import keys as K
from dealerlake.plans import cleaning as cl
from dealerlake.sources.raw import read_table
from dealerlake.sources.raw import table_path
from dealerlake.storage import TableStore, input_signature, list_dirs, shared_root, write_text

DEC = DecimalType(18, 2)
AVG = DecimalType(22, 6)

CAR_KEY = ["brand", "name", "power", "length", "seating_capacity", "number_doors", "color", "used"]
PERSON_KEY = ["age", "gender", "debt_rate", "marital_status", "dependent_children", "has_second_car"]
CO2_KEY = ["brand", "car_name"]
CO2_MEASURES = ["bonus_malus", "co2_emissions", "energy_cost"]


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS: dict[str, StructType] = {
    "catalog_car_category": _schema(("id", IntegerType(), False), ("name", StringType(), False)),
    "catalog_car": _schema(
        ("id", LongType(), False), ("category_id", IntegerType(), True), ("brand", StringType(), False),
        ("name", StringType(), False), ("power", IntegerType(), False), ("length", StringType(), False),
        ("seating_capacity", IntegerType(), False), ("number_doors", IntegerType(), False),
        ("color", StringType(), False), ("used", BooleanType(), True), ("price", DEC, False),
        ("bonus_malus", AVG, True), ("co2_emissions", AVG, True), ("energy_cost", AVG, True),
    ),
    "brand_co2_emissions": _schema(
        ("brand", StringType(), False), ("car_name", StringType(), False), ("bonus_malus", DEC, True),
        ("co2_emissions", DEC, True), ("energy_cost", DEC, True),
    ),
    "customer_car_registration": _schema(("registration_id", StringType(), False), ("car_id", LongType(), True)),
    "dealer_customer": _schema(
        ("customer_id", LongType(), False), ("age", IntegerType(), True), ("gender", StringType(), True),
        ("debt_rate", DEC, True), ("income", DEC, True), ("marital_status", StringType(), True),
        ("dependent_children", IntegerType(), True), ("has_second_car", BooleanType(), True),
        ("current_registration_id", StringType(), True),
    ),
    "customer_marketing": _schema(
        ("id", LongType(), False), ("age", IntegerType(), True), ("gender", StringType(), True),
        ("debt_rate", DEC, True), ("income", DEC, True), ("marital_status", StringType(), True),
        ("dependent_children", IntegerType(), True), ("has_second_car", BooleanType(), True),
    ),
    "prospect_prediction": _schema(
        ("customer_marketing_id", LongType(), False), ("catalog_car_category_id", IntegerType(), True),
        ("catalog_car_id", LongType(), True),
    ),
}
TABLES = list(SCHEMAS)
# Inputs of a full load, in load order.
LOAD_SOURCES = ["catalog_documents", "prospect_records", "registration_file_rows", "co2_sheet_rows", "client_file_rows"]


def car_rules() -> list[C.Rule]:
    """Warehouse rules of a catalog car (a NULL result passes, as in SQL CHECK)."""
    return [
        C.not_null("brand_not_null", "brand"),
        C.not_null("name_not_null", "name"),
        C.not_null("power_not_null", "power"),
        C.not_null("length_not_null", "length"),
        C.not_null("seating_not_null", "seating_capacity"),
        C.not_null("doors_not_null", "number_doors"),
        C.not_null("color_not_null", "color"),
        C.not_null("price_not_null", "price"),
        C.max_length("brand_length", "brand", 32),
        C.max_length("name_length", "name", 255),
        C.in_range("power_range", "power", 50, 1500),
        C.in_range("seating_range", "seating_capacity", 2, 9),
        C.in_range("doors_range", "number_doors", 3, 5),
        C.in_range("price_range", "price", 5000, 150000),
        C.in_domain("length_enum", "length", rules.LENGTH_DOMAIN),
        C.in_domain("color_enum", "color", rules.COLOR_DOMAIN),
    ]


def co2_rules() -> list[C.Rule]:
    return [
        C.not_null("brand_not_null", "brand"),
        C.not_null("car_name_not_null", "car_name"),
        C.max_length("brand_length", "brand", 32),
        C.max_length("car_name_length", "car_name", 255),
        C.in_range("bonus_malus_range", "bonus_malus", -15000, 15000),
        C.in_range("co2_range", "co2_emissions", 0, 500),
        C.in_range("energy_cost_range", "energy_cost", 0, 2000),
    ]


def registration_rules() -> list[C.Rule]:
    return [C.not_null("registration_id_not_null", "registration_id"), C.max_length("registration_id_length", "registration_id", 16)]


# --- small operators used by the load ------------------------------------------------------

def brand_co2_average(co2: DataFrame) -> DataFrame:
    """Per brand, the means of bonus/malus, CO2 and energy cost (NULLs skipped, zeros kept).

    Spark averages decimal(18,2) exactly into decimal(22,6), rounding half up.
    """
    return co2.groupBy("brand").agg(*[F.avg(c).cast(AVG).alias(f"average_{c}") for c in CO2_MEASURES])


def enrich_brand_co2(cars: DataFrame, co2: DataFrame) -> DataFrame:
    """Set each car's three CO2 columns to its brand's averages; NULL for unknown brands.

    The per-brand table has one row per make; the join is left to the planner
    (adaptive execution broadcasts it at run time when it is small).
    """
    avg = brand_co2_average(co2)
    out = cars.drop(*CO2_MEASURES).join(avg, "brand", "left")
    for c in CO2_MEASURES:
        out = out.withColumnRenamed(f"average_{c}", c)
    return out.select(*SCHEMAS["catalog_car"].fieldNames())


def touched_brands(old: DataFrame, new: DataFrame) -> DataFrame:
    """Brands with a CO2 row added, changed or removed between two table versions."""
    o = old.select(*CO2_KEY, F.struct(*CO2_MEASURES).alias("_o"))
    n = new.select(*CO2_KEY, F.struct(*CO2_MEASURES).alias("_n"))
    j = o.join(n, CO2_KEY, "full")
    changed = j.where(~F.col("_o").eqNullSafe(F.col("_n")))
    return changed.select("brand").distinct()


def refresh_brand_co2(cars: DataFrame, old_co2: DataFrame, new_co2: DataFrame) -> DataFrame:
    """Recompute the CO2 columns of the cars of touched brands only; others keep theirs."""
    touched = touched_brands(old_co2, new_co2).withColumn("_touched", F.lit(True))
    flagged = cars.join(touched, "brand", "left")
    stale = flagged.where(F.col("_touched").isNotNull()).drop("_touched")
    kept = flagged.where(F.col("_touched").isNull()).drop("_touched").select(*SCHEMAS["catalog_car"].fieldNames())
    return kept.unionByName(enrich_brand_co2(stale, new_co2))


# --- the load -----------------------------------------------------------------------------

@dataclass
class LoadInputs:
    """Raw inputs of one load, as DataFrames of landed rows (missing ones are skipped)."""

    catalog_documents: DataFrame | None = None
    prospect_records: DataFrame | None = None
    registration_file_rows: DataFrame | None = None
    co2_sheet_rows: DataFrame | None = None
    client_file_rows: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "LoadInputs":
        return cls(**{name: read_table(spark, source_dir, name) for name in LOAD_SOURCES})


def _pos(src: int, text: F.Column | None, num: F.Column | None) -> F.Column:
    """Load position: source order, then a text key (document id), then a landing number."""
    return F.struct(
        F.lit(src).alias("src"),
        (text if text is not None else F.lit("")).alias("k"),
        (num.cast("long") if num is not None else F.lit(0).cast("long")).alias("n"),
    )


class Warehouse:
    """The warehouse tables in a :class:`TableStore`.

    With a ``parent``, the warehouse is a layer over another one: tables it has
    written are read from its own store, the others from the parent. Later
    stages (categories, predictions) write layers so the loaded tables stay
    as the load left them.
    """

    def __init__(self, store: TableStore, parent: "Warehouse | None" = None):
        self.store = store
        self.spark = store.spark
        self.parent = parent

    def table(self, name: str) -> DataFrame:
        if self.parent is not None and not self.store.has(name):
            return self.parent.table(name)
        return self.store.read(name, SCHEMAS.get(name))

    def layer(self, name: str) -> "Warehouse":
        return Warehouse(TableStore(self.spark, f"{self.store.root}/_{name}"), parent=self)

    def done(self, step: str) -> bool:
        return bool(list_dirs(self.spark, f"{self.store.root}/_steps/{step}"))

    def mark_done(self, step: str) -> None:
        write_text(self.spark, f"{self.store.root}/_steps/{step}/done/marker", step)

    def quarantine(self, name: str) -> DataFrame:
        return self.store.read(f"quarantine/{name}")

    def write(self, name: str, df: DataFrame, version: int) -> DataFrame:
        return self.store.write(name, df.select(*SCHEMAS[name].fieldNames()), version)

    def write_quarantine(self, name: str, df: DataFrame, version: int) -> None:
        self.store.write(f"quarantine/{name}", df, version)

    def _checked(self, name: str, df: DataFrame, version: int) -> DataFrame:
        """Save cleaned rows with their ``reasons``, quarantine the rejected ones and return the accepted ones."""
        saved = self.store.write(f"checked/{name}", df, version)
        self.write_quarantine(name, C.rejected(saved), version)
        return C.accepted(saved)

    def _incoming(self, name: str, df: DataFrame, version: int) -> DataFrame:
        """Save the one incoming row of each key, which a merge reads several times."""
        return self.store.write(f"incoming/{name}", df, version)

    def is_loaded(self) -> bool:
        """True once a load has written every table (its completion marker exists)."""
        return bool(list_dirs(self.spark, f"{self.store.root}/_loads"))

    # One load: every step reads the tables written by the steps before it.
    def load(self, inputs: LoadInputs) -> DataFrame:
        version = self.store.next_version(TABLES)
        old_co2 = self.table("brand_co2_emissions")

        # CO2 sheet: rules, then the latest row per (brand, car_name).
        co2 = self.table("brand_co2_emissions")
        if inputs.co2_sheet_rows is not None:
            accepted = self._checked("brand_co2_emissions", C.with_reasons(cl.clean_co2(inputs.co2_sheet_rows), co2_rules()), version)
            latest = K.latest_by_key(accepted, CO2_KEY, "row_seq", CO2_MEASURES)
            co2 = self.write("brand_co2_emissions", K.merge_latest(co2, latest, CO2_KEY, CO2_MEASURES), version)

        # Cars: catalog documents, then the cars described by registration lines.
        new_regs = None
        car_rows = []
        if inputs.catalog_documents is not None:
            docs = C.with_reasons(cl.clean_catalog_documents(inputs.catalog_documents), car_rules())
            at = _pos(0, F.col("doc_id"), None)
            car_rows.append(self._checked("catalog_car", docs, version).select(*CAR_KEY, "price", at.alias("_pos"), at.alias("_from")))
        if inputs.registration_file_rows is not None:
            lines = C.with_reasons(cl.clean_registrations(inputs.registration_file_rows), car_rules() + registration_rules())
            new_regs = self._checked("customer_car_registration", lines, version)
            # Many lines describe few cars: one row of each is left before positions of both sources are compared.
            described = K.latest_by_key(new_regs, CAR_KEY, "row_seq", ["price"], last="_last")
            car_rows.append(described.select(
                *CAR_KEY, "price", _pos(2, None, F.col("_last")).alias("_pos"), _pos(2, None, F.col("_first")).alias("_from")))
        cars = self.table("catalog_car")
        if car_rows:
            incoming = car_rows[0]
            for extra in car_rows[1:]:
                incoming = incoming.unionByName(extra)
            latest = incoming.groupBy(*CAR_KEY).agg(F.max_by("price", "_pos").alias("price"), F.min("_from").alias("_first"))
            latest = self._incoming("catalog_car", latest, version)
            merged = K.merge_latest(cars, latest, CAR_KEY, ["price"], id_col="id")
            merged = enrich_brand_co2(merged, co2)
            cars = self.write("catalog_car", merged, version)
        elif inputs.co2_sheet_rows is not None:
            cars = self.write("catalog_car", refresh_brand_co2(cars, old_co2, co2), version)

        # Registrations: each plate keeps the car of its first accepted line.
        regs = self.table("customer_car_registration")
        if new_regs is not None:
            first = K.first_by_key(new_regs, ["registration_id"], "row_seq", CAR_KEY)
            new_plates = first.join(regs.select("registration_id"), "registration_id", "left_anti")
            car_ids = cars.select(*CAR_KEY, F.col("id").alias("car_id"))
            resolved = new_plates.join(car_ids, K.null_safe_on(new_plates, car_ids, CAR_KEY), "left")
            resolved = resolved.select("registration_id", "car_id")
            regs = self.write("customer_car_registration", regs.unionByName(resolved), version)

        # Customers: rules, plate must name a registration, then latest per person key.
        if inputs.client_file_rows is not None:
            customers = cl.clean_customers(inputs.client_file_rows)
            customers = C.with_reasons(customers, [C.max_length("registration_length", "current_registration_id", 255)])
            customers = C.check_foreign_key(customers, "current_registration_id", regs, "registration_id", "registration_fk")
            values = ["income", "current_registration_id"]
            latest = K.latest_by_key(self._checked("dealer_customer", customers, version), PERSON_KEY, "row_seq", values)
            latest = self._incoming("dealer_customer", latest, version)
            merged = K.merge_latest(self.table("dealer_customer"), latest, PERSON_KEY, values, id_col="customer_id")
            self.write("dealer_customer", merged, version)

        # Prospects from the record list.
        if inputs.prospect_records is not None:
            prospects = cl.clean_prospects_records(inputs.prospect_records)
            latest = K.latest_by_key(self._checked("customer_marketing", prospects, version), PERSON_KEY, "seq", ["income"])
            latest = self._incoming("customer_marketing", latest, version)
            merged = K.merge_latest(self.table("customer_marketing"), latest, PERSON_KEY, ["income"], id_col="id")
            self.write("customer_marketing", merged, version)

        for name in ("catalog_car_category", "prospect_prediction"):
            if not self.store.has(name):
                self.write(name, self.spark.createDataFrame([], SCHEMAS[name]), version)
        write_text(self.spark, f"{self.store.root}/_loads/{version}/done", str(version))
        return cars


def load_warehouse(spark: SparkSession, inputs: LoadInputs, root: str) -> DataFrame:
    """Load raw inputs into the warehouse at ``root`` (created when empty); returns catalog_car."""
    return Warehouse(TableStore(spark, root)).load(inputs)


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The shared-folder location of the warehouse built from one source folder."""
    paths = [table_path(source_dir, n) for n in LOAD_SOURCES]
    return f"{shared_root(spark)}/warehouse/{input_signature(spark, paths)}"


def built_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse loaded from ``source_dir``, reused while its inputs are unchanged."""
    wh = Warehouse(TableStore(spark, warehouse_root(spark, source_dir)))
    if not wh.is_loaded():
        wh.load(LoadInputs.from_folder(spark, source_dir))
    return wh
