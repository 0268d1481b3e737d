"""Keeps a loaded warehouse up to date from change messages that may land late.

Messages are landed in a log, partitioned by table and by a hash of the row's key. The loaded customers and
CO2 rows open the log, as if messages before all others had written them. ``update`` then brings the tables
up to date with everything landed since the last time:

* Customers and CO2 rows can be deleted and written again, so a late message can change what all later ones
  did. The rows of touched keys are folded anew from their messages, read from the log's touched buckets only.
* Cars are never deleted (registrations point to them). Their earliest creation and latest price are enough to
  take in a message of any age, and are kept as one row for each car.
* A registration waits until its car exists, a customer message until its plate is registered. Both wait in
  tables of their own, which each update joins with what has arrived.

So the tables are those of one pass over all messages in ``seq`` order, however they landed. All tables of an
update get one version number, and count from the moment that a marker names it: an update that was cut off is
simply run again. A repeated or replayed message changes nothing.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from dealerlake.functions import columns as fn
from dealerlake.operators import changes as CH
from dealerlake.operators import constraints as C
from dealerlake.operators import keys as K
from dealerlake.operators.timeline import with_previous
from dealerlake.plans import feed as FD
from dealerlake.plans.warehouse import (
    CAR_KEY, CO2_MEASURES, PERSON_KEY, SCHEMAS, Warehouse, car_rules, co2_rules, enrich_brand_co2, registration_rules,
)
from dealerlake.storage import TableStore, list_dirs, read_text, write_text

BUCKETS = 32
#: Position of the loaded rows, before all messages.
LOADED = -1
PLATE = "current_registration_id"
CO2 = replace(FD.CO2, rules=co2_rules)
SYNCED = [*PERSON_KEY[:3], "income", *PERSON_KEY[3:], PLATE]


def _event_schema(spec: FD.FeedTable) -> StructType:
    """Columns of a table's log: the message's values and which of them it supplied."""
    given = [StructField(f"_p_{c}", BooleanType()) for c in spec.schema.fieldNames()]
    head = [StructField("seq", LongType()), StructField("mode", StringType())]
    return StructType([*head, *spec.schema.fields, *given, StructField("_k", StringType())])


CAR_EVENTS = StructType([
    StructField("seq", LongType()), StructField("registration_id", StringType()), StructField("mode", StringType()), *FD.CAR_FIELDS,
    StructField("creates", BooleanType()), StructField("patches", BooleanType()), StructField("_k", StringType())])
LOGS = {"customer": _event_schema(FD.CUSTOMER), "co2": _event_schema(CO2), "cars": CAR_EVENTS}
LETTER = StructType([
    StructField("seq", LongType()), StructField("target_table", StringType()), StructField("mode", StringType()),
    StructField("reasons", ArrayType(StringType()))])


def car_events(messages: DataFrame) -> DataFrame:
    """What valid catalog and registration messages do to cars, with the ``reasons`` of those that are rejected.

    ``creates``: adds the car if it is missing. ``patches``: sets the price of a car that is there. A message whose
    price would be written must have a valid one; one without a price leaves existing cars as they are.
    """
    prices = [r for r in car_rules() if r.name.startswith("price")]
    others = [r for r in car_rules() if not r.name.startswith("price")]
    catalog = CH.parse_events(FD.for_table(messages, FD.CAR.feed_name, CAR_KEY), FD.CAR.schema, CAR_KEY)
    names = [f.name for f in FD.CAR_FIELDS]
    catalog = catalog.select(
        "seq", F.lit(None).cast("string").alias("registration_id"), "mode", *names, F.col("mode").isin(CH.CREATES).alias("inserts"),
        (F.col("mode").isin(CH.PATCHES) & F.col("_p_price")).alias("updates"), F.col("_p_price").alias("priced"))
    lookups = FD.registration_lookups(messages)
    allowed = lambda name: F.coalesce(F.col(f"lookup.{name}"), F.lit(False))
    lookups = lookups.select(
        "seq", "registration_id", F.lit("upsert").alias("mode"), *(F.col(f"lookup.match.{c}").alias(c) for c in names),
        allowed("allowInsert").alias("inserts"), allowed("allowUpdate").alias("updates"), allowed("allowUpdate").alias("priced"))
    broken = F.array_union(C.broken_rules(others), F.when(F.col("priced"), C.broken_rules(prices)).otherwise(F.array().cast("array<string>")))
    plate = C.broken_rules(registration_rules())
    kept = F.when(F.col("mode") == "delete", F.array(F.lit("cars_are_kept"))).otherwise(F.array().cast("array<string>"))
    sound = F.size(C.broken_rules(prices)) == 0
    return catalog.withColumn("reasons", F.array_union(broken, kept)).unionByName(
        lookups.withColumn("reasons", F.array_union(broken, plate))).select(
        "seq", "registration_id", "mode", *names, (F.col("inserts") & sound).alias("creates"), (F.col("updates") & sound).alias("patches"),
        CH.key_text(CAR_KEY).alias("_k"), "reasons")


def _bucket(key: str = "_k") -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))


class WarehouseSync:
    """The warehouse ``loaded`` as it is after the messages landed so far; its own tables, log and progress lie under ``root``."""

    def __init__(self, loaded: Warehouse, root: str):
        self.loaded, self.spark, self.root = loaded, loaded.spark, root.rstrip("/")

    # --- landing --------------------------------------------------------------------------

    def _append(self, name: str, rows: DataFrame, batch: int) -> None:
        rows = rows.select(*LOGS[name].fieldNames(), _bucket().alias("bucket"))
        # A bucket's rows are written by a few tasks, also when most have the same key.
        rows = rows.repartition("bucket", F.pmod(F.col("seq"), F.lit(4)))
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/log/{name}/batch={batch}")

    def log(self, name: str) -> DataFrame:
        """All landed messages of one kind; ``batch`` and ``bucket`` are partitions."""
        schema = StructType([*LOGS[name].fields, StructField("batch", IntegerType()), StructField("bucket", IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/log/{name}")

    def _open_log(self) -> None:
        """Put the loaded rows before all messages; the marker is written last, so a cut-off start is repeated."""
        if "opened" in list_dirs(self.spark, self.root):
            return
        for name, spec in (("customer", FD.CUSTOMER), ("co2", CO2)):
            columns = spec.schema.fieldNames()
            rows = self.loaded.table(spec.table).select(
                F.lit(LOADED).cast("long").alias("seq"), F.lit("insert").alias("mode"), *columns,
                *(F.lit(True).alias(f"_p_{c}") for c in columns), CH.key_text(spec.key).alias("_k"))
            self._append(name, rows, LOADED)
        write_text(self.spark, f"{self.root}/opened/marker", "")

    def land(self, messages: DataFrame, batch: int) -> None:
        """Add raw messages to the log as ``batch``; landing the same batch again replaces it."""
        self._open_log()
        routed = CH.route_changes(messages).persist()
        valid = FD.valid(routed)
        customers, bad_customers = FD.checked_events(valid, FD.CUSTOMER)
        co2, bad_co2 = FD.checked_events(valid, CO2)
        cars = car_events(valid).persist()
        self._append("customer", customers, batch)
        self._append("co2", co2, batch)
        self._append("cars", C.accepted(cars), batch)
        known = F.lit(False)
        for spec in (FD.CUSTOMER, CO2, FD.CAR):
            known = known | ((F.col("target_table") == spec.feed_name) & (F.array_join("key_columns", ",") == ",".join(spec.key)))
        known = known | ((F.col("target_table") == FD.REGISTRATION) & (F.col("mode") == "upsert"))
        letters = C.rejected(routed).select(*LETTER.fieldNames()).unionByName(
            valid.where(~known).select("seq", "target_table", "mode", F.array(F.lit("no_such_table_key_or_mode")).alias("reasons")))
        car_table = F.when(F.col("registration_id").isNull(), FD.CAR.feed_name).otherwise(FD.REGISTRATION)
        for rejected, table in ((bad_customers, F.lit(FD.CUSTOMER.feed_name)), (bad_co2, F.lit(CO2.feed_name)), (C.rejected(cars), car_table)):
            letters = letters.unionByName(rejected.select("seq", table.alias("target_table"), "mode", "reasons"))
        letters.write.mode("overwrite").parquet(f"{self.root}/rejected/batch={batch}")
        cars.unpersist()
        routed.unpersist()

    # --- updating the tables --------------------------------------------------------------

    def _progress(self) -> dict:
        """The last finished update: its version number and the last batch that it took in."""
        return json.loads(read_text(self.spark, f"{self.root}/progress/marker") or '{"version": -1, "batch": -1}')

    def warehouse(self) -> Warehouse:
        """All tables as the last finished update left them; tables that no message has touched are the loaded ones."""
        return Warehouse(TableStore(self.spark, self.root, self._progress()["version"]), parent=self.loaded)

    def _touched(self, name: str, keys: DataFrame, last: int) -> DataFrame:
        """Landed messages for ``keys`` (column ``_k``), read from the buckets that hold them."""
        buckets = [r[0] for r in keys.select(_bucket().alias("b")).distinct().collect()]
        return self.log(name).where(F.col("bucket").isin(buckets) & (F.col("batch") <= last)).join(keys, "_k", "left_semi")

    def update(self) -> Warehouse:
        """Take all newly landed batches into the tables, parents before children."""
        done = self._progress()
        last = max((int(d.removeprefix("batch=")) for d in list_dirs(self.spark, f"{self.root}/rejected")), default=LOADED)
        if last <= done["batch"]:
            return self.warehouse()
        before, version = self.warehouse(), done["version"] + 1
        store = Warehouse(TableStore(self.spark, self.root), parent=before)
        fresh = lambda name: self.log(name).where((F.col("batch") > done["batch"]) & (F.col("batch") <= last))
        kept = lambda name, empty: before.store.read(name) if before.store.has(name) else empty()

        # CO2 rows of touched keys.
        keys = fresh("co2").select("_k").distinct()
        rows = CH.fold_events(self._touched("co2", keys, last), CO2.key, CO2.schema.fieldNames())
        co2 = store.write(CO2.table, FD.replace_keys(before.table(CO2.table), rows, keys, CO2), version)

        # Cars: the earliest creation and the latest price, of which one message of any age may be.
        at = F.struct("seq", "price")
        seen = fresh("cars").groupBy("_k", *CAR_KEY).agg(F.min(F.when(F.col("creates"), at)).alias("created"), F.max(F.when(F.col("patches"), at)).alias("patched"))
        first = F.struct(F.lit(LOADED).cast("long").alias("seq"), "price")
        known = kept("car_changes", lambda: self.loaded.table("catalog_car").select(
            CH.key_text(CAR_KEY).alias("_k"), *CAR_KEY, first.alias("created"), F.lit(None).cast("struct<seq:bigint,price:decimal(18,2)>").alias("patched")))
        changes = known.unionByName(seen).groupBy("_k", *CAR_KEY).agg(F.min("created").alias("created"), F.max("patched").alias("patched"))
        changes = store.store.write("car_changes", changes, version)
        cars = changes.where(F.col("created").isNotNull())
        price = F.when(F.col("patched.seq") > F.col("created.seq"), F.col("patched.price")).otherwise(F.col("created.price"))
        merged = K.merge_latest(before.table("catalog_car"), cars.select(*CAR_KEY, price.alias("price"), F.col("created.seq").alias("_first")), CAR_KEY, ["price"], id_col="id")
        catalog = store.write("catalog_car", enrich_brand_co2(merged, co2), version)

        # Registrations: a loaded plate keeps its car, any other has that of its first message whose car was there.
        waiting = ["seq", "registration_id", "_k"]
        asked = fresh("cars").where(F.col("registration_id").isNotNull()).select(*waiting)
        asked = asked.unionByName(kept("waiting_registrations", lambda: asked.limit(0)))
        asked = asked.join(cars.select("_k", F.col("created.seq").alias("since")), "_k", "left")
        there = F.coalesce(F.col("since") <= F.col("seq"), F.lit(False))
        store.store.write("waiting_registrations", asked.where(~there).select(*waiting), version)
        plates = asked.where(there).select(*waiting)
        plates = plates.unionByName(kept("message_plates", lambda: plates.limit(0)))
        plates = store.store.write("message_plates", plates.groupBy("registration_id").agg(F.min("seq").alias("seq"), F.min_by("_k", "seq").alias("_k")), version)
        registered = self.loaded.table("customer_car_registration")
        ids = catalog.select(CH.key_text(CAR_KEY).alias("_k"), F.col("id").alias("car_id"))
        added = plates.join(registered, "registration_id", "left_anti").join(ids, "_k").select("registration_id", "car_id")
        registered = store.write("customer_car_registration", registered.unionByName(added), version)

        # Customers: those with new messages, and those whose waiting messages have got their plate.
        plates = registered.select(F.col("registration_id").alias("_plate"))
        named = (F.col("mode") != "delete") & F.col(PLATE).isNotNull()
        waiting = ["seq", "mode", "_k", PLATE]
        asked = fresh("customer").where(named).select(*waiting)
        asked = asked.unionByName(kept("waiting_customers", lambda: asked.limit(0)))
        on_plate = F.col(PLATE) == F.col("_plate")
        store.store.write("waiting_customers", asked.join(plates, on_plate, "left_anti"), version)
        keys = fresh("customer").select("_k").unionByName(asked.join(plates, on_plate, "left_semi").select("_k")).distinct()
        rows = CH.fold_events(self._registered(self._touched("customer", keys, last), plates), PERSON_KEY, FD.CUSTOMER.schema.fieldNames())
        rows = rows.withColumn("income", fn.derive_income("debt_rate"))
        store.write("dealer_customer", FD.replace_keys(before.table("dealer_customer"), rows, keys, FD.CUSTOMER), version)
        write_text(self.spark, f"{self.root}/progress/marker", json.dumps({"version": version, "batch": last}))
        return self.warehouse()

    @staticmethod
    def _registered(events: DataFrame, plates: DataFrame) -> DataFrame:
        """Without the customer messages whose plate isn't registered."""
        found = events.join(plates, F.col(PLATE) == F.col("_plate"), "left")
        return found.where((F.col("mode") == "delete") | F.col(PLATE).isNull() | F.col("_plate").isNotNull()).drop("_plate")

    # --- results --------------------------------------------------------------------------

    def customers(self) -> DataFrame:
        """Every customer with the car of their registration."""
        wh = self.warehouse()
        cars = wh.table("catalog_car").select(
            F.col("id").alias("car_id"), *(F.col(c).alias(f"car_{c}") for c in ("brand", "name", "price", *CO2_MEASURES)))
        cars = wh.table("customer_car_registration").join(cars, "car_id").withColumnRenamed("registration_id", PLATE)
        return wh.table("dealer_customer").join(cars, PLATE, "left").select(*SYNCED, *(c for c in cars.columns if c not in ("car_id", PLATE)))

    def dead_letters(self) -> DataFrame:
        """Invalid and rejected messages, and those that still wait for their car or plate, each with its reasons."""
        store = self.warehouse().store
        letters = self.spark.read.schema(LETTER).parquet(f"{self.root}/rejected").select(*LETTER.fieldNames())
        reason = lambda text: F.array(F.lit(text)).alias("reasons")
        if not store.has("waiting_customers"):
            return letters
        cars = store.read("car_changes").select("_k", F.col("created.seq").alias("since"))
        unpriced = self.log("cars").where(F.col("registration_id").isNull() & F.col("mode").isin(CH.CREATES) & ~F.col("creates"))
        unpriced = unpriced.join(cars, "_k", "left").where(F.col("since").isNull() | (F.col("since") > F.col("seq")))
        return letters.unionByName(unpriced.select("seq", F.lit(FD.CAR.feed_name).alias("target_table"), "mode", reason("price_not_null"))).unionByName(
            store.read("waiting_registrations").select("seq", F.lit(FD.REGISTRATION).alias("target_table"), F.lit("upsert").alias("mode"), reason("car_missing"))).unionByName(
            store.read("waiting_customers").select("seq", F.lit(FD.CUSTOMER.feed_name).alias("target_table"), "mode", reason("registration_fk")))

    def history(self) -> DataFrame:
        """Every version of every customer: person key, plate, and the messages that began and ended it.

        A version is an unbroken stretch with one plate. ``from_seq`` is NULL for loaded rows, ``to_seq`` for rows that still hold.
        """
        plates = self.warehouse().table("customer_car_registration").select(F.col("registration_id").alias("_plate"))
        events = self._registered(self.log("customer").where(F.col("batch") <= self._progress()["batch"]), plates)
        events = events.select("_k", "seq", "mode", *PERSON_KEY, PLATE, F.col(f"_p_{PLATE}").alias("given"))
        flag = F.when(F.col("mode").isin(CH.CREATES), True).when(F.col("mode") == "delete", False)
        events = with_previous(events, "_k", ["seq"], {"was": flag})
        was, mode = F.coalesce("was", F.lit(False)), F.col("mode")
        state = lambda there, plate: F.struct(F.lit(there).alias("there"), plate.cast("string").alias("plate"))
        state = F.when((mode == "delete") & was, state(False, F.lit(None))).when(
            (mode.isin(CH.CREATES) & ~was) | (mode.isin(CH.PATCHES) & was & F.col("given")), state(True, F.col(PLATE)))
        events = events.withColumn("state", state).where(F.col("state").isNotNull())
        events = with_previous(events, "_k", ["seq"], {"before": F.col("state")})
        changed = events.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))).withColumn("back", -F.col("seq"))
        versions = with_previous(changed, "_k", ["back"], {"to_seq": F.col("seq")}).where("state.there")
        return versions.select(*PERSON_KEY, PLATE, F.nullif("seq", F.lit(LOADED).cast("long")).alias("from_seq"), "to_seq")
