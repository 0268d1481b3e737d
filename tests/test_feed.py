"""The change feed against a sequential, message-by-message fold written in plain Python."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from dealerlake.operators.changes import route_changes
from dealerlake.sources.raw import read_table

PERSON = ["age", "gender", "debt_rate", "marital_status", "dependent_children", "has_second_car"]
CUSTOMER_COLS = PERSON + ["current_registration_id"]
MODES = {"insert", "upsert", "update", "delete"}


def _dec(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _typed(body):
    out = {}
    for c, v in body.items():
        if c == "debt_rate":
            out[c] = _dec(v)
        elif c in ("age", "dependent_children") and v is not None:
            out[c] = int(v)
        else:
            out[c] = v
    return out


def _valid_messages(path):
    msgs = pd.read_parquet(path).drop_duplicates("seq").sort_values("seq")
    ok = []
    for m in msgs.itertuples():
        mode = m.subject.split(".")[-1]
        if m.target_table is None or m.table_pk is None or mode not in MODES:
            continue
        try:
            body = json.loads(m.body)
        except (ValueError, TypeError):
            continue
        if not isinstance(body, dict):
            continue
        ok.append((m.seq, m.target_table, m.table_pk, mode, body))
    return ok


def _rules_pass(row):
    checks = [
        row.get("marital_status") is None or row["marital_status"] in ("single", "couple", "married", "divorced", "widowed"),
        row.get("gender") is None or row["gender"] in ("M", "F"),
        row.get("age") is None or 18 <= row["age"] <= 100,
        row.get("debt_rate") is None or row["debt_rate"] >= 0,
        row.get("dependent_children") is None or row["dependent_children"] >= 0,
    ]
    return all(checks)


def brute_force_customers(path):
    """Apply customer messages one at a time, in seq order, to a dict keyed by person key."""
    messages = _valid_messages(path)
    plates = {b.get("registration_id") for _, t, _, _, b in messages if t == "customer_car_registration"}
    state = {}
    for _, table, pk, mode, body in messages:
        if table != "customer" or pk != ",".join(PERSON):
            continue
        row = _typed(body)
        key = tuple(row.get(c) for c in PERSON)
        if mode != "delete":
            plate = row.get("current_registration_id")
            if plate is not None and plate not in plates:
                continue
            if not _rules_pass(row):
                continue
        if mode == "delete":
            state.pop(key, None)
        elif mode == "insert":
            if key not in state:
                state[key] = {c: row.get(c) for c in CUSTOMER_COLS}
        elif mode == "upsert":
            if key in state:
                state[key].update({c: row[c] for c in CUSTOMER_COLS if c in row})
            else:
                state[key] = {c: row.get(c) for c in CUSTOMER_COLS}
        elif mode == "update" and key in state:
            state[key].update({c: row[c] for c in CUSTOMER_COLS if c in row})
    return sorted((tuple(str(v) if v is not None else None for v in r.values()) for r in state.values()), key=repr)


def test_route_changes_accounts_for_every_seq(spark):
    src = data_dir("sf0.01")
    msgs = read_table(spark, src, "change_messages")
    routed = route_changes(msgs)
    assert routed.count() == msgs.select("seq").distinct().count()
    bad = routed.where(F.size("reasons") > 0)
    assert bad.count() > 0
    assert routed.where(F.size("reasons") == 0).where(~F.col("mode").isin("insert", "upsert", "update", "delete")).count() == 0


def brute_force_lookups(path):
    """Registration upserts one at a time: find or create the car, then the plate keeps its first car."""
    cars, plates = {}, {}
    car_cols = ["brand", "name", "power", "length", "seating_capacity", "number_doors", "color", "used"]
    for _, table, _, mode, body in _valid_messages(path):
        if table != "customer_car_registration" or mode != "upsert":
            continue
        look = body.get("car_id") or {}
        match = look.get("match") or {}
        key = tuple(match.get(c) for c in car_cols)
        price = _dec(match.get("price"))
        if key in cars:
            if look.get("allowUpdate"):
                cars[key] = price
        elif look.get("allowInsert"):
            cars[key] = price
        else:
            continue
        plates.setdefault(body.get("registration_id"), key)
    return sorted(((p, *k, cars[k]) for p, k in plates.items()), key=repr)


def _unchanged_repeats(rows):
    """Rows equal (plate and car) to the previous row of their plate."""
    pdf = rows.toPandas().sort_values("row_seq")
    cols = [c for c in pdf.columns if c != "row_seq"]
    last, repeats = {}, 0
    for r in pdf.itertuples(index=False):
        content = tuple(str(getattr(r, c)) for c in cols)
        if last.get(r.registration_id) == content:
            repeats += 1
        last[r.registration_id] = content
    return repeats


def test_text_after_a_json_object_is_a_bad_body(spark):
    bodies = ['{"a":1}', '{"a":{"b":[1]}} ', '{"a":1} x', '{"a":1},{"b":2}', "[1]", "{", "", None]
    rows = [(n, "databus.customer.insert", "customer", "age", b) for n, b in enumerate(bodies)]
    routed = route_changes(spark.createDataFrame(rows, "seq long, subject string, target_table string, table_pk string, body string"))
    assert {r.seq for r in routed.where(F.size("reasons") == 0).collect()} == {0, 1}


def test_fold_reads_its_events_a_few_times_only(spark):
    """Decoding events is the costly part of a feed; the steps of a fold must not multiply it."""
    from dealerlake.operators.changes import fold_events

    rows = [(1, "insert", "a", "a", 1, True), (2, "update", "a", "a", 2, True), (3, "delete", "b", "b", None, False), (4, "upsert", "b", "b", 5, True)]
    events = spark.createDataFrame(rows, "seq long, mode string, _k string, k string, v int, _p_v boolean")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    events = events.withColumn("_k", F.to_json(F.struct("k")))
    base = spark.createDataFrame([("b", 9), ("c", 7)], "k string, v int")
    folded = fold_events(events.mapInArrow(counted, events.schema), ["k"], ["k", "v"], base)
    assert sorted((r.k, r.v, r["_first"]) for r in folded.collect()) == [("a", 2, 1), ("b", 5, 4), ("c", 7, None)]
    assert seen.value <= 4 * len(rows)
