"""Keeping a loaded warehouse up to date, against a message-by-message pass in plain Python. All messages here are made up."""

import json
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealerlake.plans.sync import WarehouseSync
from dealerlake.plans.warehouse import CAR_KEY, PERSON_KEY, SCHEMAS, Warehouse
from dealerlake.storage import TableStore, shared_root

MESSAGE = "seq long, subject string, target_table string, table_pk string, body string"
CARS = [("ALPHA", f"C{n}", 100, "long", 5, 5, "red", False) for n in range(5)]
PEOPLE = [(20 + n, "F", 600.0, "single", 0, False) for n in range(5)]


def message(seq, table, mode, key, body):
    return seq, f"databus.{table}.{mode}", table, ",".join(key), json.dumps(body)


def random_messages(n, seed):
    rng, out = random.Random(seed), []
    for seq in range(n):
        kind = rng.random()
        if kind < 0.6:
            body = dict(zip(PERSON_KEY, rng.choice(PEOPLE)))
            if rng.random() < 0.8:
                body["current_registration_id"] = rng.choice(["P0", "P1", "P2", "P3", "P4", "P9", None])
            out.append(message(seq, "customer", rng.choice(["insert", "upsert", "update", "delete"]), PERSON_KEY, body))
        elif kind < 0.8:
            match = {**dict(zip(CAR_KEY, rng.choice(CARS))), "price": rng.choice([9000.0, 12000.0, 200000.0])}
            look = {"from": "catalog_car", "match": match, "allowInsert": rng.random() < 0.3, "allowUpdate": rng.random() < 0.5}
            out.append(message(seq, "customer_car_registration", "upsert", ["registration_id"], {"registration_id": f"P{rng.randrange(6)}", "car_id": look}))
        elif kind < 0.9:
            body = dict(zip(CAR_KEY, rng.choice(CARS))) | rng.choice([{}, {"price": None}, {"price": 7000.0 + seq}, {"price": 1.0}])
            out.append(message(seq, "catalog_car", rng.choice(["insert", "upsert", "update"]), CAR_KEY, body))
        else:
            body = {"brand": "ALPHA", "car_name": f"M{rng.randrange(2)}"} | rng.choice([{}, {"co2_emissions": 10.0 * rng.randrange(60)}, {"energy_cost": None}])
            out.append(message(seq, "brand_co2_emissions", rng.choice(["upsert", "update", "delete"]), ["brand", "car_name"], body))
    return out


def one_pass(cars, plates, people, co2, messages):
    """All messages in order; which plates are ever registered is known from a pass before."""
    cars, own, co2 = dict(cars), dict(plates), dict(co2)
    good = lambda price: price is not None and 5000 <= price <= 150000
    for seq, subject, table, _, body in sorted(messages):
        mode, body = subject.rsplit(".", 1)[1], json.loads(body)
        if table == "customer_car_registration":
            look, price = body["car_id"], body["car_id"]["match"]["price"]
            key = tuple(look["match"][c] for c in CAR_KEY)
            if key in cars and look["allowUpdate"] or key not in cars:
                if not good(price) or key not in cars and not look["allowInsert"]:
                    continue
                cars[key] = price
            own.setdefault(body["registration_id"], key)
        elif table == "catalog_car":
            key = tuple(body[c] for c in CAR_KEY)
            if key in cars and mode != "insert" and good(body.get("price")) or key not in cars and mode != "update" and good(body.get("price")):
                cars[key] = body["price"]
        elif table == "brand_co2_emissions":
            key = body["brand"], body["car_name"]
            values = {c: v for c, v in body.items() if c not in ("brand", "car_name")}
            if mode == "delete":
                co2.pop(key, None)
            elif (body.get("co2_emissions") or 0) <= 500 and (key in co2 or mode == "upsert"):
                co2[key] = co2.get(key, {}) | values
    rows, history = {k: (p, None) for k, p in people.items()}, []

    def end(key, seq):
        if key in rows:
            history.append((*key, *rows.pop(key), seq))

    for seq, subject, table, _, body in sorted(messages):
        if table != "customer":
            continue
        mode, body = subject.rsplit(".", 1)[1], json.loads(body)
        key, plate = tuple(body[c] for c in PERSON_KEY), body.get("current_registration_id")
        if mode == "delete":
            end(key, seq)
        elif plate is None or plate in own:
            if key not in rows and mode != "update":
                rows[key] = plate, seq
            elif key in rows and mode != "insert" and "current_registration_id" in body and plate != rows[key][0]:
                end(key, seq)
                rows[key] = plate, seq
    history += [(*k, *row, None) for k, row in rows.items()]
    return cars, own, {k: p for k, (p, _) in rows.items()}, co2, history


@pytest.fixture()
def loaded(spark):
    wh = Warehouse(TableStore(spark, f"{shared_root(spark)}/loaded-{uuid.uuid4().hex}"))

    def write(name, rows):
        fields = SCHEMAS[name].fieldNames()
        wh.write(name, spark.createDataFrame([tuple(r.get(c) for c in fields) for r in rows], SCHEMAS[name]), 0)

    write("catalog_car", [{**dict(zip(CAR_KEY, CARS[n])), "id": n + 1, "price": Decimal(8000)} for n in range(2)])
    write("customer_car_registration", [{"registration_id": "P0", "car_id": 1}])
    write("dealer_customer", [{**dict(zip(PERSON_KEY, PEOPLE[n])), "debt_rate": Decimal(600), "customer_id": n + 7, "income": Decimal(2000), "current_registration_id": "P0"} for n in range(2)])
    write("brand_co2_emissions", [{"brand": "ALPHA", "car_name": "M0", "co2_emissions": Decimal(100)}])
    return wh


@pytest.mark.parametrize("seed", [1, 2])
def test_late_messages_give_the_tables_of_one_ordered_pass(spark, loaded, seed):
    messages = random_messages(160, seed)
    sync = WarehouseSync(loaded, f"{shared_root(spark)}/sync-{uuid.uuid4().hex}")
    dealt = random.Random(seed).sample(messages, len(messages))
    frame = lambda rows: spark.createDataFrame(rows, MESSAGE)
    sync.land(frame(dealt[:60]), 0)
    sync.update()
    sync.land(frame(dealt[60:100]), 1)
    sync.land(frame(dealt[60:100] + dealt[:5]), 1)  # a batch that is run again, with messages delivered twice
    sync = WarehouseSync(loaded, sync.root)  # a restart
    sync.land(frame(dealt[100:]), 2)
    wh = sync.update()
    cars, own, people, co2, history = one_pass(
        {CARS[0]: 8000, CARS[1]: 8000}, {"P0": CARS[0]}, {PEOPLE[0]: "P0", PEOPLE[1]: "P0"}, {("ALPHA", "M0"): {"co2_emissions": 100.0}}, messages)
    found = {tuple(r[c] for c in CAR_KEY): r for r in wh.table("catalog_car").collect()}
    assert {k: float(r.price) for k, r in found.items()} == cars
    assert [found[c].id for c in CARS[:2]] == [1, 2] and len({r.id for r in found.values()}) == len(found)
    key_of = {r.id: k for k, r in found.items()}
    assert {r.registration_id: key_of[r.car_id] for r in wh.table("customer_car_registration").collect()} == own
    person = lambda r: tuple(float(r[c]) if c == "debt_rate" else r[c] for c in PERSON_KEY)
    assert {person(r): r.current_registration_id for r in sync.customers().collect()} == people
    assert {(r.brand, r.car_name): r.co2_emissions and float(r.co2_emissions) for r in wh.table("brand_co2_emissions").collect()} == {k: v.get("co2_emissions") for k, v in co2.items()}
    means = [v["co2_emissions"] for v in co2.values() if v.get("co2_emissions") is not None]
    assert {r.co2_emissions and round(float(r.co2_emissions), 4) for r in found.values()} == {round(sum(means) / len(means), 4) if means else None}
    versions = [(*person(r), r.current_registration_id, r.from_seq, r.to_seq) for r in sync.history().collect()]
    assert sorted(versions, key=repr) == sorted(history, key=repr)
    assert sync.dead_letters().where(F.size("reasons") == 0).count() == 0


def test_waiting_messages_are_dead_letters_until_their_parent_lands(spark, loaded):
    sync = WarehouseSync(loaded, f"{shared_root(spark)}/sync-{uuid.uuid4().hex}")
    body = dict(zip(PERSON_KEY, PEOPLE[3])) | {"current_registration_id": "NEW"}
    look = lambda **may: {"match": {**dict(zip(CAR_KEY, CARS[4])), "price": 9000.0}, **may}
    frame = lambda *rows: spark.createDataFrame(list(rows), MESSAGE)
    sync.land(frame(message(9, "customer", "insert", PERSON_KEY, body), message(8, "customer_car_registration", "upsert", ["registration_id"], {"registration_id": "NEW", "car_id": look()}),
                    message(7, "customer", "merge", PERSON_KEY, body)), 0)
    sync.update()
    assert {r.seq: r.reasons for r in sync.dead_letters().collect()} == {9: ["registration_fk"], 8: ["car_missing"], 7: ["unknown_mode"]}
    sync.land(frame(message(5, "catalog_car", "insert", CAR_KEY, dict(zip(CAR_KEY, CARS[4])) | {"price": 9500.0})), 1)
    sync.update()
    assert {r.seq for r in sync.dead_letters().collect()} == {7}
    assert sync.customers().where("current_registration_id = 'NEW'").first().car_price == Decimal("9500.00")
