"""Cleaning jobs: raw French-language files to typed warehouse rows.

Every function is ``DataFrame -> DataFrame`` and runs as one narrow stage of
built-in expressions (no shuffle, no Python per row). Rows that fail a domain
rule are not dropped silently: they keep a ``reasons`` array, and the writer
stores accepted and quarantined rows in one pass, split by a ``status``
partition column.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import columns as fn
from dealerlake.functions import rules
from dealerlake.operators import constraints as C
from dealerlake.sources.raw import CLIENT_COLUMNS, PROSPECT_COLUMNS, PROSPECT_RECORD_KEYS

log = logging.getLogger(__name__)

CUSTOMER_OUT = [
    "row_seq", "age", "gender", "debt_rate", "income", "marital_status",
    "dependent_children", "has_second_car", "current_registration_id",
]
PROSPECT_CSV_OUT = ["row_seq", "age", "gender", "debt_rate", "income", "marital_status", "dependent_children", "has_second_car"]
PROSPECT_RECORD_OUT = ["seq", "age", "gender", "debt_rate", "income", "marital_status", "dependent_children", "has_second_car"]
CAR_COLUMNS = ["brand", "name", "power", "length", "seating_capacity", "number_doors", "color", "used", "price"]
REGISTRATION_OUT = ["row_seq", "registration_id", *CAR_COLUMNS]
CATALOG_OUT = ["doc_id", *CAR_COLUMNS]
CO2_OUT = ["row_seq", "brand", "car_name", "bonus_malus", "co2_emissions", "energy_cost"]


# --- generic steps -------------------------------------------------------------------------

def union_all(frames: Sequence[DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """Append frames by position, keeping duplicates; a schema mismatch is logged.

    Columns are renamed positionally to ``names`` (or the first frame's names),
    whatever each file's header said.
    """
    frames = list(frames)
    target = list(names) if names else frames[0].columns
    out = None
    for i, f in enumerate(frames):
        if [fl.dataType for fl in f.schema.fields] != [fl.dataType for fl in frames[0].schema.fields] or f.columns != frames[0].columns:
            log.warning("schema of input %d differs from the first input: %s vs %s", i, f.columns, frames[0].columns)
        f = f.toDF(*target)
        out = f if out is None else out.unionByName(f)
    return out


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols))


def not_placeholder(cols_to_values: dict[str, Sequence[str]]) -> Column:
    """True when no column holds one of its placeholders (exact, case-sensitive)."""
    cond = F.lit(True)
    for c, values in cols_to_values.items():
        cond = cond & ~F.coalesce(F.col(c).isin(list(values)), F.lit(False))
    return cond


def _person_placeholders() -> dict[str, Sequence[str]]:
    return {
        "sexe": rules.LABEL_PLACEHOLDERS,
        "situation_familiale": rules.LABEL_PLACEHOLDERS,
        "deuxieme_voiture": rules.FLAG_PLACEHOLDERS,
        "age": rules.NUMBER_PLACEHOLDERS,
        "taux": rules.NUMBER_PLACEHOLDERS,
        "nb_enfants_acharge": rules.NUMBER_PLACEHOLDERS,
    }


def _person_columns() -> list[Column]:
    debt = fn.to_decimal("taux")
    return [
        fn.to_int("age").alias("age"),
        fn.normalize_gender("sexe").alias("gender"),
        debt.alias("debt_rate"),
        fn.derive_income(debt).alias("income"),
        fn.normalize_marital("situation_familiale").alias("marital_status"),
        fn.to_int("nb_enfants_acharge").alias("dependent_children"),
        fn.parse_bool("deuxieme_voiture").alias("has_second_car"),
    ]


def person_rules(max_age: int | None) -> list[C.Rule]:
    age = C.in_range("age_range", "age", 18, max_age) if max_age is not None else C.at_least("age_range", "age", 18)
    return [
        C.in_domain("marital_status_enum", "marital_status", rules.MARITAL_DOMAIN),
        C.in_domain("gender_enum", "gender", rules.GENDER_DOMAIN),
        age,
        C.at_least("debt_rate_range", "debt_rate", 0),
        C.at_least("dependent_children_range", "dependent_children", 0),
    ]


# --- customers and prospects ---------------------------------------------------------------

def clean_customers(raw: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """Customer files to typed customers, with a ``reasons`` array (empty = kept).

    Accepts one frame or one per file; several are unioned by position.
    """
    frames = [raw] if isinstance(raw, DataFrame) else list(raw)
    df = union_all(frames) if len(frames) > 1 else frames[0]
    df = drop_nulls(df, CLIENT_COLUMNS).where(not_placeholder(_person_placeholders()))
    typed = df.select("row_seq", *_person_columns(), F.upper("immatriculation").alias("current_registration_id"))
    return C.with_reasons(typed, person_rules(100)).select(*CUSTOMER_OUT, "reasons")


def clean_prospects_csv(raw: DataFrame) -> DataFrame:
    """Prospect CSV rows to typed prospects; age has no upper bound."""
    df = drop_nulls(raw, PROSPECT_COLUMNS).where(not_placeholder(_person_placeholders()))
    typed = df.select("row_seq", *_person_columns())
    return C.with_reasons(typed, person_rules(None)).select(*PROSPECT_CSV_OUT, "reasons")


def _json_int(v: Column, text: Column) -> Column:
    """A record's integer: a JSON number truncated toward zero, or integer text."""
    is_text = F.schema_of_variant(v) == "STRING"
    from_text = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("int"))
    return F.when(is_text, from_text).otherwise(text.try_cast("double").try_cast("int"))


def clean_prospects_records(records: DataFrame, seq: str = "seq", value: str = "value") -> DataFrame:
    """The prospect record list (JSON strings) to typed prospects with ``reasons``.

    A value that is not an object with all six keys is quarantined; records
    with a placeholder in any field are dropped; numbers that do not parse,
    unknown labels, age below 18 or negative children are quarantined.
    """
    keys = F.json_object_keys(F.col(value))
    missing = F.array_except(F.array(*[F.lit(k) for k in PROSPECT_RECORD_KEYS]), keys)
    has_all = F.coalesce(F.size(missing) == 0, F.lit(False)) & fn.is_json_object(F.col(value))
    parsed = F.from_json(F.col(value), "struct<" + ",".join(f"`{k}`:string" for k in PROSPECT_RECORD_KEYS) + ">")
    variant = F.try_parse_json(F.col(value))
    # The record is the one element of an array, so that it is parsed once and not for each of its fields.
    placeholder = F.exists(F.array(parsed), lambda r: fn.any_in([r.getField(k) for k in PROSPECT_RECORD_KEYS], rules.RECORD_PLACEHOLDERS))
    df = records.where(~(placeholder & has_all)).select(F.col(seq).alias("seq"), has_all.alias("_ok"), parsed.alias("r"), variant.alias("_v"))
    texts = [F.col("r").getField(k) for k in PROSPECT_RECORD_KEYS]

    def part(k: str) -> Column:
        return F.variant_get(F.col("_v"), f"$['{k}']", "variant")

    age_t, sexe_t, taux_t, status_t, kids_t, car_t = texts
    debt_text = F.trim(taux_t)
    debt = F.when(F.schema_of_variant(part("taux")) == "STRING", debt_text.try_cast("double")).otherwise(taux_t.try_cast("double"))
    debt_dec = debt.try_cast("decimal(18,2)")
    is_car_text = F.schema_of_variant(part("2eme voiture")) == "STRING"
    typed = df.select(
        "seq",
        "_ok",
        _json_int(part("age"), age_t).alias("age"),
        fn.normalize_gender(sexe_t).alias("gender"),
        debt_dec.alias("debt_rate"),
        fn.derive_income(debt_dec).alias("income"),
        fn.normalize_marital(status_t).alias("marital_status"),
        _json_int(part("nbEnfantsAcharge"), kids_t).alias("dependent_children"),
        F.coalesce(is_car_text & (F.lower(car_t) == "true"), F.lit(False)).alias("has_second_car"),
    )
    typed = typed.withColumns({
        "_bad_age": F.col("age").isNull(),
        "_bad_kids": F.col("dependent_children").isNull(),
        "_bad_debt": F.col("debt_rate").isNull(),
    })
    checks = [
        C.Rule("not_a_complete_record", F.col("_ok")),
        C.Rule("age_not_a_number", ~F.col("_bad_age")),
        C.Rule("dependent_children_not_a_number", ~F.col("_bad_kids")),
        C.Rule("debt_rate_not_a_number", ~F.col("_bad_debt")),
        C.Rule("marital_status_enum", F.coalesce(F.col("marital_status").isin(rules.MARITAL_DOMAIN), F.lit(False))),
        C.Rule("gender_enum", F.coalesce(F.col("gender").isin(rules.GENDER_DOMAIN), F.lit(False))),
        C.at_least("age_range", "age", 18),
        C.at_least("dependent_children_range", "dependent_children", 0),
    ]
    return C.with_reasons(typed, checks).select(*PROSPECT_RECORD_OUT, "reasons")


# --- cars ----------------------------------------------------------------------------------

def _car_numbers() -> list[Column]:
    return [
        fn.to_int("puissance").alias("power"),
        fn.to_int("nb_places").alias("seating_capacity"),
        fn.to_int("nb_portes").alias("number_doors"),
        fn.parse_bool("occasion").alias("used"),
        fn.to_decimal("prix").alias("price"),
    ]


def _car_select(length: Column, color: Column) -> list[Column]:
    power, seats, doors, used, price = _car_numbers()
    return [
        fn.repair_brand("marque").alias("brand"),
        F.upper("nom").alias("name"),
        power,
        length.alias("length"),
        seats,
        doors,
        color.alias("color"),
        used,
        price,
    ]


def clean_registrations(raw: DataFrame) -> DataFrame:
    """Registration lines to typed rows; no domain check (that happens at load)."""
    df = drop_nulls(raw, [c for c in raw.columns if c != "row_seq"])
    cols = _car_select(fn.normalize_length("longueur"), fn.normalize_color("couleur"))
    return df.select("row_seq", F.upper("immatriculation").alias("registration_id"), *cols)


def clean_catalog_documents(docs: DataFrame) -> DataFrame:
    """Catalog documents to typed cars, one per document; unmapped labels become 'unknown'."""
    cols = _car_select(fn.normalize_length("longueur", "unknown"), fn.exact_recode("couleur", rules.COLOR_RULES, "unknown"))
    return docs.select("doc_id", *cols)


def clean_catalog_csv(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Catalog CSV lines to typed cars with ``reasons`` for unknown length or colour."""
    df = drop_nulls(rows, [c for c in rows.columns if c != key])
    typed = df.select(key, *_car_select(fn.normalize_length("longueur"), fn.normalize_color("couleur")))
    checks = [
        C.in_domain("length_enum", "length", rules.LENGTH_DOMAIN),
        C.in_domain("color_enum", "color", rules.COLOR_DOMAIN),
    ]
    return C.with_reasons(typed, checks)


# --- CO2 sheet ----------------------------------------------------------------------------

def clean_co2(raw: DataFrame) -> DataFrame:
    """CO2 sheet lines to typed emission rows on (brand, car_name)."""
    data = [c for c in raw.columns if c != "row_seq"]
    df = drop_nulls(raw, data).drop("c0")
    return df.select(
        "row_seq",
        fn.split_brand("marque_modele").alias("brand"),
        fn.split_model("marque_modele").alias("car_name"),
        fn.parse_euro_amount("bonus_malus").alias("bonus_malus"),
        fn.to_decimal("rejets_co2").alias("co2_emissions"),
        fn.parse_euro_amount("cout_energie").alias("energy_cost"),
    )


# --- landing the prospect list -------------------------------------------------------------

def prospect_list_values(rows: DataFrame) -> DataFrame:
    """Prospect CSV rows as JSON record strings keyed by their landing number."""
    pairs = list(zip(PROSPECT_RECORD_KEYS, PROSPECT_COLUMNS))
    value = fn.json_row(*[F.col(src).alias(key) for key, src in pairs])
    return rows.select("row_seq", value.alias("value"))
