"""Column functions on small hand-made rows, including the messy spellings of the raw files."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealerlake.functions import columns as fn
from dealerlake.functions import rules


def one(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col).collect()]


def test_marital_rules_in_order(spark):
    got = one(spark, fn.normalize_marital("x"), ["Célibataire", "C�libataire", "Divorcée", "Divorcé", "En Couple",
                                                  "Marié(e)", "Seule", "Seul", None])
    assert got == ["single", "single", "divorced", "Divorcé", "couple", "married", "single", "single", None]


def test_gender_rules(spark):
    got = one(spark, fn.normalize_gender("x"), ["Masculin", "Féminin", "F�minin", "Homme", "Femme", " Femme", "M", "F"])
    assert got == ["M", "F", "F", "M", "F", " F", "M", "F"]


def test_colour_rewrites_are_unanchored(spark):
    assert one(spark, fn.normalize_color("x"), ["bleu nuit", "Gris", "rouge", "noir"]) == ["blue nuit", "Gris", "red", "black"]


def test_length_exact_lookup(spark):
    assert one(spark, fn.normalize_length("x"), ["courte", "très longue", "tr�s longue", "Longue"]) == [
        "short", "very_long", "tr�s longue", "Longue"]
    assert one(spark, fn.normalize_length("x", "unknown"), ["longue", None]) == ["long", "unknown"]


def test_brand_repair_and_upper_case(spark):
    assert one(spark, fn.repair_brand("x"), ["Hyundaï", "Hyundaî", "Hyundai", "Kesmi"]) == ["HYUNDAI"] * 3 + ["KESMI"]


@pytest.mark.parametrize(
    "text, want",
    [
        ("+4 140€ 1", Decimal("4140.00")),
        ("-2 900€", Decimal("-2900.00")),
        ("-", Decimal("0.00")),
        ("- ", None),
        ("+Â7 270€ 1", Decimal("7270.00")),
        ("Â664€", Decimal("664.00")),
        ("n/a", None),
        ('"1 017€"', Decimal("1017.00")),
    ],
)
def test_euro_amounts(spark, text, want):
    assert one(spark, fn.parse_euro_amount("x"), [text]) == [want]


def test_make_and_model_split(spark):
    labels = ["Kesmi EV 6", "ORLAN LYRA 2.0", '"ZENTEK VELA EV 6"', "Orlan Vela Sport", "Terra Nova Mistral Confort"]
    assert one(spark, fn.split_brand("x"), labels) == ["KESMI", "ORLAN", "ZENTEK", "ORLAN", "TERRA"]
    assert one(spark, fn.split_model("x"), labels) == ["KESMI 6", "LYRA 2.0", "VELA EV 6", "ORLAN VELA SPORT", "TERRA NOVA MISTRAL CONFORT"]


def test_numbers_truncate_and_malformed_is_null(spark):
    assert one(spark, fn.to_int("x"), ["25.5", "-1", "?", "", "21 490", "101"]) == [25, -1, None, None, None, 101]
    assert one(spark, fn.to_decimal("x"), ["515.5", "+12", "abc"]) == [Decimal("515.50"), Decimal("12.00"), None]


def test_flags(spark):
    assert one(spark, fn.parse_bool("x"), ["true", "FALSE", "True", "oui", None]) == [True, False, True, None, None]


def test_income_rounds_half_away_from_zero(spark):
    got = one(spark, fn.derive_income(F.col("x")), [Decimal("1000.00"), Decimal("297.00"), Decimal("533.00")], "decimal(18,2)")
    assert got == [Decimal("3333.33"), Decimal("990.00"), Decimal("1776.67")]


def test_round_to_hundred(spark):
    got = one(spark, fn.round_to_multiple(F.col("x")), [Decimal("149"), Decimal("150"), Decimal("250"), None], "decimal(18,2)")
    assert got == [Decimal("100"), Decimal("200"), Decimal("300"), None]


def test_co2_bands_are_right_closed(spark):
    label = fn.bucket_ranges(F.col("x"), rules.CO2_BANDS, rules.CO2_BAND_ABOVE, rules.CO2_BAND_ELSE)
    got = one(spark, label, [0.0, 100.0, 100.5, 300.0, 450.0, 500.0, 501.0, -1.0], "double")
    assert got == ["0-100", "0-100", "101-200", "201-300", "301-400", "301-400", "500+", "N"]


def test_age_bands(spark):
    assert one(spark, fn.age_band(F.col("x")), [18, 25, 26, 45, 46, None], "int") == ["18-25", "18-25", "26-35", "36-45", "46+", "46+"]


def test_enum_order(spark):
    df = spark.createDataFrame([(c,) for c in ["red", "white", "grey", "blue", "black"]], "c string")
    got = [r[0] for r in df.orderBy(fn.enum_position("c", rules.COLOR_DOMAIN)).collect()]
    assert got == rules.COLOR_DOMAIN


def test_concat_skips_nulls(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string")
    assert [r[0] for r in df.select(fn.concat_label("a", "b")).collect()] == ["A B", "A"]
