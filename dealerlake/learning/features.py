"""Feature tables for clustering cars and recommending cars to people.

Features are built with Column expressions; vocabularies (brand, colour and
model names) are indexed with MLlib's ``StringIndexer`` in ascending order, so
only the vocabulary, not the rows, reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import columns as fn
from dealerlake.functions import rules
from dealerlake.operators import keys as K
from dealerlake.plans.warehouse import CAR_KEY, PERSON_KEY

CAR_FEATURES = [
    "f_bonus_malus", "f_co2_emissions", "f_energy_cost", "f_number_doors", "f_power", "f_price",
    "f_seating_capacity", "f_used", "f_brand", "f_color", "f_name", "f_length",
]
PERSON_FEATURES = [
    "f_age", "f_gender", "f_debt_rate", "f_income", "f_marital_status", "f_dependent_children", "f_has_second_car",
]
# Length codes: the domain's values in ascending text order.
LENGTH_CODES = {v: float(i) for i, v in enumerate(sorted(rules.LENGTH_DOMAIN))}


def alphabetical_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """0-based rank of each value among the column's distinct values, ascending binary order."""
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)
    return model.transform(df).withColumn(out, F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.col(out)))


def car_features(cars: DataFrame) -> DataFrame:
    """Twelve unscaled numeric features per car (CO2 columns NULL as 0)."""
    df = cars.select(
        *CAR_KEY, "id", "price", "bonus_malus", "co2_emissions", "energy_cost",
    )
    for c, out in (("brand", "f_brand"), ("color", "f_color"), ("name", "f_name")):
        df = alphabetical_codes(df, c, out)
    length = fn.exact_recode("length", [(k, str(v)) for k, v in LENGTH_CODES.items()], F.lit(None).cast("string"))
    return df.select(
        *CAR_KEY, "id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}") for c in ("bonus_malus", "co2_emissions", "energy_cost")],
        F.col("number_doors").cast("double").alias("f_number_doors"),
        F.col("power").cast("double").alias("f_power"),
        F.col("price").cast("double").alias("f_price"),
        F.col("seating_capacity").cast("double").alias("f_seating_capacity"),
        F.col("used").cast("double").alias("f_used"),
        "f_brand", "f_color", "f_name",
        length.cast("double").alias("f_length"),
    )


def _person_feature_columns() -> list[Column]:
    marital = fn.exact_recode("marital_status", [(k, str(v)) for k, v in rules.MARITAL_CODES.items()], F.lit(None).cast("string"))
    gender = fn.exact_recode("gender", [(k, str(v)) for k, v in rules.GENDER_CODES.items()], F.lit(None).cast("string"))
    return [
        F.col("age").cast("double").alias("f_age"),
        gender.cast("double").alias("f_gender"),
        F.col("debt_rate").cast("double").alias("f_debt_rate"),
        F.col("income").cast("double").alias("f_income"),
        marital.cast("double").alias("f_marital_status"),
        F.col("dependent_children").cast("double").alias("f_dependent_children"),
        F.when(F.col("has_second_car"), 1.0).otherwise(0.0).alias("f_has_second_car"),
    ]


def customer_features(view_customers: DataFrame) -> DataFrame:
    """Seven features and the owned car's labels per customer; rows with a NULL feature drop."""
    df = view_customers.select(
        *PERSON_KEY, *_person_feature_columns(),
        fn.concat_label("car.brand", "car.name").alias("label_brand_name"),
        F.col("car.id").alias("label_car_id"), F.col("car.category_id").alias("label_category_id"),
    )
    return df.na.drop(subset=PERSON_FEATURES)


def prospect_features(prospects: DataFrame) -> DataFrame:
    """The same seven features for prospects, keeping their id."""
    df = prospects.select("id", *PERSON_KEY, *_person_feature_columns())
    return df.na.drop(subset=PERSON_FEATURES)


def train_test_split(df: DataFrame, key: list[str], test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Deterministic split by a seeded hash of the key: reruns and partitionings agree."""
    u = F.pmod(F.xxhash64(*[F.col(c) for c in key], F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(u < test_share, "test").otherwise("train"))


def scaling_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Population mean and standard deviation per column: one aggregate row to the driver."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in cols}


def standard_scale(df: DataFrame, cols: list[str], stats: dict[str, tuple[float, float]] | None = None,
                   prefix_from: str = "f_", prefix_to: str = "s_") -> DataFrame:
    """(x - mean) / population sd per column (a constant column gives 0).

    ``stats`` defaults to the statistics of ``df`` itself; pass training-row
    statistics to scale other rows the same way.
    """
    stats = stats or scaling_stats(df, cols)
    out = [F.col(c) for c in df.columns]
    for c in cols:
        mean, sd = stats[c]
        scaled = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        out.append(scaled.alias(c.replace(prefix_from, prefix_to, 1)))
    return df.select(*out)


def model_frequency_index(registrations: DataFrame) -> DataFrame:
    """Registered brand-and-model labels coded by popularity (0 = most registered, ties by label)."""
    labels = registrations.where(F.col("brand").isNotNull() & F.col("name").isNotNull()).select(
        fn.concat_label("brand", "name").alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("registrations"))
    ordered = counts.withColumn("_o", F.struct((-F.col("registrations")).alias("n"), F.col("label").alias("l")))
    coded = K.assign_ids(ordered, "_o", "_id")
    return coded.select("label", "registrations", (F.col("_id") - 1).cast("int").alias("code"))
