"""Dashboard and chart queries over the warehouse.

Each function takes a :class:`~dealerlake.plans.warehouse.Warehouse` and returns
a lazy DataFrame. Aggregations are plain ``groupBy``s (partial aggregation
before the shuffle); joins go through :func:`owned_cars`, which joins the large
customer table to registrations by plate and then to the small car table.
Ordering follows the dashboards: PostgreSQL sorts NULL as the largest value,
so ascending sorts put NULL last and descending sorts put it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import columns as fn
from dealerlake.functions import rules
from dealerlake.plans.warehouse import Warehouse


def mean(c: str | Column) -> Column:
    """Mean of non-NULL values as double, summed exactly before dividing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("double") / F.count(c)


def count_if(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def owned_cars(wh: Warehouse) -> DataFrame:
    """Customers joined to their registration, then to its car; misses drop out."""
    cust = wh.table("dealer_customer")
    regs = wh.table("customer_car_registration")
    cars = wh.table("catalog_car")
    owned = cust.join(regs, cust["current_registration_id"] == regs["registration_id"], "inner")
    return owned.join(cars.withColumnRenamed("id", "car_id").drop("category_id"), "car_id", "inner")


def registered_cars(wh: Warehouse) -> DataFrame:
    regs = wh.table("customer_car_registration")
    cars = wh.table("catalog_car").withColumnRenamed("id", "car_id")
    return regs.join(cars, "car_id", "inner")


# --- catalog -------------------------------------------------------------------------------

def cars_per_brand(wh: Warehouse) -> DataFrame:
    return wh.table("catalog_car").groupBy("brand").agg(F.count(F.lit(1)).alias("car_count"))


def brand_price_stats(wh: Warehouse) -> DataFrame:
    return wh.table("catalog_car").groupBy("brand").agg(
        F.count(F.lit(1)).alias("car_count"), mean("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    )


def brand_avg_power(wh: Warehouse) -> DataFrame:
    out = wh.table("catalog_car").groupBy("brand").agg(mean("power").alias("avg_power"))
    return out.orderBy(F.col("avg_power").desc_nulls_first(), "brand")


def cars_by_color(wh: Warehouse) -> DataFrame:
    return wh.table("catalog_car").groupBy("color").agg(F.count(F.lit(1)).alias("total_cars")).select("total_cars", "color")


def price_by_color(wh: Warehouse) -> DataFrame:
    out = wh.table("catalog_car").groupBy("color").agg(mean("price").alias("avg_price"))
    return out.orderBy(fn.enum_position("color", rules.COLOR_DOMAIN).asc_nulls_last(), "color")


def power_distribution(wh: Warehouse) -> DataFrame:
    out = wh.table("catalog_car").groupBy("power").agg(F.count(F.lit(1)).alias("car_count"))
    return out.orderBy(F.col("power").asc_nulls_last())


def power_vs_co2(wh: Warehouse) -> DataFrame:
    return wh.table("catalog_car").groupBy("power").agg(
        mean("co2_emissions").alias("avg_co2_emissions"), mean("price").alias("avg_price")
    )


def longest_cars(wh: Warehouse, k: int = 5) -> DataFrame:
    """Top-k distinct (name, length, seats) by declared length order, descending."""
    tuples = wh.table("catalog_car").select("name", "length", "seating_capacity").distinct()
    pos = fn.enum_position("length", rules.LENGTH_DOMAIN)
    return tuples.orderBy(pos.desc(), "name", "seating_capacity").limit(k)


def power_co2_pairs(wh: Warehouse) -> DataFrame:
    """Every (car power, same-brand CO2 figure) pair, for a scatter chart."""
    cars = wh.table("catalog_car").select("brand", F.col("power").alias("avg_power"))
    co2 = wh.table("brand_co2_emissions").select("brand", F.col("co2_emissions").alias("avg_co2_emissions"))
    return cars.join(co2, "brand", "inner").select("avg_power", "avg_co2_emissions")


def brand_price_vs_co2(wh: Warehouse) -> DataFrame:
    """Per brand, means over the car x CO2-model pairing without forming it.

    Pair means equal per-side means (each car repeats once per CO2 row), and the
    pair count is the product of the two counts, so both sides are aggregated
    first and joined on brand: no fan-out.
    """
    cars = wh.table("catalog_car").groupBy("brand").agg(
        F.count(F.lit(1)).alias("_cars"), mean("price").alias("avg_price"))
    co2 = wh.table("brand_co2_emissions").groupBy("brand").agg(
        F.count(F.lit(1)).alias("_co2"), mean("co2_emissions").alias("avg_co2_emissions"))
    out = cars.join(co2, "brand", "inner")
    return out.select("brand", "avg_price", "avg_co2_emissions", (F.col("_cars") * F.col("_co2")).alias("car_count"))


# --- registrations and owners --------------------------------------------------------------

def top_registered_brands(wh: Warehouse, k: int = 5) -> DataFrame:
    out = registered_cars(wh).groupBy("brand").agg(F.count(F.lit(1)).alias("registration_count"))
    return out.orderBy(F.col("registration_count").desc(), "brand").limit(k)


def registrations_by_body(wh: Warehouse) -> DataFrame:
    return registered_cars(wh).groupBy("seating_capacity", "number_doors").agg(
        F.count(F.lit(1)).alias("registration_count"))


def _price_by_income(wh: Warehouse, cond: Column) -> DataFrame:
    out = owned_cars(wh).where(cond).groupBy(F.col("income").alias("customer_income")).agg(
        mean("price").alias("avg_car_price"))
    return out.orderBy(F.col("customer_income").asc_nulls_last())


def price_by_income_low(wh: Warehouse) -> DataFrame:
    return _price_by_income(wh, F.col("income").between(0, 1000))


def price_by_income_mid(wh: Warehouse) -> DataFrame:
    return _price_by_income(wh, (F.col("income") > 1000) & (F.col("income") <= 2200))


def price_by_income_high(wh: Warehouse) -> DataFrame:
    return _price_by_income(wh, F.col("income") > 2200)


def brand_owner_profile(wh: Warehouse) -> DataFrame:
    out = owned_cars(wh).groupBy("brand").agg(mean("income").alias("avg_income"), mean("age").alias("avg_age"))
    return out.orderBy(F.col("avg_income").desc_nulls_first(), "brand")


def brand_overview(wh: Warehouse) -> DataFrame:
    """Flagship: per brand of owned cars, price and power means, owners, max CO2, men, women."""
    return owned_cars(wh).groupBy("brand").agg(
        mean("price").alias("avgprice"),
        mean("power").alias("avgpower"),
        F.count(F.lit(1)).alias("countclients"),
        F.max("co2_emissions").alias("maxemissions"),
        count_if(F.col("gender") == "M").alias("male"),
        count_if(F.col("gender") == "F").alias("female"),
    )


def brand_gender_long(wh: Warehouse) -> DataFrame:
    """The flagship's men and women counts as one row per brand and gender."""
    return brand_overview(wh).select("brand", "male", "female").unpivot("brand", ["male", "female"], "gender", "value")


# --- CO2 sheet ----------------------------------------------------------------------------

def co2_table(wh: Warehouse) -> DataFrame:
    return wh.table("brand_co2_emissions")


def co2_models_per_brand(wh: Warehouse) -> DataFrame:
    out = wh.table("brand_co2_emissions").groupBy("brand").agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("count").desc(), "brand")


def co2_avg_emitters(wh: Warehouse) -> DataFrame:
    out = wh.table("brand_co2_emissions").where(F.col("co2_emissions") > 0).groupBy("brand").agg(
        mean("co2_emissions").alias("avg"))
    return out.orderBy(F.col("avg").asc_nulls_last(), "brand")


def brand_energy_cost(wh: Warehouse) -> DataFrame:
    out = wh.table("brand_co2_emissions").groupBy("brand").agg(mean("energy_cost").alias("avg_energy_cost"))
    return out.orderBy(F.col("avg_energy_cost").desc_nulls_first(), "brand")


def bonus_malus_split(wh: Warehouse) -> DataFrame:
    bm = F.col("bonus_malus")
    cat = F.when(bm >= 0, "B").when(bm < 0, "M").otherwise("N")
    return wh.table("brand_co2_emissions").groupBy(cat.alias("bonus_malus_category")).agg(F.count(F.lit(1)).alias("count"))


def _energy_models(wh: Warehouse, order: Column, k: int) -> DataFrame:
    co2 = wh.table("brand_co2_emissions")
    out = co2.select(fn.concat_label("brand", "car_name").alias("brand_car_name"), "energy_cost")
    return out.orderBy(order, "brand_car_name").limit(k)


def cheapest_energy_models(wh: Warehouse, k: int = 3) -> DataFrame:
    return _energy_models(wh, F.col("energy_cost").asc_nulls_last(), k)


def costliest_energy_models(wh: Warehouse, k: int = 3) -> DataFrame:
    return _energy_models(wh, F.col("energy_cost").desc_nulls_first(), k)


def co2_histogram(wh: Warehouse) -> DataFrame:
    co2 = wh.table("brand_co2_emissions").where(F.col("co2_emissions").isNotNull())
    label = fn.bucket_ranges("co2_emissions", rules.CO2_BANDS, rules.CO2_BAND_ABOVE, rules.CO2_BAND_ELSE)
    out = co2.groupBy(label.alias("co2_emissions_range")).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy("co2_emissions_range")


def bonus_malus_coverage(wh: Warehouse) -> DataFrame:
    out = wh.table("brand_co2_emissions").groupBy("brand").agg(F.count("bonus_malus").alias("with_bonus_malus"))
    return out.orderBy("with_bonus_malus", "brand")


# --- customers ----------------------------------------------------------------------------

def _by_gender(df: DataFrame, *groups: Column | str) -> DataFrame:
    return df.groupBy(*groups).agg(
        count_if(F.col("gender") == "M").alias("male_customers"),
        count_if(F.col("gender") == "F").alias("female_customers"),
    )


def customers_age_gender(wh: Warehouse) -> DataFrame:
    return _by_gender(wh.table("dealer_customer"), fn.age_band("age").alias("age_group"))


def second_car_gender(wh: Warehouse) -> DataFrame:
    return _by_gender(wh.table("dealer_customer"), "has_second_car")


def marital_gender(wh: Warehouse) -> DataFrame:
    return _by_gender(wh.table("dealer_customer"), "marital_status")


def debt_by_income(wh: Warehouse) -> DataFrame:
    out = wh.table("dealer_customer").groupBy("income").agg(mean("debt_rate").alias("avg_debt_rate"))
    return out.orderBy(F.col("income").asc_nulls_last())


def customers_by_age(wh: Warehouse) -> DataFrame:
    return wh.table("dealer_customer").groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def customers_by_children(wh: Warehouse) -> DataFrame:
    return wh.table("dealer_customer").groupBy("dependent_children").agg(F.count(F.lit(1)).alias("count"))


def customers_by_gender(wh: Warehouse) -> DataFrame:
    label = fn.exact_recode("gender", [("F", "Femme"), ("M", "Homme")], "Autre")
    return wh.table("dealer_customer").groupBy(label.alias("gender_format")).agg(F.count(F.lit(1)).alias("count"))


def income_by_marital(wh: Warehouse) -> DataFrame:
    return wh.table("dealer_customer").groupBy("marital_status").agg(mean("income").alias("avg_income"))


# --- prospects ----------------------------------------------------------------------------

def prospects_by_age_band(wh: Warehouse) -> DataFrame:
    out = wh.table("customer_marketing").groupBy(fn.age_band("age").alias("age_group")).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy("age_group")


def prospects_by_gender(wh: Warehouse) -> DataFrame:
    return wh.table("customer_marketing").groupBy("gender").agg(F.count(F.lit(1)).alias("count"))


def prospects_by_children(wh: Warehouse) -> DataFrame:
    out = wh.table("customer_marketing").groupBy("dependent_children").agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("dependent_children").asc_nulls_last())


def prospects_by_debt(wh: Warehouse) -> DataFrame:
    band = fn.round_to_multiple("debt_rate", 100).alias("debt_range")
    out = wh.table("customer_marketing").groupBy(band).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("debt_range").asc_nulls_last())


def top_income_ages(wh: Warehouse, k: int = 5) -> DataFrame:
    out = wh.table("customer_marketing").groupBy("age").agg(F.max("income").alias("max_income"))
    return out.orderBy(F.col("max_income").desc_nulls_first(), F.col("age").asc_nulls_last()).limit(k)


# --- table dumps --------------------------------------------------------------------------

def catalog_table(wh: Warehouse) -> DataFrame:
    return wh.table("catalog_car")


def customer_table(wh: Warehouse) -> DataFrame:
    return wh.table("dealer_customer")


def prospect_table(wh: Warehouse) -> DataFrame:
    return wh.table("customer_marketing")
