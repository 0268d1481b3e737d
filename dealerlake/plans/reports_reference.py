"""Reference statements of the dashboard queries in DuckDB SQL, for tests.

Each constant is the final SELECT of one report over the warehouse tables
defined by ``warehouse_reference.sql`` (``w_catalog_car`` and friends);
:func:`over_raw_tables` prefixes that load so a statement runs directly on the
raw tables. Means of decimals are exact sums divided once, as double, which is
how the Spark reports compute them.
"""

from __future__ import annotations

from pathlib import Path

WAREHOUSE_CTES = (Path(__file__).with_name("warehouse_reference.sql")).read_text()

OWNED = """owned AS (
    SELECT c.*, car.brand, car.name, car.power, car.price, car.co2_emissions, car.energy_cost
    FROM w_dealer_customer c
    JOIN w_customer_car_registration r ON r.registration_id = c.current_registration_id
    JOIN w_catalog_car car ON car.id = r.car_id
)"""

REGISTERED = """registered AS (
    SELECT car.* FROM w_customer_car_registration r JOIN w_catalog_car car ON car.id = r.car_id
)"""

BRAND_OVERVIEW = """SELECT brand, CAST(sum(price) AS DOUBLE) / count(price) AS avgprice,
       CAST(sum(power) AS DOUBLE) / count(power) AS avgpower, count(*) AS countclients,
       max(co2_emissions) AS maxemissions,
       count(*) FILTER (WHERE gender = 'M') AS male, count(*) FILTER (WHERE gender = 'F') AS female
FROM owned GROUP BY brand"""

BRAND_CO2_AVERAGE = """SELECT brand, bonus_malus AS average_bonus_malus, co2_emissions AS average_co2_emissions,
       energy_cost AS average_energy_cost FROM brand_avg"""

CARS_PER_BRAND = "SELECT brand, count(*) AS car_count FROM w_catalog_car GROUP BY brand"

PRICE_BY_INCOME_LOW = """SELECT income AS customer_income, CAST(sum(price) AS DOUBLE) / count(price) AS avg_car_price
FROM owned WHERE income BETWEEN 0 AND 1000 GROUP BY income ORDER BY income"""

PRICE_BY_INCOME_MID = """SELECT income AS customer_income, CAST(sum(price) AS DOUBLE) / count(price) AS avg_car_price
FROM owned WHERE income > 1000 AND income <= 2200 GROUP BY income ORDER BY income"""

PRICE_BY_INCOME_HIGH = """SELECT income AS customer_income, CAST(sum(price) AS DOUBLE) / count(price) AS avg_car_price
FROM owned WHERE income > 2200 GROUP BY income ORDER BY income"""

POWER_CO2_PAIRS = """SELECT c.power AS avg_power, b.co2_emissions AS avg_co2_emissions
FROM w_catalog_car c JOIN w_brand_co2_emissions b ON b.brand = c.brand"""

BRAND_PRICE_STATS = """SELECT brand, count(*) AS car_count, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM w_catalog_car GROUP BY brand"""

TOP_REGISTERED_BRANDS = """SELECT brand, count(*) AS registration_count FROM registered
GROUP BY brand ORDER BY registration_count DESC, brand LIMIT 5"""

BRAND_PRICE_VS_CO2 = """SELECT c.brand, CAST(sum(c.price) AS DOUBLE) / count(c.price) AS avg_price,
       CAST(sum(b.co2_emissions) AS DOUBLE) / count(b.co2_emissions) AS avg_co2_emissions, count(*) AS car_count
FROM w_catalog_car c JOIN w_brand_co2_emissions b ON b.brand = c.brand GROUP BY c.brand"""

BRAND_OWNER_PROFILE = """SELECT brand, CAST(sum(income) AS DOUBLE) / count(income) AS avg_income,
       CAST(sum(age) AS DOUBLE) / count(age) AS avg_age
FROM owned GROUP BY brand ORDER BY avg_income DESC NULLS FIRST, brand"""

REGISTRATIONS_BY_BODY = """SELECT seating_capacity, number_doors, count(*) AS registration_count
FROM registered GROUP BY seating_capacity, number_doors"""

BRAND_AVG_POWER = """SELECT brand, CAST(sum(power) AS DOUBLE) / count(power) AS avg_power
FROM w_catalog_car GROUP BY brand ORDER BY avg_power DESC, brand"""

CO2_MODELS_PER_BRAND = """SELECT brand, count(*) AS count FROM w_brand_co2_emissions GROUP BY brand
ORDER BY count DESC, brand"""

CO2_AVG_EMITTERS = """SELECT brand, CAST(sum(co2_emissions) AS DOUBLE) / count(co2_emissions) AS avg
FROM w_brand_co2_emissions WHERE co2_emissions > 0 GROUP BY brand ORDER BY avg, brand"""

BRAND_ENERGY_COST = """SELECT brand, CAST(sum(energy_cost) AS DOUBLE) / count(energy_cost) AS avg_energy_cost
FROM w_brand_co2_emissions GROUP BY brand ORDER BY avg_energy_cost DESC NULLS FIRST, brand"""

BONUS_MALUS_SPLIT = """SELECT CASE WHEN bonus_malus >= 0 THEN 'B' WHEN bonus_malus < 0 THEN 'M' ELSE 'N' END
       AS bonus_malus_category, count(*) AS count
FROM w_brand_co2_emissions GROUP BY 1"""

CHEAPEST_ENERGY_MODELS = """SELECT concat_ws(' ', brand, car_name) AS brand_car_name, energy_cost
FROM w_brand_co2_emissions ORDER BY energy_cost ASC NULLS LAST, brand_car_name LIMIT 3"""

COSTLIEST_ENERGY_MODELS = """SELECT concat_ws(' ', brand, car_name) AS brand_car_name, energy_cost
FROM w_brand_co2_emissions ORDER BY energy_cost DESC NULLS FIRST, brand_car_name LIMIT 3"""

CO2_HISTOGRAM = """SELECT CASE WHEN co2_emissions BETWEEN 0 AND 100 THEN '0-100'
            WHEN co2_emissions > 100 AND co2_emissions <= 200 THEN '101-200'
            WHEN co2_emissions > 200 AND co2_emissions <= 300 THEN '201-300'
            WHEN co2_emissions > 300 AND co2_emissions <= 400 THEN '301-400'
            WHEN co2_emissions > 400 AND co2_emissions <= 500 THEN '301-400'
            WHEN co2_emissions > 500 THEN '500+' ELSE 'N' END AS co2_emissions_range, count(*) AS count
FROM w_brand_co2_emissions WHERE co2_emissions IS NOT NULL GROUP BY 1 ORDER BY 1"""

BONUS_MALUS_COVERAGE = """SELECT brand, count(bonus_malus) AS with_bonus_malus FROM w_brand_co2_emissions
GROUP BY brand ORDER BY with_bonus_malus, brand"""

AGE_GROUP = """CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
     WHEN age BETWEEN 36 AND 45 THEN '36-45' ELSE '46+' END"""

CUSTOMERS_AGE_GENDER = f"""SELECT {AGE_GROUP} AS age_group,
       count(*) FILTER (WHERE gender = 'M') AS male_customers, count(*) FILTER (WHERE gender = 'F') AS female_customers
FROM w_dealer_customer GROUP BY 1"""

SECOND_CAR_GENDER = """SELECT has_second_car,
       count(*) FILTER (WHERE gender = 'M') AS male_customers, count(*) FILTER (WHERE gender = 'F') AS female_customers
FROM w_dealer_customer GROUP BY has_second_car"""

MARITAL_GENDER = """SELECT marital_status,
       count(*) FILTER (WHERE gender = 'M') AS male_customers, count(*) FILTER (WHERE gender = 'F') AS female_customers
FROM w_dealer_customer GROUP BY marital_status"""

DEBT_BY_INCOME = """SELECT income, CAST(sum(debt_rate) AS DOUBLE) / count(debt_rate) AS avg_debt_rate
FROM w_dealer_customer GROUP BY income ORDER BY income NULLS LAST"""

CUSTOMERS_BY_AGE = "SELECT age, count(*) AS count FROM w_dealer_customer GROUP BY age"

CUSTOMERS_BY_CHILDREN = "SELECT dependent_children, count(*) AS count FROM w_dealer_customer GROUP BY dependent_children"

CUSTOMERS_BY_GENDER = """SELECT CASE gender WHEN 'F' THEN 'Femme' WHEN 'M' THEN 'Homme' ELSE 'Autre' END AS gender_format,
       count(*) AS count FROM w_dealer_customer GROUP BY 1"""

INCOME_BY_MARITAL = """SELECT marital_status, CAST(sum(income) AS DOUBLE) / count(income) AS avg_income
FROM w_dealer_customer GROUP BY marital_status"""

CARS_BY_COLOR = "SELECT count(*) AS total_cars, color FROM w_catalog_car GROUP BY color"

PRICE_BY_COLOR = """SELECT color, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM w_catalog_car
GROUP BY color ORDER BY list_position(['white', 'blue', 'grey', 'black', 'red'], color)"""

POWER_DISTRIBUTION = "SELECT power, count(*) AS car_count FROM w_catalog_car GROUP BY power ORDER BY power"

POWER_VS_CO2 = """SELECT power, CAST(sum(co2_emissions) AS DOUBLE) / count(co2_emissions) AS avg_co2_emissions,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM w_catalog_car GROUP BY power"""

LONGEST_CARS = """SELECT DISTINCT name, length, seating_capacity FROM w_catalog_car
ORDER BY list_position(['short', 'medium', 'long', 'very_long'], length) DESC, name, seating_capacity LIMIT 5"""

PROSPECTS_BY_AGE_BAND = f"""SELECT {AGE_GROUP} AS age_group, count(*) AS count FROM w_customer_marketing
GROUP BY 1 ORDER BY 1"""

PROSPECTS_BY_GENDER = "SELECT gender, count(*) AS count FROM w_customer_marketing GROUP BY gender"

PROSPECTS_BY_CHILDREN = """SELECT dependent_children, count(*) AS count FROM w_customer_marketing
GROUP BY dependent_children ORDER BY dependent_children NULLS LAST"""

PROSPECTS_BY_DEBT = """SELECT CAST(round(debt_rate / 100) * 100 AS DECIMAL(18,0)) AS debt_range, count(*) AS count
FROM w_customer_marketing GROUP BY 1 ORDER BY 1 NULLS LAST"""

TOP_INCOME_AGES = """SELECT age, max(income) AS max_income FROM w_customer_marketing GROUP BY age
ORDER BY max_income DESC NULLS FIRST, age NULLS LAST LIMIT 5"""

BRAND_GENDER_LONG = f"""SELECT brand, 'male' AS gender, male AS value FROM ({BRAND_OVERVIEW})
UNION ALL SELECT brand, 'female' AS gender, female AS value FROM ({BRAND_OVERVIEW})"""

BRAND_SUMMARY_NESTED = """SELECT brand, CAST(sum(price) AS DOUBLE) / count(price) AS avgPrice,
       CAST(sum(power) AS DOUBLE) / count(power) AS avgPower, count(*) AS countClients
FROM owned GROUP BY brand"""

OWNED_MODEL_ECO_POINTS = """SELECT DISTINCT concat_ws(' ', brand, name) AS brandName, co2_emissions AS co2Emissions,
       energy_cost AS energyCost
FROM owned WHERE co2_emissions IS NOT NULL AND energy_cost IS NOT NULL"""

ORPHAN_CUSTOMER_PLATES = """SELECT row_seq, current_registration_id FROM clients
WHERE marital_status IN ('single', 'couple', 'married', 'divorced', 'widowed') AND gender IN ('M', 'F')
  AND (age IS NULL OR age BETWEEN 18 AND 100) AND (debt_rate IS NULL OR debt_rate >= 0)
  AND (dependent_children IS NULL OR dependent_children >= 0)
  AND current_registration_id IS NOT NULL
  AND current_registration_id NOT IN (SELECT registration_id FROM w_customer_car_registration)"""

VIEW_ROW_COUNTS = """SELECT 'customers' AS view_name, count(*) AS row_count FROM owned
UNION ALL SELECT 'customer_marketing', count(*) FROM w_customer_marketing
UNION ALL SELECT 'customer_car_registration', count(*) FROM registered
UNION ALL SELECT 'cars', count(*) FROM w_catalog_car
UNION ALL SELECT 'car_categories', 0
UNION ALL SELECT 'brand_co2_emission', count(*) FROM w_brand_co2_emissions"""

LOAD_WAREHOUSE = "SELECT * FROM w_catalog_car"

CLEAN_CO2 = """SELECT row_seq, brand, car_name, bonus_malus, co2_emissions, energy_cost FROM co2_rows"""

CLEAN_CATALOG_DOCUMENTS = """SELECT doc_id, brand, name, power, length, seating_capacity, number_doors, color, used, price
FROM docs"""

CLEAN_REGISTRATIONS = """SELECT row_seq, registration_id, brand, name, power, length, seating_capacity, number_doors,
       color, used, price FROM regs"""

CLEAN_CUSTOMERS = """SELECT row_seq, age, gender, debt_rate, CAST(round(CAST(debt_rate AS DOUBLE) / 0.3, 2) AS DECIMAL(18,2))
       AS income, marital_status, dependent_children, has_second_car, current_registration_id FROM clients
WHERE marital_status IN ('single', 'couple', 'married', 'divorced', 'widowed') AND gender IN ('M', 'F')
  AND (age IS NULL OR age BETWEEN 18 AND 100) AND (debt_rate IS NULL OR debt_rate >= 0)
  AND (dependent_children IS NULL OR dependent_children >= 0)"""

CLEAN_PROSPECTS_RECORDS = """SELECT seq, age, gender, debt_rate, income, marital_status, dependent_children, has_second_car
FROM valid_records"""

# Report name -> (helper CTEs it needs, final SELECT).
REPORTS: dict[str, tuple[list[str], str]] = {
    "brand_overview": ([OWNED], BRAND_OVERVIEW),
    "brand_co2_average": ([], BRAND_CO2_AVERAGE),
    "cars_per_brand": ([], CARS_PER_BRAND),
    "price_by_income_low": ([OWNED], PRICE_BY_INCOME_LOW),
    "price_by_income_mid": ([OWNED], PRICE_BY_INCOME_MID),
    "price_by_income_high": ([OWNED], PRICE_BY_INCOME_HIGH),
    "power_co2_pairs": ([], POWER_CO2_PAIRS),
    "brand_price_stats": ([], BRAND_PRICE_STATS),
    "top_registered_brands": ([REGISTERED], TOP_REGISTERED_BRANDS),
    "brand_price_vs_co2": ([], BRAND_PRICE_VS_CO2),
    "brand_owner_profile": ([OWNED], BRAND_OWNER_PROFILE),
    "registrations_by_body": ([REGISTERED], REGISTRATIONS_BY_BODY),
    "brand_avg_power": ([], BRAND_AVG_POWER),
    "co2_models_per_brand": ([], CO2_MODELS_PER_BRAND),
    "co2_avg_emitters": ([], CO2_AVG_EMITTERS),
    "brand_energy_cost": ([], BRAND_ENERGY_COST),
    "bonus_malus_split": ([], BONUS_MALUS_SPLIT),
    "cheapest_energy_models": ([], CHEAPEST_ENERGY_MODELS),
    "costliest_energy_models": ([], COSTLIEST_ENERGY_MODELS),
    "co2_histogram": ([], CO2_HISTOGRAM),
    "bonus_malus_coverage": ([], BONUS_MALUS_COVERAGE),
    "customers_age_gender": ([], CUSTOMERS_AGE_GENDER),
    "second_car_gender": ([], SECOND_CAR_GENDER),
    "marital_gender": ([], MARITAL_GENDER),
    "debt_by_income": ([], DEBT_BY_INCOME),
    "customers_by_age": ([], CUSTOMERS_BY_AGE),
    "customers_by_children": ([], CUSTOMERS_BY_CHILDREN),
    "customers_by_gender": ([], CUSTOMERS_BY_GENDER),
    "income_by_marital": ([], INCOME_BY_MARITAL),
    "cars_by_color": ([], CARS_BY_COLOR),
    "price_by_color": ([], PRICE_BY_COLOR),
    "power_distribution": ([], POWER_DISTRIBUTION),
    "power_vs_co2": ([], POWER_VS_CO2),
    "longest_cars": ([], LONGEST_CARS),
    "prospects_by_age_band": ([], PROSPECTS_BY_AGE_BAND),
    "prospects_by_gender": ([], PROSPECTS_BY_GENDER),
    "prospects_by_children": ([], PROSPECTS_BY_CHILDREN),
    "prospects_by_debt": ([], PROSPECTS_BY_DEBT),
    "top_income_ages": ([], TOP_INCOME_AGES),
    "brand_gender_long": ([OWNED], BRAND_GENDER_LONG),
    "brand_summary_nested": ([OWNED], BRAND_SUMMARY_NESTED),
    "owned_model_eco_points": ([OWNED], OWNED_MODEL_ECO_POINTS),
    "orphan_customer_plates": ([], ORPHAN_CUSTOMER_PLATES),
    "view_row_counts": ([OWNED, REGISTERED], VIEW_ROW_COUNTS),
    "load_warehouse": ([], LOAD_WAREHOUSE),
    "clean_co2": ([], CLEAN_CO2),
    "clean_catalog_documents": ([], CLEAN_CATALOG_DOCUMENTS),
    "clean_registrations": ([], CLEAN_REGISTRATIONS),
    "clean_customers": ([], CLEAN_CUSTOMERS),
    "clean_prospects_records": ([], CLEAN_PROSPECTS_RECORDS),
}


def over_raw_tables(name: str) -> str:
    """The full DuckDB statement of one report, from the raw tables."""
    helpers, final = REPORTS[name]
    ctes = WAREHOUSE_CTES.rstrip() + "".join(f",\n{h}" for h in helpers)
    return f"WITH {ctes}\n{final}"
