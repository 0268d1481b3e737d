"""Named views with nested rows, and the query endpoint's operations on them.

Nested values are built with ``struct`` *before* an outer join, so a miss
gives a NULL struct rather than a struct of NULLs. Pages, filters, sorts and
limits are Column expressions applied to a view; nothing is collected except
bounded results folded into one JSON value on request.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions import columns as fn
from dealerlake.plans.reports import brand_overview, mean
from dealerlake.plans.warehouse import Warehouse

CAR_STRUCT_COLS = [
    "id", "category_id", "brand", "name", "power", "length", "seating_capacity", "number_doors",
    "color", "used", "price", "bonus_malus", "co2_emissions", "energy_cost",
]
# View name -> key columns used to order pages.
VIEW_KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "customer_marketing": ["id"],
    "customer_car_registration": ["registration_id"],
    "cars": ["id"],
    "car_categories": ["id"],
    "brand_co2_emission": ["brand", "car_name"],
}


def view_customers(wh: Warehouse) -> DataFrame:
    """Each customer with the car of their registration nested as ``car``; no car, no row."""
    cust = wh.table("dealer_customer")
    regs = wh.table("customer_car_registration")
    cars = wh.table("catalog_car")
    car = cars.select(F.col("id").alias("_car_id"), F.struct(*CAR_STRUCT_COLS).alias("car"))
    owned = cust.join(regs, cust["current_registration_id"] == regs["registration_id"], "inner")
    owned = owned.join(car, owned["car_id"] == car["_car_id"], "inner")
    return owned.select(*cust.columns, "car")


def view_prospects(wh: Warehouse) -> DataFrame:
    """Each prospect with its stored prediction nested as ``analytics`` (NULL when none)."""
    pros = wh.table("customer_marketing")
    pred = wh.table("prospect_prediction").select(
        F.col("customer_marketing_id").alias("_pid"),
        F.struct("customer_marketing_id", "catalog_car_category_id", "catalog_car_id").alias("analytics"),
    )
    return pros.join(pred, pros["id"] == pred["_pid"], "left").select(*pros.columns, "analytics")


def view_registrations(wh: Warehouse) -> DataFrame:
    regs = wh.table("customer_car_registration")
    cars = wh.table("catalog_car")
    car = cars.select(F.col("id").alias("_car_id"), F.struct(*CAR_STRUCT_COLS).alias("car"))
    return regs.join(car, regs["car_id"] == car["_car_id"], "inner").select(*regs.columns, "car")


def view_cars(wh: Warehouse) -> DataFrame:
    """Each car with its category nested as ``cat`` (NULL as a whole when it has none)."""
    cars = wh.table("catalog_car")
    cat = wh.table("catalog_car_category").select(F.col("id").alias("_cat_id"), F.struct("id", "name").alias("cat"))
    return cars.join(cat, cars["category_id"] == cat["_cat_id"], "left").select(*cars.columns, "cat")


def named_views(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "customers": view_customers(wh),
        "customer_marketing": view_prospects(wh),
        "customer_car_registration": view_registrations(wh),
        "cars": view_cars(wh),
        "car_categories": wh.table("catalog_car_category"),
        "brand_co2_emission": wh.table("brand_co2_emissions"),
    }


def register_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Register the named views as temporary views of the session."""
    views = named_views(wh)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def view(wh: Warehouse, name: str) -> DataFrame:
    views = named_views(wh)
    if name not in views:
        raise KeyError(f"unknown view {name!r}; known views: {sorted(views)}")
    return views[name]


def view_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of every named view, one small aggregation per view."""
    out = None
    for name, df in named_views(wh).items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def list_tables(wh: Warehouse) -> DataFrame:
    """Names of the warehouse's base tables (views excluded)."""
    from dealerlake.plans.warehouse import TABLES

    return wh.spark.createDataFrame([(t,) for t in TABLES], "table_name string")


def paginate(df: DataFrame, key: Sequence[str], page: int = 1, size: int = 100) -> DataFrame:
    """One 1-based page in key order, plus whether more rows follow.

    ``page < 1`` means 1 and ``size < 1`` means 100. Reads ``size + 1`` rows past
    the offset (a top-k, not a sort of the whole view) and folds the page into
    one row: ``result`` (array of row structs), ``hasMore``, ``page``, ``pageSize``.
    """
    page = page if page >= 1 else 1
    size = size if size >= 1 else 100
    order = [F.col(k).asc_nulls_last() for k in key]
    window = df.orderBy(*order).offset((page - 1) * size).limit(size + 1)
    cols = df.columns
    numbered = window.withColumn("_i", F.row_number().over(Window.orderBy(*order)))
    folded = numbered.agg(
        F.array_sort(F.collect_list(F.struct(F.col("_i"), F.struct(*cols).alias("row")))).alias("_rows"),
        F.count(F.lit(1)).alias("_n"),
    )
    rows = F.transform(F.filter("_rows", lambda r: r["_i"] <= size), lambda r: r["row"])
    return folded.select(
        rows.alias("result"), (F.col("_n") > size).alias("hasMore"),
        F.lit(page).cast("int").alias("page"), F.lit(size).cast("int").alias("pageSize"),
    )


def paginate_view(wh: Warehouse, name: str, page: int = 1, size: int = 100) -> DataFrame:
    return paginate(view(wh, name), VIEW_KEYS[name], page, size)


def _expr(e: Column | str) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def query_view(
    df: DataFrame,
    where: Column | str | None = None,
    group_by: Sequence[Column | str] | None = None,
    aggs: Mapping[str, Column | str] | None = None,
    having: Column | str | None = None,
    sort_by: Sequence[Column | str] | None = None,
    ascending: bool = True,
    limit: int | None = 100,
) -> DataFrame:
    """Filter, optionally group and filter groups, sort (ascending by default) and limit."""
    out = df.where(_expr(where)) if where is not None else df
    if group_by is not None:
        named = [F.expr(f"{e}").alias(str(e)) if isinstance(e, str) else e for e in group_by]
        agg_cols = [_expr(v).alias(k) for k, v in (aggs or {"count": "count(1)"}).items()]
        out = out.groupBy(*named).agg(*agg_cols)
    if having is not None:
        out = out.where(_expr(having))
    if sort_by:
        cols = [_expr(s) for s in sort_by]
        out = out.orderBy(*[c.asc_nulls_last() if ascending else c.desc_nulls_first() for c in cols])
    if limit is not None:
        out = out.limit(limit if limit >= 1 else 100)
    return out


def adhoc_sql(spark: SparkSession, wh: Warehouse, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run caller SQL (Spark dialect, named parameters) over the registered views."""
    register_views(spark, wh)
    return spark.sql(text, args=dict(args) if args else None)


def result_as_json(df: DataFrame, order_by: str) -> DataFrame:
    """Fold a bounded result into one JSON array text, rows ordered by ``order_by``.

    NULL fields are written as null; an empty result gives ``[]``.
    """
    cols = [order_by] + [c for c in df.columns if c != order_by]
    rows = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in cols])))
    return df.agg(F.to_json(rows, {"ignoreNullFields": "false"}).alias("json"))


# --- chart data ---------------------------------------------------------------------------

def brand_summary_nested(wh: Warehouse) -> DataFrame:
    v = view_customers(wh)
    return v.groupBy(F.col("car.brand").alias("brand")).agg(
        mean("car.price").alias("avgPrice"), mean("car.power").alias("avgPower"),
        F.count(F.lit(1)).alias("countClients"),
    )


def _eco(v: DataFrame) -> DataFrame:
    return v.where(F.col("car.co2_emissions").isNotNull() & F.col("car.energy_cost").isNotNull())


def owned_model_eco_points(wh: Warehouse) -> DataFrame:
    v = _eco(view_customers(wh))
    return v.select(
        fn.concat_label("car.brand", "car.name").alias("brandName"),
        F.col("car.co2_emissions").alias("co2Emissions"),
        F.col("car.energy_cost").alias("energyCost"),
    ).distinct()


def eco_facet_filter(wh: Warehouse, genders: Sequence[str], statuses: Sequence[str]) -> DataFrame:
    """Customers with eco values, by chosen genders (none chosen: no rows) and
    statuses (none chosen: all)."""
    v = _eco(view_customers(wh))
    cond = F.col("gender").isin(list(genders)) if genders else F.lit(False)
    if statuses:
        cond = cond & F.col("marital_status").isin(list(statuses))
    return v.where(cond)


def facet_domains(wh: Warehouse) -> DataFrame:
    """Chart control domains as (facet, label, value) rows."""
    overview = brand_overview(wh)
    v = view_customers(wh)
    eco = _eco(v)
    nothing = F.lit(None).cast("double")
    brands = overview.select(F.lit("brand").alias("facet"), F.col("brand").alias("label"), nothing.alias("value"))
    eco_brands = eco.select(F.lit("eco_brand").alias("facet"), F.col("car.brand").alias("label"), nothing.alias("value")).distinct()
    statuses = v.select(F.lit("marital_status").alias("facet"), F.col("marital_status").alias("label"), nothing.alias("value")).distinct()
    owner_max = overview.agg(
        F.max("avgprice").cast("double").alias("max_avgprice"),
        F.max("avgpower").cast("double").alias("max_avgpower"),
        F.max("countclients").cast("double").alias("max_countclients"),
    ).unpivot([], ["max_avgprice", "max_avgpower", "max_countclients"], "facet", "value")
    eco_max = eco.agg(
        F.max("car.co2_emissions").cast("double").alias("max_co2_emissions"),
        F.max("car.energy_cost").cast("double").alias("max_energy_cost"),
    ).unpivot([], ["max_co2_emissions", "max_energy_cost"], "facet", "value")
    measures = owner_max.unionByName(eco_max).select("facet", F.lit(None).cast("string").alias("label"), "value")
    return brands.unionByName(eco_brands).unionByName(statuses).unionByName(measures)
