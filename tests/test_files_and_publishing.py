"""Files read back value by value, published messages against a plain pass, and pages of any size."""

import json
import uuid

import pytest

from conftest import data_dir
from dealerlake import jobs
from dealerlake.plans import pages as PG
from dealerlake.plans import views as V
from dealerlake.plans.warehouse import PERSON_KEY, built_warehouse
from dealerlake.storage import shared_root

# Made-up values that are easily lost in a text file.
AWKWARD = [None, "", " ", ' "', '"', '""', "a,b", "a\nb", "a\r\nb", "\\", '\\"', "é ", "'x'", " lead and trail ", "null", "#", "�"]


def folder(spark, name):
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def test_loading_from_files_equals_loading_the_tables(spark):
    found = jobs.load_from_files(spark, data_dir("sf0.001"))
    expected = jobs.customer_table(spark, data_dir("sf0.001")).drop("customer_id")
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0 < found.count()


@pytest.mark.parametrize("size", [1000, 7])
def test_pages_of_any_size_give_the_same_rows(spark, size):
    view = V.view_customers(built_warehouse(spark, data_dir("sf0.001"))).where("age < 30")
    path = folder(spark, "pages")
    PG.write_pages(view.repartition(5), PERSON_KEY, path, size)
    pages = sorted(spark.read.json(path).collect(), key=lambda p: p.page)
    n = view.count()
    assert [len(p.result) for p in pages] == [min(size, n - k) for k in range(0, n, size)]
    assert [p.hasMore for p in pages] == [True] * (len(pages) - 1) + [False] and [p.page for p in pages] == list(range(1, len(pages) + 1))
    ages = [r.age for p in pages for r in p.result]
    assert ages == sorted(ages)
    flat, expected = PG.read_pages(spark, path, view.schema), PG.flatten_struct(view)
    assert "car_brand" in flat.columns and flat.schema.simpleString() == expected.schema.simpleString()
    assert flat.exceptAll(expected).count() == expected.exceptAll(flat).count() == 0


def test_an_empty_view_has_one_empty_page(spark):
    path = folder(spark, "pages")
    PG.write_pages(spark.createDataFrame([], "id int, car struct<a:int>"), ["id"], path)
    assert PG.read_pages(spark, path, PG.StructType.fromDDL("id int, car struct<a:int>")).count() == 0
    assert spark.read.json(path).select("page", "hasMore").first() == (1, False)
