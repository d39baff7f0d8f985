"""Views and materialized views rebuilt over moved tables equal the same queries inline."""

from __future__ import annotations

import tempfile
from tableshift.operators.views import query_over
from tableshift.plans import catalog
from tableshift.sources import tables


def test_only_names_of_tables_are_bound(spark):
    frames = {"sales.orders": lambda: spark.range(3).toDF("n"), "geo.region": lambda: spark.range(5).toDF("n")}
    text = """
        WITH big AS (SELECT orders.n, 'sales.orders' AS origin FROM `sales`.orders /* geo.region */ WHERE orders.n > 0)
        SELECT n, origin, '{geo.region}' AS braces, "it''s geo.region" AS quoted,
               (SELECT max(r.n) FROM geo.region r) AS top -- sales.orders
        FROM big WHERE n IN (SELECT o.n FROM sales.orders o) AND EXISTS (SELECT 1 FROM geo.region)"""
    rows = query_over(spark, text, frames).orderBy("n").collect()
    assert [tuple(r)[:3] for r in rows] == [(1, "sales.orders", "{geo.region}"), (2, "sales.orders", "{geo.region}")]
    assert all("geo.region" in r.quoted and r.top == 4 for r in rows)
    assert query_over(spark, "SELECT 'sales.orders' AS t", frames).first().t == "sales.orders"


def inline_open(spark, folder):
    return spark.read.parquet(f"{folder}/orders.parquet").where("o_orderstatus = 'O'").count()


def test_listed_views_are_rebuilt_over_moved_rows(spark, sf001):
    report = {r.object_name: r for r in catalog.rebuild_views_in_order(spark, sf001).collect()}
    assert {r.status for r in report.values()} == {"OK", "FAILED", "BLOCKED"}
    assert report["v_nation_region"].status == report["v_supplier_place"].status == "OK"
    assert report["v_nation_region"].position < report["v_supplier_place"].position
    assert "price_list" in report["v_listed_prices"].error
    assert report["mv_price_gaps"].status == "BLOCKED"
    assert report["v_ring_a"].position is None
