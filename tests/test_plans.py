"""Physical plans stay on the JVM, avoid Cartesian products and prune columns."""

import os
import re

import pytest

from tillbook import runs, schemas
from tillbook.operators.checks import orphans
from tillbook.plans import load
from tillbook.sources import workspace
from tillbook.sources.raw import RawTables

PLAIN = ["product_buyers", "customer_documents", "regional_documents", "product_order_documents",
         "order_totals", "customer_order_summary", "product_sales_summary", "monthly_sales_by_state",
         "top_products_by_state", "products_bought_together", "price_as_of", "check_domains",
         "load_orderline", "household_clusters", "approx_distinct_buyers"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_and_no_cartesian(spark, data_root, name):
    df = getattr(runs, f"run_{name}")(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_read_only_needed_columns(spark, data_root):
    t = runs._tables(spark, os.path.join(data_root, "sf0.001"))
    df = t.customer.select("id", "zip").where("zip = 501")
    plan = plan_of(df)
    assert "ReadSchema: struct<id:bigint,zip:int>" in plan
    assert "PushedFilters: [IsNotNull(zip), EqualTo(zip,501)]" in plan


def test_publishing_deals_the_rows_of_a_key_once(spark):
    names = {"customers": schemas.CUSTOMER_COLUMNS, "products": schemas.PRODUCT_COLUMNS,
             "orders": schemas.ORDER_COLUMNS, "orderlines": schemas.ORDERLINE_COLUMNS}
    # Made-up rows: "1" to "5" in every column, and the last one twice.
    raw = RawTables(*[spark.createDataFrame([(str(i),) * len(cols) for i in (1, 2, 3, 4, 5, 5)], cols) for cols in names.values()])
    loaded = load.loaded_rows(raw)
    for table in ("customer", "product", "order"):
        kept, _ = load.keep_unique(getattr(loaded, table), table, "id", getattr(schemas, table.upper()))
        dealt_by = set(re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan_of(kept)))
        # "_part" is the small table that new ids are counted with.
        assert {re.sub(r"#\d+L?", "", keys) for keys in dealt_by} <= {"id", "_spread", "_part"}
        assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 4, 5]


def test_set_aside_rows_and_kept_rows_share_one_join(spark):
    # Made-up orders: the second names a customer that is not there.
    orders = spark.createDataFrame([(1, None, None, 7), (2, None, None, 8)], schemas.ORDER)
    held = []
    kept, lost = load.keep_with_parent(orders, "order", "customer_id", spark.createDataFrame([(7,)], "id bigint"), "id",
                                       orders["id"].cast("string"), schemas.ORDER, hold=lambda df: held.append(df.persist()) or df)
    assert all("InMemoryTableScan" in plan_of(df) for df in (kept, lost)) and len(held) == 1
    assert [r.id for r in kept.collect()] == [1] and [r.key_text for r in lost.collect()] == ["2"]
    held[0].unpersist()


def test_order_lines_are_dealt_by_order_before_they_are_counted(spark):
    # Made-up rows: five orders with one line each.
    raw = spark.createDataFrame([(str(i), "1") for i in range(5)], schemas.ORDERLINE_COLUMNS)
    plan = plan_of(load.load_orderline(raw).groupBy("order_id").count())
    assert plan.count("Exchange hashpartitioning(order_id") == 1
    assert "partial_count" not in plan[plan.index("Exchange hashpartitioning(order_id"):]


def test_rows_are_counted_before_they_meet_their_parents(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "parent_id int")
    found = orphans(child, "parent_id", spark.createDataFrame([(1,), (1,), (None,)], "id int"), "id")
    plan = plan_of(found)
    assert 0 < plan.index("Join") < plan.index("partial_count")
    assert [tuple(r) for r in found.collect()] == [(2, 2)]


def test_large_tables_are_dealt_over_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 2)
    # Made-up rows: forty orders with one line each.
    raw = spark.createDataFrame([(str(i), "1") for i in range(40)], schemas.ORDERLINE_COLUMNS)
    assert re.search(r"hashpartitioning\(order_id#\d+L, 20\)", plan_of(load.load_orderline(raw)))
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    try:
        workspace.widen_shuffles(spark, 40)
        workspace.widen_shuffles(spark, 30)
        assert spark.conf.get(setting) == "20"
        assert re.search(r"hashpartitioning\(PID#\d+, 20\)", plan_of(raw.groupBy("PID").count()))
    finally:
        spark.conf.unset(setting)


def test_repeated_keys_are_marked_once_for_kept_and_set_aside_rows(spark):
    # Made-up products: one whole, one twice with different names, one without an id, one breaking a rule.
    rows = [("1", [], 1, "a"), ("01", [], 1, "a"), ("2", [], 2, "b"), ("2", [], 2, "c"), (None, [], None, "d"), ("x", ["id_invalid"], None, "e")]
    df = spark.createDataFrame(rows, "_raw_key string, _rules array<string>, id long, name string")
    schema, held = df.select("id", "name").schema, []
    kept, aside = load.keep_unique(df, "product", "id", schema, hold=lambda d: held.append(d.persist()) or d)
    assert len(held) == 1 and all("InMemoryTableScan" in plan_of(d) for d in (kept, aside))
    assert [tuple(r) for r in kept.collect()] == [(1, "a")]
    assert sorted((r.rule, r.key_text) for r in aside.collect()) == [
        ("duplicate_key", "2"), ("duplicate_key", "2"), ("id_invalid", "x"), ("null_key", None)]
    held[0].unpersist()
