"""Results do not depend on session time zone or partition count; hot paths stay on the JVM."""

from __future__ import annotations

from collections import Counter

import pytest

from tillroll.plans import jobs

STABLE = ["kpi_summary", "customer_summary", "rfm_segments", "weekday_summary", "revenue_forecast", "describe_revenue"]


def _rows(spark, name, path):
    return Counter(tuple(sorted(r.asDict().items(), key=lambda kv: kv[0])).__repr__() for r in getattr(jobs, name)(spark, path).collect())


@pytest.mark.parametrize("name", STABLE)
def test_time_zone_and_partitions_do_not_matter(spark, data_root, name):
    path = f"{data_root}/sf0.001"
    base = _rows(spark, name, path)
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(spark, name, path) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name", ["clean_transactions", "kpi_summary", "rfm_segments", "read_raw_csv", "monthly_summary", "forecast_fit"]
)
def test_plans_have_no_python_evaluation(spark, data_root, name):
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_clean_plan_pushes_filters_and_prunes(spark, data_root):
    plan = jobs.top_products(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(UnitPrice), IsNotNull(Quantity), IsNotNull(CustomerID)" in plan
    assert "LoadedAt" not in plan
