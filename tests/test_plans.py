"""Physical plans: broadcast lookups, pushed filters, partial aggregates, no Python."""

from __future__ import annotations

import pytest

import fixtures
from orderlake.plans import jobs


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """The physical plan of a job, as ``explain()`` prints it."""

    def get(name: str) -> str:
        capsys.readouterr()
        getattr(jobs, name)(spark, f"{data_dir}/sf0.001").explain()
        return capsys.readouterr().out

    return get


@pytest.mark.parametrize("name", ["revenue_by_restaurant", "top_drivers", "hourly_pattern",
                                  "quality_summary", "orphan_order_keys", "dedupe_orders"])
def test_no_python_in_the_plan(plan_of, name):
    plan = plan_of(name)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_lookups_are_broadcast_and_orders_never_shuffled_for_enrichment(plan_of):
    plan = plan_of("hourly_pattern")
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan


def test_status_filter_reaches_the_scan_of_a_gold_table(spark, capsys):
    from orderlake.operators import reports as R
    from orderlake.sources.tables import Lake

    lake = Lake.fresh(spark)
    fact = lake.replace(fixtures.orders(spark, [fixtures.order(1)]), "fact_orders")
    dim = spark.createDataFrame([("drv-1", "Driver One", 4.5)],
                                "driver_id string, driver_name string, driver_rating double")
    capsys.readouterr()
    R.top_drivers(fact, dim).explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(order_status_id), EqualTo(order_status_id,1)" in plan


def test_each_report_parses_the_messages_once(plan_of):
    for name in ["revenue_by_restaurant", "delivery_by_zone", "payment_mix",
                 "cancellation_breakdown", "top_drivers", "cuisine_by_city"]:
        plan = plan_of(name)
        assert plan.count("order_messages.parquet") == 1, name
        assert plan.count("from_json(") == 1, name


def test_fact_is_aggregated_before_it_is_joined_to_a_dimension(plan_of):
    plan = plan_of("revenue_by_restaurant")
    assert "partial_count(1)" in plan and "partial_sum(try_cast(round((total_amount" in plan


def test_scans_read_only_needed_columns(plan_of):
    plan = plan_of("discount_impact")
    bulk = [line for line in plan.splitlines() if "bulk_orders.parquet" in line][0]
    assert "customer_email" not in bulk and "delivery_address" not in bulk


def test_many_readers_share_a_written_table_that_is_dropped_after(spark, data_dir, capsys):
    from orderlake.operators import dimensions as D
    from orderlake.plans.layers import Layers
    from orderlake.sources.tables import Lake

    lake = Lake.fresh(spark)
    layers = Layers(spark, f"{data_dir}/sf0.001").with_obt_written(lake, D.GOLD_INPUTS)
    assert "delivery_address" not in lake.table("silver_obt").columns
    for frame in [layers.fact, *layers.dimensions().values()]:
        capsys.readouterr()
        frame.explain()
        plan = capsys.readouterr().out
        assert "from_json(" not in plan and "silver_obt" in plan
    lake.drop_own()
    before = {d.name for d in spark.catalog.listDatabases()}
    for name in ["quality_summary", "dimension_counts"]:
        assert getattr(jobs, name)(spark, f"{data_dir}/sf0.001").count() > 1
    assert {d.name for d in spark.catalog.listDatabases()} == before
    with pytest.raises(ValueError):
        Lake(spark, "named_by_a_user", lake.root + "/named").drop_own()


def test_zone_windows_run_on_a_row_per_cuisine(plan_of):
    """Before the window over zones, restaurants are summed up by zone and cuisine."""
    plan = plan_of("cuisine_by_city")
    below = plan[plan.index("windowspecdefinition(zone_id"):]
    aggregate = below[below.index("Aggregate(key=[") :].splitlines()[0]
    assert aggregate.startswith("Aggregate(key=[zone_id#") and "max(_zone#" in aggregate
