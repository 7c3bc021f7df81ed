"""Results do not depend on how the data is partitioned."""

from __future__ import annotations

import pytest

from orderlake.plans import jobs


@pytest.mark.parametrize("name", ["revenue_by_restaurant", "dim_customer", "dedupe_orders",
                                  "orphan_order_keys", "quality_summary"])
def test_same_result_with_one_or_many_shuffle_partitions(spark, data_dir, name):
    root = f"{data_dir}/odd"
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, root).collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]


def test_same_result_when_lookups_are_too_big_to_broadcast(spark, data_dir, capsys):
    root = f"{data_dir}/odd"
    expected = sorted(map(tuple, jobs.revenue_by_restaurant(spark, root).collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.revenue_by_restaurant(spark, root)
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
        got = sorted(map(tuple, df.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert got == expected
