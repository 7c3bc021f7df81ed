"""The end-to-end refresh is rerunnable."""

from __future__ import annotations

from datetime import datetime, timezone

from orderlake.plans import refresh
from orderlake.sources.datasets import Datasets
from orderlake.sources.messages import FileMessageSource
from orderlake.sources.tables import Lake


def test_run_refresh_twice_writes_the_same_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    config = refresh.RefreshConfig(
        datasets=Datasets(spark, root),
        messages=FileMessageSource(Datasets(spark, root).stream_path("order_messages")),
        as_of=datetime(2026, 7, 1, tzinfo=timezone.utc),
    )
    lake = Lake.fresh(spark)
    first = [tuple(r) for r in refresh.run_refresh(lake, config).collect()]
    sizes = {t: lake.table(t).count() for t in ["orders_raw", "stg_orders", "silver_obt",
                                                  "dim_location", "fact_orders"]}
    second = [tuple(r) for r in refresh.run_refresh(lake, config).collect()]
    assert first == second
    assert {t: lake.table(t).count() for t in sizes} == sizes
    assert sizes["stg_orders"] == (
        Datasets(spark, root).read("order_messages").count()
        + Datasets(spark, root).read("bulk_orders").count()
    )
    assert [r[0] for r in first] == [
        "null_order_id", "orphan_restaurant_id", "negative_total_amount",
        "unreasonable_delivery_time", "invalid_rating", "single_current_zone",
        "duplicate_order_id", "staged_covers_bulk", "dimensions_not_empty",
    ]
