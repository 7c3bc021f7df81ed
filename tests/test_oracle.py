"""Every job against its independent DuckDB SQL over the same datasets."""

from __future__ import annotations

import pytest

import compare
from orderlake.plans import jobs
from orderlake.plans.oracle import oracle_queries

# Jobs whose row order is part of their result.
ORDERED = {
    "revenue_by_restaurant", "delivery_by_zone", "payment_mix", "cancellation_breakdown",
    "cancellation_breakdown_exact", "top_drivers", "cuisine_by_city", "hourly_pattern",
    "discount_impact", "check_duplicate_order_id", "quality_summary", "run_refresh",
    "validate_order_identity", "validate_order_references", "validate_order_ranges",
    "validate_status_reason", "orphan_order_keys",
}
REPORTS = sorted(ORDERED - {"run_refresh"} | {"deliveries_under_way", "driver_shifts", "order_corrections"})
SQL = oracle_queries()
#: Streams that tests don't keep waiting between triggers.
ARGUMENTS = {"ingest_live": {"trigger": "0 seconds"}}


@pytest.fixture(scope="module")
def duck_by_folder(data_dir):
    cons = {}

    def get(folder: str):
        if folder not in cons:
            cons[folder] = compare.duck(f"{data_dir}/{folder}")
        return cons[folder]

    return get


def _check(spark, data_dir, duck_by_folder, name, folder):
    root = f"{data_dir}/{folder}"
    got = compare.spark_rows(getattr(jobs, name)(spark, root, **ARGUMENTS.get(name, {})))
    want = compare.duck_rows(duck_by_folder(folder), SQL[name])
    problem = compare.diff(got, want, name in ORDERED)
    assert problem is None, f"{name} on {folder}: {problem}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_on_odd_rows(spark, data_dir, duck_by_folder, name):
    """The dirty copy: NULLs, repeated rows and repeated keys everywhere."""
    _check(spark, data_dir, duck_by_folder, name, "odd")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_duckdb_at_sf001(spark, data_dir, duck_by_folder, name):
    _check(spark, data_dir, duck_by_folder, name, "sf0.01")
