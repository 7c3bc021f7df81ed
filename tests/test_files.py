"""Manifest loads, bulk loads and JSON Lines exports."""

from __future__ import annotations

import pytest

import fixtures
from orderlake.schemas import LOOKUP_SCHEMAS, ORDER_SCHEMA
from orderlake.sources.datasets import Datasets, read_json
from orderlake.sources.files import export_json, load_bulk_orders, load_manifest
from orderlake.sources.tables import Lake


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_manifest_loads_each_name_once_and_fails_on_a_missing_dataset(spark, data_dir):
    lake = Lake.fresh(spark)
    datasets = Datasets(spark, f"{data_dir}/odd")
    out = load_manifest(lake, datasets, ["map_cuisines", "map_restaurants", "map_cuisines"])
    counts = dict(map(tuple, out.collect()))
    assert counts == {
        "map_cuisines": datasets.read("map_cuisines").count(),
        "map_restaurants": datasets.read("map_restaurants").count(),
    }
    with pytest.raises(Exception):
        load_manifest(lake, datasets, ["map_unknown"])


def test_bulk_load_replaces_and_can_be_kept(spark):
    lake = Lake.fresh(spark)
    first = fixtures.orders(spark, [fixtures.order(1), fixtures.order(1)])
    load_bulk_orders(lake, first)
    load_bulk_orders(lake, first)
    assert lake.table("bulk_orders").count() == 2
    load_bulk_orders(lake, fixtures.orders(spark, [fixtures.order(3)]), only_if_absent=True)
    assert lake.table("bulk_orders").count() == 2


def test_export_round_trips_with_nulls_kept(spark, data_dir):
    datasets = Datasets(spark, f"{data_dir}/odd")
    tables = {"bulk_orders": datasets.read("bulk_orders"),
              "map_cancellation_reasons": datasets.read("map_cancellation_reasons")}
    folder = Lake.fresh(spark).folder("export")
    counts = dict(map(tuple, export_json(spark, tables, folder).collect()))
    assert counts == {name: df.count() for name, df in tables.items()}
    schemas = {"bulk_orders": ORDER_SCHEMA, **LOOKUP_SCHEMAS}
    for name, df in tables.items():
        back = read_json(spark, f"{folder}/{name}", schemas[name])
        assert _multiset(back) == _multiset(df)
    line = spark.read.text(f"{folder}/map_cancellation_reasons").where("value like '%4%'").first()[0]
    assert '"cancellation_reason":null' in line


def test_manifest_forms(spark):
    import json
    import tempfile

    from orderlake.sources.files import manifest_names

    entries = [{"file": "map_cuisines"}, {"file": "bulk_orders"}, {"file": "map_cuisines"}]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/manifest.json"
    with open(path, "w") as f:
        json.dump(entries, f)
    expected = ["map_cuisines", "bulk_orders"]
    assert manifest_names(spark, entries) == expected
    assert manifest_names(spark, ["map_cuisines", "bulk_orders"]) == expected
    assert manifest_names(spark, path) == expected
