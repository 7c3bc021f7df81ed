"""The Type 2 zone dimension: first load, merges in both modes, replays through tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.operators import dimensions as D
from orderlake.plans.refresh import replay_zone_history
from orderlake.schemas import DIM_LOCATION_SCHEMA, ZONE_SNAPSHOT_SCHEMA
from orderlake.sources.tables import Lake

RUN1, RUN2, RUN3 = (datetime(2024, m, 1, tzinfo=timezone.utc) for m in (1, 2, 3))


def _zone(z, name=None, city=None, state=None, region="West"):
    return (z, name or f"Zone {z}", city or f"City {z % 5}", state or "ST", region)


def snapshot_rows(run: int) -> list[tuple]:
    """Run 1 loads zones 1..24; runs 2 and 3 carry the same changes."""
    rows = {z: _zone(z) for z in range(1, 25)}
    if run >= 2:
        rows[1] = _zone(1, region="East")           # new region
        rows[2] = _zone(2, name="Zone 2 renamed")   # new name
        rows[3] = _zone(3, city="Elsewhere")        # city only
        rows[4] = _zone(4, region=None)             # region becomes NULL
        del rows[5]                                 # missing from the load
        rows[25] = _zone(25)                        # new zone
    return list(rows.values())


def snapshot(spark, run):
    return spark.createDataFrame(snapshot_rows(run), "zone_id long, zone_name string, city string, state string, region string")


def _counts(df):
    r = df.agg(F.count(F.lit(1)), F.count_if("is_current")).first()
    return (r[0], r[1])


@pytest.mark.parametrize("compat, expected", [
    (True, [(24, 24), (25, 23), (27, 25)]),
    (False, [(24, 24), (28, 25), (28, 25)]),
])
def test_three_runs(spark, compat, expected):
    dim = spark.createDataFrame([], DIM_LOCATION_SCHEMA)
    got = []
    for run, as_of in zip((1, 2, 3), (RUN1, RUN2, RUN3)):
        dim = D.scd2_merge(dim, snapshot(spark, run), as_of, compat=compat).cache()
        got.append(_counts(dim))
    assert got == expected


def _versions(dim, zone):
    return [tuple(r) for r in dim.where(F.col("zone_id") == zone)
            .orderBy("effective_from").select("zone_name", "region", "effective_to", "is_current").collect()]


def test_corrected_merge_closes_and_reopens_in_one_run(spark):
    dim = spark.createDataFrame([], DIM_LOCATION_SCHEMA)
    for run, as_of in zip((1, 2), (RUN1, RUN2)):
        dim = D.scd2_merge(dim, snapshot(spark, run), as_of).cache()
    closed_at = RUN2.replace(tzinfo=None)
    assert _versions(dim, 1) == [("Zone 1", "West", closed_at, False), ("Zone 1", "East", None, True)]
    assert _versions(dim, 4) == [("Zone 4", "West", closed_at, False), ("Zone 4", None, None, True)]
    assert _versions(dim, 3) == [("Zone 3", "West", None, True)]
    assert _versions(dim, 5) == [("Zone 5", "West", None, True)]


def test_corrected_merge_is_idempotent_and_versions_abut(spark):
    dim = spark.createDataFrame([], DIM_LOCATION_SCHEMA)
    for run, as_of in zip((1, 2, 3), (RUN1, RUN2, RUN3)):
        dim = D.scd2_merge(dim, snapshot(spark, run), as_of).cache()
    again = D.scd2_merge(dim, snapshot(spark, 3), RUN3)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, dim.collect()), key=str)
    per_zone = dim.groupBy("zone_id").agg(F.count_if("is_current").alias("c"))
    assert per_zone.where("c != 1").count() == 0
    rows = sorted(dim.collect(), key=lambda r: (r.zone_id, r.effective_from))
    for a, b in zip(rows, rows[1:]):
        if a.zone_id == b.zone_id:
            assert a.effective_to == b.effective_from


def test_null_zone_is_one_key_when_corrected_and_never_matches_in_compat(spark):
    src = spark.createDataFrame([(None, "Nowhere", None, None, None)], "zone_id long, zone_name string, city string, state string, region string")
    for compat, rows in ((False, 1), (True, 2)):
        dim = spark.createDataFrame([], DIM_LOCATION_SCHEMA)
        for as_of in (RUN1, RUN2):
            dim = D.scd2_merge(dim, src, as_of, compat=compat).cache()
        assert dim.count() == rows


def test_replay_writes_through_tables_and_keeps_one_current_row(spark):
    loads = []
    for run, at in zip((1, 2, 3), (RUN1, RUN2, RUN3)):
        loads += [(at, *r) for r in snapshot_rows(run)]
    loads.append((RUN2, 6, "Zone 6 twin", "City 1", "ST", "West"))   # repeated zone in one load
    snapshots = spark.createDataFrame(loads, ZONE_SNAPSHOT_SCHEMA)
    lake = Lake.fresh(spark)
    dim = replay_zone_history(lake, snapshots)
    assert _counts(dim) == (30, 25)
    assert not lake.exists("dim_location__staging")
    # zone 6: the repeat with the greater name wins in run 2, and stays in run 3
    assert [r[0] for r in _versions(dim, 6)] == ["Zone 6", "Zone 6 twin", "Zone 6"]


def _brute_force(loads, compat):
    """Plain-Python replay of the merge rules: {zone: [versions]} after all loads."""
    versions = []   # dicts: zone, name, region, from, to, current
    for at, rows in loads:
        for zone, name, region in rows:
            cur = [v for v in versions if v["current"] and (
                v["zone"] == zone if not compat else (zone is not None and v["zone"] == zone))]
            if not cur:
                versions.append(dict(zone=zone, name=name, region=region, frm=at, to=None,
                                     current=True))
                continue
            (v,) = cur
            if compat:
                changed = (v["region"] is not None and region is not None and v["region"] != region) \
                    or (v["name"] is not None and name is not None and v["name"] != name)
            else:
                changed = v["region"] != region or v["name"] != name
            if changed:
                v["to"], v["current"] = at, False
                if not compat:
                    versions.append(dict(zone=zone, name=name, region=region, frm=at, to=None,
                                         current=True))
    return sorted(((v["zone"], v["name"], v["region"], v["frm"], v["to"], v["current"])
                   for v in versions), key=str)


_names = st.sampled_from(["a", "b", None])
_load = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), _names, _names), max_size=4,
                 unique_by=lambda r: r[0])


@settings(max_examples=12, deadline=None)
@given(st.lists(_load, min_size=1, max_size=4), st.booleans())
def test_merge_matches_a_brute_force_replay(spark, loads, compat):
    stamped = [(datetime(2024, i + 1, 1), rows) for i, rows in enumerate(loads)]
    dim = spark.createDataFrame([], DIM_LOCATION_SCHEMA)
    for at, rows in stamped:
        snap = spark.createDataFrame(
            [(z, n, "c", "s", r) for z, n, r in rows],
            "zone_id long, zone_name string, city string, state string, region string")
        dim = spark.createDataFrame(
            D.scd2_merge(dim, snap, at, compat=compat).collect(), DIM_LOCATION_SCHEMA)
    got = sorted(((r.zone_id, r.zone_name, r.region, r.effective_from, r.effective_to,
                   r.is_current) for r in dim.collect()), key=str)
    assert got == _brute_force(stamped, compat)


@settings(max_examples=12, deadline=None)
@given(st.lists(_load, min_size=1, max_size=5), st.booleans())
def test_history_in_one_pass_matches_a_brute_force_replay(spark, loads, compat):
    stamped = [(datetime(2024, i + 1, 1), rows) for i, rows in enumerate(loads)]
    rows = [(at, z, n, "c", "s", r) for at, load in stamped for z, n, r in load]
    dim = D.zone_history(spark.createDataFrame(rows, ZONE_SNAPSHOT_SCHEMA), compat=compat)
    assert dim.schema.simpleString() == DIM_LOCATION_SCHEMA.simpleString()
    got = dim.select("zone_id", "zone_name", "region", "effective_from", "effective_to", "is_current").collect()
    assert sorted(map(tuple, got), key=str) == _brute_force(stamped, compat)
