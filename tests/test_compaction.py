"""Merged files hold the same rows, and the streams go on as if nothing had happened."""

from __future__ import annotations

import pytest

from lakes import enrich, ingest, payload, send
from orderlake.plans import compaction, replacing
from orderlake.streaming import streams


def contents(lake):
    return {name: sorted(map(str, lake.table(name).collect())) for name in compaction.TABLES}


def test_small_files_are_merged_once_and_streams_go_on(spark, filled, monkeypatch):
    lake, source, folder = filled
    enrich(lake)
    for n in range(5, 8):
        send(spark, folder, [payload(n)], n)
        ingest(spark, lake, source)
        enrich(lake)
    before = contents(lake)

    # A stop while tables are replaced is made good by the next run.
    put = streams.pass_over_staged
    monkeypatch.setattr(streams, "pass_over_staged", lambda lake: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compaction.compact_tables(lake, source)
    monkeypatch.setattr(streams, "pass_over_staged", put)
    with pytest.raises(RuntimeError, match="unfinished"):
        ingest(spark, lake, source)
    report = compaction.compact_tables(lake, source).collect()
    assert [(r.table_name, r.row_count, r.files_after) for r in report] == [
        ("orders_raw", 8, 1), ("stg_orders", 11, 1), ("enriched_orders", 11, 1)
    ]
    assert contents(lake) == before

    send(spark, folder, [payload(8)], 8)
    for _ in range(2):
        ingest(spark, lake, source)
        enrich(lake)
    assert [len(rows) for rows in contents(lake).values()] == [9, 12, 12]
    report = compaction.compact_tables(lake, source).collect()
    assert [(r.files_before, r.files_after) for r in report] == [(2, 1)] * 3
    files = [lake.table(name).inputFiles() for name in compaction.TABLES]
    assert [(r.files_before, r.files_after) for r in compaction.compact_tables(lake, source).collect()] == [(1, 1)] * 3
    assert [lake.table(name).inputFiles() for name in compaction.TABLES] == files


def test_late_messages_are_found_without_their_payloads(spark, filled, monkeypatch):
    lake, source, folder = filled
    send(spark, folder, [payload(6)], 5)
    plans, put = [], lake.replace

    def planned(rows, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return put(rows, name)

    monkeypatch.setattr(lake, "replace", planned)
    late = replacing.pass_over_landed(lake, source, lake.new_checkpoint("orders_raw"))
    assert [r.offset for r in late.collect()] == [5]
    compared = [plan for plan in plans if "LeftAnti" in plan]
    assert compared and not any("order_raw" in plan for plan in compared)
    assert all(".zstd." in file for name in ("orders_raw", "stg_orders") for file in lake.table(name).inputFiles())
