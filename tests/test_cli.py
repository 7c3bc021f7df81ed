"""The command line runs a job and lists the jobs."""

from __future__ import annotations

import tempfile

import pytest

from orderlake.__main__ import job_names, main


def test_cli_lists_and_runs_jobs(spark, data_dir, capsys):
    assert main(["jobs"]) == 0
    assert capsys.readouterr().out.split() == job_names()
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/hourly"
    assert main(["job", "hourly_pattern", "--data", f"{data_dir}/sf0.001", "--show", "0",
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_a_job_resumes_on_a_named_lake(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = ["job", "land_order_messages", "--data", f"{data_dir}/sf0.001", "--show", "0"]
    lake = ["--database", "resumed_orders", "--root", root]
    counts = []
    for _ in range(2):
        assert main([*args, *lake]) == 0
        counts.append(spark.table("resumed_orders.orders_raw").count())
    assert counts[0] == counts[1] > 0
    for wrong in (["--root", root], None):
        with pytest.raises(SystemExit):
            main([*args, *wrong] if wrong else ["job", "hourly_pattern", "--data", data_dir, *lake])
