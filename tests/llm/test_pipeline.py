"""The corpus pipeline end to end."""

from __future__ import annotations

import uuid

import pytest

import corpus_pipeline
from orderlake.llm import jobs


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = start = jobs.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == start.columns
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() == docs.count() < start.count()
    assert encoded.where("size(token_ids) = 0 AND text != ''").count() == 0
    assert 0.7 * start.count() < docs.count()


def test_odd_tables_pass_through(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0


def test_a_stopped_run_goes_on_behind_its_last_finished_stage(spark, data_dir, monkeypatch):
    calls, name = [], uuid.uuid4().hex

    def stage(number, fails=False):
        def run(spark, docs, folder):
            calls.append(number)
            return docs.where("missing") if fails else docs.limit(5 - number)
        return number, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(0), stage(1, fails=True)])
    with pytest.raises(Exception, match="missing"):
        corpus_pipeline.run(spark, f"{data_dir}/odd", name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(0), stage(1)])
    assert corpus_pipeline.run(spark, f"{data_dir}/odd", name).count() == 4
    assert calls == [0, 1, 1]
