"""Jobs read a dataset the same whether it is one file or a folder of part files."""

from __future__ import annotations

import tempfile

import pytest

from orderlake.plans import jobs
from orderlake.schemas import DATASET_SCHEMAS
from orderlake.sources.datasets import Datasets


@pytest.fixture(scope="module")
def folder_root(spark, data_dir):
    """A copy of the odd datasets, each written as a folder of three part files."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/parts"
    source = Datasets(spark, f"{data_dir}/odd")
    for name in DATASET_SCHEMAS:
        source.read(name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ["land_order_messages", "stage_orders", "revenue_by_restaurant",
                                  "dim_location_history", "validate_lookups"])
def test_same_result_for_files_and_folders(spark, data_dir, folder_root, name):
    def result(root):
        df = getattr(jobs, name)(spark, root)
        return sorted(map(tuple, df.collect()), key=str)

    assert result(folder_root) == result(f"{data_dir}/odd")
