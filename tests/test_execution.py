"""Tests for predicate pushdown, column pruning and executor dependencies."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from halfstar.models import bootstrap, factor_search, user_blocks
from halfstar.operators import dense_core
from halfstar.plans import exploration
from halfstar.sources import archives, export
from tests.support import get_physical_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(exploration.rarely_rated_movies(spark, sample_dir))
    assert "In(rating, [0.5,1.0," in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<item_id:bigint,title:string>" in plan


@pytest.mark.parametrize(
    "helper",
    [
        archives._unpack_batches,
        export._write_archives,
        bootstrap._weighted_sums,
        dense_core._prune_partition,
        factor_search._select_candidate_blocks,
        factor_search._score_tile,
        user_blocks.sum_cells,
    ],
)
def test_executor_functions_unpickle_without_package_installed(helper):
    script = "import pickle, sys; sys.modules['halfstar'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(helper), check=True
    )
