"""Tests that shard assignment is balanced, contiguous, deterministic and invertible."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm import corpora
from tests.support import assert_same_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=3)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert (permutation.backward(permutation.forward(indices)) == indices).all()


def test_positions_are_uncorrelated_and_seed_dependent():
    indices = np.arange(10_000)
    first, second = (Permutation(10**15, seed).forward(indices) for seed in (0, 1))
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
    assert np.abs(correlations).max() < 0.04
    with pytest.raises(ValueError):
        Permutation(5).forward([5])


def test_shards_edge_case_rows_evenly_regardless_of_partitioning(spark):
    rows = corpora.edge_case_rows()
    sharded = assign_shards(
        corpora.with_conflicting_columns(corpora.frame(spark, rows)), 4
    )
    assert sharded.columns[4:] == corpora.CONFLICTING_COLUMNS
    doc_columns = ["doc_id", "text", "lang", "source"]
    assert_same_rows(
        sharded.select(*doc_columns, "row", "place"),
        [(*row, "row", "place") for row in rows],
    )
    assert_same_rows(
        sharded.select("slot", "shard"), [divmod(i, 4) for i in range(len(rows))]
    )
    repartitioned = corpora.with_conflicting_columns(
        corpora.frame(spark, rows[::-1])
    ).repartition(7)
    assert_same_rows(assign_shards(repartitioned, 4), sharded)


def reference_position(index: int, size: int, seed: int) -> int:
    modulus = next(2**bits for bits in range(32) if 4**bits >= size)
    left, right = divmod(index, modulus)
    for round_no in range(1, 9):
        key = corpora.split_mix(corpora.split_mix(seed) + round_no)
        left, right = right, left ^ corpora.split_mix(right + key) % modulus
    position = left * modulus + right
    return position if position < size else reference_position(position, size, seed)


def test_slots_match_reference_feistel_network(spark):
    sharded = assign_shards(corpora.from_texts(spark, ["text"] * 300), 7, seed=5)
    expected = [(i, *divmod(reference_position(i, 300, 5), 7)) for i in range(300)]
    assert_same_rows(sharded.select("doc_id", "slot", "shard"), expected)


def test_shard_files_contain_expected_rows_in_slot_order(spark, tmp_path):
    write_shards(
        corpora.from_texts(spark, ["text"] * 500), str(tmp_path / "out"), 3, seed=5
    )
    for shard in range(3):
        paths = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        doc_ids = np.concatenate([pq.read_table(path)["doc_id"] for path in paths])
        assert (doc_ids == Permutation(500, 5).backward(np.arange(shard, 500, 3))).all()


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(corpora.frame(spark, []), str(tmp_path / "out"), 4).collect() == []
    )
