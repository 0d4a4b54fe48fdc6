"""Tests that rows are serialized losslessly into a few compact bundles per block."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halfstar.models import sweeps, trials
from halfstar.models.spec import ModelSpec
from halfstar.operators import bundles


@pytest.fixture
def facts(spark):
    df = spark.newSession().range(20_000, numPartitions=2)
    return df.selectExpr(
        "nullif(id div 20, 0) AS user_id",
        "bigint(pmod(hash(id, 2), 300)) AS item_id",
        "(1 + pmod(hash(id, 3), 10)) / 2D AS rating",
        "nullif(string(pmod(hash(id, 4), 4)), '0') AS genre",
        "nullif(pmod(hash(id, 5), 5), 0) AS release_year",
    )


@pytest.fixture
def sent(facts, monkeypatch):
    """Record the serialized bundles produced by each trial."""
    recorded_bundles = []

    def spy_on_bundled(df, *args):
        packed = bundles.bundled(df, *args)
        if df.sparkSession is facts.sparkSession:
            recorded_bundles.append(packed.toArrow()["bundle"])
        return packed

    monkeypatch.setattr(trials, "bundled", spy_on_bundled)
    monkeypatch.setattr(trials, "BLOCK_ROWS", 10_000)
    return recorded_bundles


def test_bundling_preserves_rows_and_block_assignment(facts, monkeypatch):
    monkeypatch.setattr(bundles, "_BUFFERED_ROWS", 1)
    df = facts.unionByName(facts).coalesce(2)
    packed = bundles.bundled(df, df.item_id % 3, *df.columns).toArrow()
    actual = Counter(
        (block, *row.values())
        for block, bundle in zip(packed["block"].to_pylist(), packed["bundle"])
        for row in bundles.unpack(bundle).to_pylist()
    )
    assert actual == Counter((row.item_id % 3, *row) for row in df.collect())


def test_low_cardinality_strings_use_under_two_bytes_per_row():
    labels = pa.array([None, "", *(f"Genre {'x' * i}" for i in range(18))])
    table = pa.table(
        {"genre": labels.take(np.random.default_rng(0).integers(0, 20, 20_000))}
    )
    tables = [table, pa.table({"genre": pa.nulls(3, pa.string())})]
    packed = pa.array(map(bundles.pack, tables))

    assert bundles.unpack(*packed).equals(pa.concat_tables(tables))
    assert len(packed[0].as_buffer()) < 2 * 20_000


def test_selects_best_model_without_row_level_shuffle(facts, sent):
    trial, curve = sweeps.sweep_lambda(facts, facts, lambdas=[1, 2])
    predictions = sweeps.best_model(trial, curve).predict(facts)
    rmse = predictions.selectExpr("sqrt(avg(pow(pred - rating, 2)))").first()[0]

    assert rmse == pytest.approx(curve.filter("is_best").first().rmse)
    assert bundles.unpack(*sent[0]).num_rows == 40_000
    assert len(sent[0]) <= 16


def test_ridge_sweep_shuffles_under_twelve_bytes_per_row(facts, sent):
    _, curve = sweeps.sweep_lambda(facts, facts, ModelSpec.ridge)

    assert curve.filter("n = 20000 AND rmse IS NOT NULL").count() == 41
    assert sum(len(bundle.as_buffer()) for bundle in sent[0]) < 12 * 40_000
