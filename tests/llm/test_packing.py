"""Tests that packing preserves all tokens, leaves no gaps and keeps similar documents adjacent."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from halfstar.llm.hilbert import hilbert_keys
from halfstar.llm.packing import assemble_sequences, pack_documents
from halfstar.llm.tokens import Vocabulary
from tests.llm import corpora
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_edge_case_rows_without_gaps(shuffling_spark, vocabulary):
    rows = corpora.edge_case_rows()
    documents = corpora.with_conflicting_columns(corpora.frame(shuffling_spark, rows))
    chunks = pack_documents(documents, vocabulary, 1, sequence_length=100)
    stream, rebuilt = [], []
    for chunk in chunks.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert divmod(len(stream), 100) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length == len(ids) <= 100 - chunk.offset
        if chunk.start == 0:
            rebuilt.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
        rebuilt[-1][2].extend(ids)
        stream += ids
    expected = [(row[0], corpora.token_ids(row[1]) + [1]) for row in rows]
    assert_same_rows(rebuilt, [(doc_id, len(ids), ids) for doc_id, ids in expected])

    sequences = assemble_sequences(chunks, 9, 100).orderBy("sequence_id").collect()
    padded = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert padded == stream + [9] * (-len(stream) % 100)
    assert all(
        row.offsets[0] == 0 and len(row.offsets) == len(row.doc_ids)
        for row in sequences
    )

    repartitioned = corpora.frame(shuffling_spark, rows[::-1]).repartition(5)
    assert_same_rows(
        pack_documents(repartitioned, vocabulary, 1, sequence_length=100), chunks
    )


def test_adjacent_documents_mostly_share_a_topic(spark, vocabulary):
    rng = random.Random(6)
    topics = [
        ["".join(rng.choices("abcdefghij", k=5)) for _ in range(30)] for _ in range(4)
    ]
    texts = [" ".join(rng.choices(topics[i % 4], k=100)) for i in range(400)]
    chunks = pack_documents(corpora.from_texts(spark, texts), vocabulary, 1)
    first_chunks = chunks.filter("start = 0").orderBy("sequence_id", "offset").collect()
    same_topic = Counter(
        a.doc_id % 4 == b.doc_id % 4 for a, b in pairwise(first_chunks)
    )
    assert same_topic[True] > 9 * same_topic[False]


def hilbert_index_2d(x: int, y: int, side: int) -> int:
    """Compute the Hilbert index of a cell in a square grid by recursing into quadrants."""
    if side == 1:
        return 0
    half = side // 2
    quadrant = [[0, 1], [3, 2]][x >= half][y >= half]
    x, y = x % half, y % half
    reflected = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
    return quadrant * half * half + hilbert_index_2d(*reflected, half)


def test_documents_follow_hilbert_order_of_pca_projection(spark, vocabulary):
    rng = random.Random(7)
    texts = [
        corpora.generate_text(rng, 60, rng.choice(["en", "de", "fr"]))
        for _ in range(150)
    ]
    features = [
        [corpora.split_mix(i) % 256 for i in [*corpora.token_ids(t), 1]] for t in texts
    ]
    frequencies = np.float32(
        [np.bincount(buckets, minlength=256) / len(buckets) for buckets in features]
    )
    vectors = np.rint(255 * np.sqrt(frequencies)).astype(float)
    scores, singular_values, _ = np.linalg.svd(vectors - vectors.mean(axis=0))
    points = np.tanh(
        scores[:, :2] * singular_values[:2] / singular_values[0] * np.sqrt(150) / 2
    )

    # The sign of a principal component is arbitrary, so accept any combination of signs.
    valid_orders = []
    for signs in product([1, -1], repeat=2):
        cells = np.rint((points * signs + 1) / 2 * 65_535).astype(int).tolist()
        valid_orders.append(
            sorted(range(150), key=lambda i: hilbert_index_2d(*cells[i], 65_536))
        )
    chunks = pack_documents(
        corpora.from_texts(spark, texts), vocabulary, 1, dimensions=2
    )
    first_chunks = chunks.filter("start = 0").orderBy("sequence_id", "offset").collect()
    assert [chunk.doc_id for chunk in first_chunks] in valid_orders


def test_empty_table(spark, vocabulary):
    assert pack_documents(corpora.frame(spark, []), vocabulary, 1).collect() == []
