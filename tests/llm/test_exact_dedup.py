"""Test exact deduplication, including hash collisions and incremental hash index updates."""

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import coalesce, lit, shiftleft, xxhash64

from halfstar.llm import hash_index
from halfstar.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from halfstar.llm.hash_index import Directory, HashIndex, build_index
from tests.llm import corpora
from tests.support import assert_same_rows

ROWS = corpora.edge_case_rows() + [
    (100 + i, "a very common text", "en", "s0") for i in range(60)
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[row[1] or ""].append(row)
    return groups


def expected_groups(rows):
    for text, members in group_duplicates(rows).items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        for rank, row in enumerate(members):
            yield row[0], members[0][0], len(members), rank == 0, digest


def test_groups_edge_case_rows(shuffling_spark):
    documents = corpora.with_conflicting_columns(corpora.frame(shuffling_spark, ROWS))
    assert_same_rows(find_exact_duplicate_groups(documents), expected_groups(ROWS))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    two_bit_key = shiftleft(xxhash64(coalesce("text", lit(""))), 62).alias("key")
    monkeypatch.setattr(hash_index, "hash_key", lambda: two_bit_key)
    assert_same_rows(
        find_exact_duplicate_groups(corpora.frame(spark, ROWS)), expected_groups(ROWS)
    )


def test_retained_rows_are_unchanged(spark):
    rows = [*ROWS, (9, None, "fr", "s9")]
    deduplicated = drop_exact_duplicates(
        corpora.with_conflicting_columns(corpora.frame(spark, rows))
    )
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *corpora.CONFLICTING_COLUMNS,
    ]
    assert_same_rows(
        deduplicated,
        [
            (*group[0], *corpora.CONFLICTING_COLUMNS)
            for group in group_duplicates(rows).values()
        ],
    )


def test_persisted_index_supports_incremental_updates(spark, tmp_path):
    rows = [(i, f"text number {i % 700}", "en", "s0") for i in range(1000)]
    base_path = str(tmp_path / "first")
    updated_path = str(tmp_path / "second")
    build_index(corpora.frame(spark, rows[:100]), base_path, bucket_bytes=8000)
    base_index = HashIndex.open(spark, base_path)
    updated_index = build_index(
        corpora.frame(spark, rows[100:]), updated_path, base_index, bucket_bytes=8000
    )

    assert updated_index.directory.depth > base_index.directory.depth
    entries = updated_index.entries.select(
        "key", "bucket", "n_bytes", "_metadata.file_name"
    ).toPandas()
    slots = updated_index.directory.slot_of(entries.key.to_numpy())
    assert (updated_index.directory.slots[slots] == entries.bucket).all()
    assert entries.groupby("bucket").file_name.nunique().max() == 1
    assert (entries.n_bytes + 128).groupby(entries.bucket).sum().max() <= 8000
    assert_same_rows(
        find_exact_duplicate_groups(corpora.frame(spark, rows), updated_index),
        expected_groups(rows),
    )


def test_splits_only_buckets_over_capacity():
    directory = Directory(np.array([1])).grown(
        np.array([1, 1, 1, 1, 1, 1, 3, 9]), capacity=4
    )
    assert directory.slots.tolist() == [0b10] * 4 + [0b110] * 2 + [0b1110, 0b1111]


def test_empty_table(spark):
    documents = corpora.frame(spark, [])
    assert (
        find_exact_duplicate_groups(documents).collect()
        == drop_exact_duplicates(documents).collect()
        == []
    )
