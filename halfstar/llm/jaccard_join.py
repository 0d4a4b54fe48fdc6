"""Near-duplicate detection using an exact Jaccard similarity self-join on document shingles.

1. Compute each shingle's document frequency and sort every set in one global order, rarest first.
   Sets with too many unique shingles can't be similar to any other set and are pruned.
2. Collapse sets of equal size that differ only in unique shingles into one node, since they have
   the same similarity to every other set. Exact duplicates, and pages that differ only in a date
   or a name, therefore cost no more than a single document.
3. Join the nodes using prefix trees and merge them into connected components (see `link_search`).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from halfstar.llm.batches import (
    run_offsets,
    run_ids,
    run_positions,
    to_binary,
    to_lists,
    with_columns,
)
from halfstar.llm.blocks import Block, Blocks
from halfstar.llm.corpus import identity, tie_breaker, row_struct
from halfstar.llm.link_search import TILE_SHINGLES, find_components, count_links
from halfstar.llm.staging import stage
from halfstar.llm.words import Words, extend, mix_bits
from halfstar.operators.ranking import top_k_per_group

# The leading bits of a shingle's hash are replaced by its log2 document frequency, in half steps.
_RARITY_BITS = 8
_PROFILE = "n_shingles bigint, fingerprint binary, shared array<bigint>, n_leading int"


def similarity_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    with_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles` and `component_id` for each row, where `component_id` is the
    smallest id in the row's connected component, including its own. `with_links` adds `n_links`,
    the number of other rows directly linked to it, which takes time quadratic in the size of a
    near-duplicate cluster.

    Shingles are lowercased word n-grams over the whole text, compared by hash. A text shorter than
    `shingle_words` has one shingle; a null or blank text has none and is never linked. Rows with
    null or duplicate ids are treated like any other document, and a component with only null ids
    has a null `component_id`. Other columns are ignored. Empty input gives an empty result.
    """
    groups = _group_near_duplicates(
        documents, shingle_words, threshold, tile_shingles, with_links
    )
    columns = ["identity.doc_id", "n_shingles", "leader.doc_id AS component_id"]
    return groups.selectExpr(*columns, *(["n_links"] if with_links else []))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component of `similarity_groups`, unchanged.

    Null ids sort last, and a row hash breaks ties between equal ids. Texts without words are all
    kept, except that rows with the same id and text are always deduplicated.
    """
    groups = _group_near_duplicates(
        documents, shingle_words, threshold, TILE_SHINGLES, with_links=False
    )
    duplicates = stage(groups.where("identity <> leader").select("identity")).rows
    rows = documents.select(row_struct(), identity())
    unique_rows = top_k_per_group(rows, "identity", [tie_breaker(col("row"))], 1)
    return unique_rows.join(duplicates, "identity", "left_anti").select("row.*")


def _group_near_duplicates(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_shingles: int,
    with_links: bool,
) -> DataFrame:
    """Return each row's `identity`, `n_shingles`, group `leader`, and `n_links` if counted."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    profiles = (
        Blocks.of(documents.select(identity(), "text"))
        .with_totals("frequency", partial(_count_shingles, shingle_words))
        .finish(partial(_profile_shingle_sets, shingle_words, ratio), _PROFILE)
        .rows
    )
    candidates = profiles.where("n_leading > 0")
    sets = stage(
        candidates.groupBy("fingerprint", "n_shingles", "n_leading")
        .agg(
            expr("min(struct(identity.doc_id IS NULL AS is_last, identity)) AS first"),
            expr("count(1) AS copies"),
            any_value("shared").alias("shared"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    if with_links:
        linked = count_links(sets.rows, ratio, tile_shingles)
    else:
        linked = find_components(sets.rows, ratio, tile_shingles).withColumn(
            "n_links", lit(0)
        )
    leaders = _find_representatives(sets.rows, linked, ratio)
    sets.discard()

    pruned = profiles.where("n_leading <= 0").withColumn("n_links", lit(0))
    all_rows = candidates.join(leaders, "fingerprint").unionByName(
        pruned, allowMissingColumns=True
    )
    leader_expr = "coalesce(leader, identity) AS leader"
    return all_rows.selectExpr("identity", "n_shingles", leader_expr, "n_links")


def _find_representatives(
    sets: DataFrame, linked: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each node's `fingerprint`, per-document `n_links` and `leader` (null if unlinked)."""
    overlap = "bigint(size(shared))"
    union = "(2 * n_shingles - size(shared))"
    copies_match = (
        f"{overlap} * {threshold.denominator} >= {union} * {threshold.numerator}"
    )
    nodes = stage(
        sets.join(linked, "node", "left").selectExpr(
            "fingerprint",
            "first",
            "coalesce(root, node) AS root",
            f"coalesce(n_links, 0) + IF({copies_match}, copies - 1, 0) AS n_links",
        )
    ).rows
    has_links = expr("count(1) > 1 OR max(n_links) > 0")
    leader = when(has_links, F.min("first").identity).alias("leader")
    leaders = stage(nodes.groupBy("root").agg(leader)).rows
    return nodes.join(leaders, "root").select("fingerprint", "leader", "n_links")


def _shingle_sets(
    words: Words, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes and the distinct (document, shingle) index pairs."""
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    doc_idx = run_ids(counts)
    offsets = run_offsets(words.lengths)
    start = offsets[doc_idx] + run_positions(counts)
    end = offsets[doc_idx + 1]
    word_hashes = words.hashes[words.numbers]
    hashes = np.zeros(len(doc_idx), np.uint64)
    for shift in range(shingle_words):
        extended = extend(hashes, word_hashes.take(start + shift, mode="clip"))
        hashes = np.where(start + shift < end, extended, hashes)
    shingle_idx, distinct_hashes = pd.factorize(hashes)
    pairs = np.sort(doc_idx << 32 | shingle_idx)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return distinct_hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(
    shingle_words: int, block: Block
) -> tuple[np.ndarray, list[np.ndarray]]:
    hashes, _, shingle_idx = _shingle_sets(block.words(), shingle_words)
    return hashes, [np.bincount(shingle_idx)]


def _profile_shingle_sets(
    shingle_words: int, threshold: Fraction, block: Block
) -> pa.RecordBatch:
    """Compute each set's size, its shared shingles, and a 128-bit fingerprint of both.

    `n_leading` is the prefix filter length: a similar set must contain one of the first `n_leading`
    shared shingles. If that prefix is empty, the shared shingles are omitted.
    """
    documents = block.documents()
    hashes, doc_idx, shingle_idx = _shingle_sets(block.words(), shingle_words)
    doc_freq = block.totals("frequency", hashes)[0][0] if len(hashes) else np.zeros(0)
    is_shared = doc_freq[shingle_idx] > 1
    n_shingles = np.bincount(doc_idx, minlength=len(documents))
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(documents))
    min_overlap = np.maximum(
        -(-n_shingles * threshold.numerator // threshold.denominator), 1
    )
    n_leading = n_shared - min_overlap + 1

    output_mask = is_shared & (n_leading[doc_idx] > 0)
    doc_idx = doc_idx[output_mask]
    shingle_idx = shingle_idx[output_mask]
    fingerprints = np.stack([n_shingles, n_shingles]).astype(np.uint64)
    np.add.at(fingerprints[0], doc_idx, mix_bits(hashes[shingle_idx]))
    np.add.at(fingerprints[1], doc_idx, mix_bits(~hashes[shingle_idx]))
    log_freq = (2 * np.log2(doc_freq[shingle_idx] + 0.25)).astype(np.uint64)
    keys = (log_freq << (64 - _RARITY_BITS) | hashes[shingle_idx] >> _RARITY_BITS).view(
        np.int64
    )
    return with_columns(
        documents,
        n_shingles=n_shingles,
        fingerprint=to_binary(fingerprints.T.ravel(), np.full(len(documents), 2)),
        shared=to_lists(keys[np.lexsort((keys, doc_idx))], n_shared * (n_leading > 0)),
        n_leading=n_leading.astype(np.int32),
    )
