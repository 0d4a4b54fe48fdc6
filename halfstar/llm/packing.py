"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a small vector, which is projected onto the top
principal components of the corpus. Documents are sorted along a Hilbert curve in that space, then
concatenated and split into fixed-length sequences, so only the final sequence needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm.batches import (
    from_binary,
    rebatch,
    run_ids,
    run_positions,
    to_binary,
    with_columns,
)
from halfstar.llm.hilbert import hilbert_keys
from halfstar.llm.staging import stage, with_start_offsets
from halfstar.llm.tokens import Vocabulary, encodable_text
from halfstar.llm.words import mix_bits

_FEATURES = 256
_BATCH_BYTES = 4 << 20
_ENCODED = "doc_id bigint, doc_tokens bigint, ids binary, vector binary"
_PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class _HilbertCurve:
    """A Hilbert curve over the subspace spanned by `directions`, with its origin at `centre`."""

    centre: np.ndarray
    directions: np.ndarray

    def keys(self, vectors: pa.Array) -> pa.Array:
        n_bits = min(63 // self.directions.shape[1], 16)
        points = np.tanh((_as_matrix(vectors) - self.centre) @ self.directions)
        return pa.array(
            hilbert_keys(np.rint((points + 1) / 2 * (2**n_bits - 1)), n_bits)
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize each text in full, append `end_id` and split the ids at sequence boundaries.

    Returns one row per piece with `doc_id`, its `start` and `length` within the document's
    `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its token `ids` as
    little-endian 32-bit integers. The result is independent of input partitioning.

    Null text is treated as empty and encodes to `end_id` alone. Long texts span multiple sequences.
    Documents with the same Hilbert key are ordered by id, nulls first. Duplicate rows are retained.
    Other columns are ignored. Empty input produces empty output.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 63:
        raise ValueError(
            "Sequences need room for a token, and the curve 1 to 63 dimensions"
        )
    texts = documents.select(col("doc_id").cast("bigint"), encodable_text())
    encoded = stage(
        texts.mapInArrow(partial(_encode, vocabulary, end_id), _ENCODED).withColumns(
            {"ids_hash": xxhash64("ids"), "number": monotonically_increasing_id()}
        )
    ).rows
    curve = _fit_curve(encoded.select("vector"), dimensions)
    key = arrow_udf(lambda vectors: curve.keys(vectors), "bigint")("vector").alias(
        "key"
    )
    sort_cols = ["key", "doc_id", "ids_hash", "number"]
    # Sort only the keys. Token ids are shuffled at most once, in the join with their offsets.
    offsets = with_start_offsets(
        encoded.select(key, *sort_cols[1:], "doc_tokens"), sort_cols, "doc_tokens"
    )
    joined_df = encoded.join(offsets.select("number", "start"), "number")[
        "doc_id", "ids", "start"
    ]
    return joined_df.mapInArrow(
        partial(_split_into_pieces, vocabulary.id_type(end_id), sequence_length),
        _PIECES,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id`, with `n_tokens` and `ids` padded to `sequence_length`.

    `doc_ids` and `offsets` mark the document boundaries, for masking cross-document attention.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _fit_curve(vectors: DataFrame, dimensions: int) -> _HilbertCurve:
    """Fit the curve's projection by PCA on all vectors, using integer sums to aggregate exactly."""
    partial_sums = vectors.mapInArrow(_sum_products, "sums array<bigint>")
    entries = (
        partial_sums.select(posexplode("sums")).groupBy("pos").sum("col").toArrow()
    )
    sums = np.zeros((_FEATURES + 1, _FEATURES + 1))
    sums.flat[entries[0].to_numpy()] = entries[1].to_numpy()
    moments = sums / max(sums[-1, -1], 1)
    mean = moments[-1, :-1]
    variances, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    # Scale all components by the same factor to preserve relative distances.
    return _HilbertCurve(
        mean, axes[:, ::-1][:, :dimensions] / (2 * np.sqrt(max(variances[-1], 1)))
    )


def _encode(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and compute their hashed feature vectors.

    Features are square roots of relative frequencies, so common tokens don't dominate.
    """
    all_ids = np.arange(max(vocabulary.size, end_id + 1), dtype=np.uint64)
    token_to_feature = (mix_bits(all_ids) % _FEATURES).astype(np.uint8)
    for batch, ids, lengths in vocabulary.encode(batches, end_id):
        flat_indices = (
            np.repeat(np.arange(len(batch)) * _FEATURES, lengths)
            + token_to_feature[ids]
        )
        counts = np.bincount(flat_indices, minlength=len(batch) * _FEATURES).astype(
            np.float32
        )
        counts /= np.repeat(lengths.astype(np.float32), _FEATURES)
        vectors = np.rint(255 * np.sqrt(counts)).astype(np.uint8)
        yield with_columns(
            batch,
            doc_tokens=lengths,
            ids=to_binary(ids, lengths),
            vector=to_binary(vectors, np.full(len(batch), _FEATURES)),
        )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return from_binary(vectors, np.uint8)[0].reshape(-1, _FEATURES)


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix, with a ones column for the feature sums and row count."""
    sums = np.zeros((_FEATURES + 1, _FEATURES + 1), np.int64)
    for batch in batches:
        augmented = np.column_stack([_as_matrix(batch["vector"]), np.ones(len(batch))])
        sums += (augmented.T @ augmented).astype(np.int64)
    yield pa.record_batch({"sums": [sums.ravel()]})


def _split_into_pieces(
    id_type: np.dtype, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "ids", _BATCH_BYTES):
        ids, lengths = from_binary(batch["ids"], id_type)
        doc_start = batch["start"].to_numpy()
        doc_end = doc_start + lengths
        n_pieces = (doc_end - 1) // sequence_length - doc_start // sequence_length + 1
        doc_index = run_ids(n_pieces)
        doc_start = doc_start[doc_index]
        doc_end = doc_end[doc_index]
        sequence_id = doc_start // sequence_length + run_positions(n_pieces)
        piece_start = np.maximum(doc_start, sequence_id * sequence_length)
        piece_length = (
            np.minimum(doc_end, (sequence_id + 1) * sequence_length) - piece_start
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "start": piece_start - doc_start,
                "length": piece_length,
                "doc_tokens": doc_end - doc_start,
                "sequence_id": sequence_id,
                "offset": piece_start % sequence_length,
                "ids": to_binary(ids.astype("<u4"), piece_length),
            }
        )
