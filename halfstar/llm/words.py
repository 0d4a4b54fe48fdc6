"""Batch tokenization and hashing of words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from halfstar.llm.batches import run_offsets

# Boundary tokens for language models. They contain a space, so they can't collide with a word.
_BOUNDARY_TOKENS = (b" start", b" end")
START, END = range(len(_BOUNDARY_TOKENS))


class Words(NamedTuple):
    """A tokenized batch: the word count per text, the flattened word IDs, and the hash per ID."""

    lengths: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray

    def with_markers(self) -> "Words":
        """Return a copy with each text wrapped in `START` and `END` tokens."""
        lengths = self.lengths + len(_BOUNDARY_TOKENS)
        offsets = run_offsets(lengths)
        word_ids = np.full(offsets[-1], -1, np.int32)
        word_ids[offsets[:-1]], word_ids[offsets[1:] - 1] = START, END
        word_ids[word_ids < 0] = self.numbers + len(_BOUNDARY_TOKENS)
        return Words(
            lengths,
            word_ids,
            np.concatenate([_hash_words(_BOUNDARY_TOKENS), self.hashes]),
        )


def split_words(texts: pa.Array, lower_case: bool = True) -> Words:
    """Tokenize on ASCII whitespace (space, and tab through carriage return). Nulls yield no words.

    Only A to Z are lower-cased, so that results don't depend on a Unicode version.
    """
    texts = texts.fill_null("")
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower_case else texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = word_ids != encoded.dictionary.index("").as_py()
    lengths = np.diff(
        run_offsets(is_word)[run_offsets(tokens.value_lengths().to_numpy())]
    )
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return Words(lengths, word_ids[is_word], _hash_words(vocabulary))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram extended by one word. The empty n-gram has hash 0."""
    return mix_bits(ngram_hashes) + word_hashes


def _hash_words(words) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
