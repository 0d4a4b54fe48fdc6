"""Encode text as token IDs using a vocabulary file from the `tokenizers` library."""

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from halfstar.llm.batches import from_binary, run_offsets, rebatch, to_binary, to_lists

DEFAULT_FILE = "byte_bpe_50k.json"

_BATCH_BYTES = 2 << 20
_BATCHES_PER_DICTIONARY = 16
_TEXTS_PER_CALL = 64

# UTF-8 lead bytes that never start a whitespace character. All non-ASCII whitespace starts with
# C2, E1, E2 or E3.
_IS_NON_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Latin, Greek and Cyrillic letters, whose classification is stable across recent Unicode versions.
_PLAIN_WORD = r"^ ?[^\P{L}\x{500}-\x{10FFFF}]+$"
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
)

TokenIds = tuple[np.ndarray, np.ndarray]


def encodable_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with tasks, so executors don't need the file."""

    definition: str
    size: int
    splits_at_words: bool

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load the vocabulary from `path`, which defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, _is_plain_byte_level_bpe(definition))

    def id_type(self, end_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype that fits all token IDs."""
        return np.dtype("<u2" if max(self.size - 1, end_id) < 1 << 16 else "<u4")

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the `encodable_text` column of each batch.

        Yields the batch without `text`, the flattened token IDs, and the token count per row.
        `end_id` is appended to each text, and no other special tokens are added. Special token
        strings that appear in a text are encoded as ordinary characters.
        """
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = None
        for group in batched(
            rebatch(batches, "text", _BATCH_BYTES), _BATCHES_PER_DICTIONARY
        ):
            tokenizer = tokenizer or Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = True
            texts = [batch["text"] for batch in group]
            if self.splits_at_words:
                encoded = _encode_by_word(tokenizer, texts)
            else:
                encoded = (_encode_full_texts(tokenizer, column) for column in texts)
            for batch, (ids, lengths) in zip(group, encoded):
                ids_with_eos = np.insert(
                    ids.astype(self.id_type(end_id)), np.cumsum(lengths), end_id
                )
                yield batch.drop_columns("text"), ids_with_eos, lengths + 1


def _is_plain_byte_level_bpe(definition: str) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, which encodes words independently."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(map(config.get, ("normalizer", "truncation", "padding")))
        and all(token["special"] for token in config.get("added_tokens", ()))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> TokenIds:
    ids, lengths = [np.zeros(0, np.uint32)], []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
        batch_ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        lengths += map(len, batch_ids)
    return np.concatenate(ids), np.array(lengths, np.int64)


def _encode_by_word(
    tokenizer: Tokenizer, columns: list[pa.Array]
) -> Iterator[TokenIds]:
    """Encode each distinct word only once. Faster than full-text encoding, with identical IDs."""
    words, word_offsets_by_column = zip(*map(_pretokenize, columns))
    dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    unique_words = dict_encoded.dictionary.cast(pa.string())
    indices = dict_encoded.indices
    is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    other_ids = to_lists(*_encode_full_texts(tokenizer, unique_words.filter(~is_plain)))
    plain_ids = to_lists(*_encode_plain_words(tokenizer, unique_words.filter(is_plain)))
    positions = (
        np.where(is_plain, len(other_ids) + np.cumsum(is_plain), np.cumsum(~is_plain))
        - 1
    )
    ids_by_word = pa.concat_arrays([other_ids, plain_ids]).take(positions)
    for word_offsets in word_offsets_by_column:
        ids = ids_by_word.take(indices[: word_offsets[-1]])
        indices = indices[word_offsets[-1] :]
        token_offsets = ids.offsets.to_numpy().astype(np.int64)
        yield ids.flatten().to_numpy(), np.diff(token_offsets[word_offsets])


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-tokenizer boundaries.

    Splits occur before a space that precedes a word, after an ASCII word, and after an isolated
    newline. Returns the segments and each text's offset into them.
    """
    data, lengths = from_binary(texts, np.uint8)
    offsets = run_offsets(lengths)
    is_letter = _IS_ASCII_LETTER[data]
    is_non_space = _IS_NON_SPACE_LEAD_BYTE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[2:-1] |= (
        is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, np.diff(boundaries)), np.searchsorted(boundaries, offsets)


def _encode_plain_words(tokenizer: Tokenizer, words: pa.Array) -> TokenIds:
    """Encode words that need no pre-tokenization directly with the model, which is 2x faster."""
    data, lengths = from_binary(words, np.uint8)
    byte_level_text = _BYTE_CHARACTERS.astype("<u2")[data].tobytes().decode("utf-16-le")
    tokenize = tokenizer.model.tokenize
    ids = array("I")
    counts = []
    for start, end in pairwise(run_offsets(lengths).tolist()):
        tokens = tokenize(byte_level_text[start:end])
        ids.fromlist([token.id for token in tokens])
        counts.append(len(tokens))
    return np.array(ids, np.uint32), np.array(counts, np.int64)
