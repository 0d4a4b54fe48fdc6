"""Detect credentials in text using regex patterns and entropy analysis.

A *candidate* is a long run of characters from the key alphabets. For each character class, a
sliding window flags the parts whose entropy is too high for ordinary words, and flagged windows
are merged into spans. An allowlist excludes high-entropy candidates known to be harmless. The scan
is map-only, so it requires no shuffle.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, concat_ws, transform

from halfstar.llm.batches import from_binary, run_offsets, rebatch, with_columns
from halfstar.llm.corpus import text_or_empty
from halfstar.llm.entropy import window_entropies
from halfstar.llm.staging import schema_with, stage

ENTROPY = "entropy"

_BATCH_BYTES = 2 << 20
# Window entropy needs about 50 bytes per character, so long candidates are scored in chunks.
_PIECE_BYTES = 1 << 18
_SPANS = "spans array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Format(NamedTuple):
    """An ASCII `pattern` whose `group` captures a secret of at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy threshold, `min_bits` per character, for a `window` of only these `characters`.

    The characters must be ASCII.
    """

    characters: str
    window: int
    min_bits: float


# A value assigned to a credential-like name, a cloud access key ID, and a long lowercase hex string.
FORMATS = (
    Format(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Format("access", "AKIA[A-Z0-9]{16,}"),
    Format("hex", "[0-9a-f]{24,}"),
)
# Hex, uppercase alphanumeric, and both Base64 alphabets. Over 90% of random windows meet these
# entropy thresholds.
CLASSES = (
    CharacterClass(string.hexdigits, 24, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)
ALLOWED = {
    "words and numbers": r"(?:[A-Z][a-z]++|[a-z]{3,}+|[A-Z]{3,}(?![a-z])|[/_+-][a-z]*+"
    r"|[0-9]++(?![A-Za-z]))++",
    "UUID": "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "inline data": "(?<=;base64,).*",
    "integrity hash": "sha(?:256|384|512)-.*",
    "placeholder or alphabet": "(?i).*(?:example|abcdefgh|01234567).*",
}


@dataclass(frozen=True)
class Scanner:
    """A configurable secret scanner. Candidates that fully match an `allowed` pattern are ignored.

    Allowlist patterns may use lookbehind, and never suppress a match of a known format. By default
    a format's span covers only the secret. With `whole_matches` it covers the full regex match,
    including, for example, the name the secret is assigned to.
    """

    formats: tuple[Format, ...] = FORMATS
    classes: tuple[CharacterClass, ...] = CLASSES
    allowed: tuple[str, ...] = tuple(ALLOWED.values())
    whole_matches: bool = False

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's (kind, start, end) spans in code points. Null texts have no spans."""
        data, lengths = from_binary(texts.fill_null(""), np.uint8)
        # Delimit the texts with 0xFF, which never occurs in UTF-8.
        data = np.insert(data, run_offsets(lengths)[1:], 0xFF)
        text = data.tobytes()
        text_offsets = run_offsets(lengths + 1)
        matches = sorted(
            [*self._match_formats(text, text_offsets), *self._match_entropy(text, data)]
        )
        starts, kind_ids, ends = np.array(matches, np.int64).reshape(-1, 3).T

        row_indices = np.searchsorted(text_offsets, starts, side="right") - 1
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        byte_offsets = np.stack([text_offsets[row_indices], starts, ends])
        base, starts, ends = byte_offsets - np.searchsorted(continuations, byte_offsets)
        kinds = [*(fmt.kind for fmt in self.formats), ENTROPY]
        spans = [[] for _ in lengths]
        for row_idx, kind_id, start, end in zip(
            row_indices, kind_ids, starts - base, ends - base
        ):
            spans[row_idx].append((kinds[kind_id], int(start), int(end)))
        return spans

    def _match_formats(
        self, text: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        bounds = list(zip(offsets[:-1].tolist(), (offsets[1:] - 1).tolist()))
        for kind_id, fmt in enumerate(self.formats):
            pattern = re.compile(fmt.pattern.encode())
            span_group = 0 if self.whole_matches else fmt.group
            for start, end in bounds:
                for match in pattern.finditer(text, start, end):
                    if len(match[fmt.group] or b"") >= fmt.min_length:
                        yield match.start(span_group), kind_id, match.end(span_group)

    def _match_entropy(
        self, text: bytes, data: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        starts, ends = _find_runs(
            _in_charset(data, "".join(c.characters for c in self.classes))
        )
        is_long = ends - starts >= min((c.window for c in self.classes), default=0)
        starts, ends = starts[is_long], ends[is_long]
        span_starts, span_ends = _find_runs(self._suspect_bytes(data, starts, ends))
        candidate_indices = (
            np.searchsorted(starts, span_starts, side="right") - 1
        ).tolist()
        patterns = [re.compile(pattern.encode()) for pattern in self.allowed]
        is_allowlisted = {
            i: any(pattern.fullmatch(text, starts[i], ends[i]) for pattern in patterns)
            for i in set(candidate_indices)
        }
        for candidate_idx, start, end in zip(candidate_indices, span_starts, span_ends):
            if not is_allowlisted[candidate_idx]:
                yield start, len(self.formats), end

    def _suspect_bytes(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Flag candidate bytes in high-entropy windows, using chunks that overlap by one window."""
        # Include the delimiter after each candidate so that no window spans two candidates.
        deltas = np.zeros(len(data) + 1, np.int8)
        deltas[starts] += 1
        deltas[ends + 1] -= 1
        should_score = np.cumsum(deltas, dtype=np.int8)
        is_suspect = np.zeros(len(data), bool)
        chunk_size = _PIECE_BYTES + max((c.window for c in self.classes), default=0)
        for offset in range(0, len(data), _PIECE_BYTES):
            positions = offset + np.flatnonzero(
                should_score[offset : offset + chunk_size]
            )
            for character_class in self.classes:
                is_suspect[
                    positions[_in_high_entropy_window(data[positions], character_class)]
                ] = True
        return is_suspect


def find_secrets(documents: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start` and exclusive `end` in code points).

    Spans are sorted by start, then by format order, with kind 'entropy' last. Spans of the same
    kind are leftmost, non-overlapping matches; spans of different kinds may overlap.

    Null and empty texts have no spans. Long texts are scanned in full, so a worker needs memory
    for a few copies of each. IDs are passed through, preserving duplicate rows and null IDs. Other
    columns are ignored. Empty input produces an empty result.
    """
    texts_df = documents.select("doc_id", text_or_empty())
    schema = schema_with(texts_df.select("doc_id"), _SPANS)
    return stage(texts_df.mapInArrow(partial(_scan, scanner), schema)).rows


def redact_secrets(
    documents: DataFrame, scanner: Scanner = Scanner(), placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous region of `text` flagged by `find_secrets` with one `placeholder`.

    Null texts stay null, and all other columns are unchanged regardless of their names.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), scanner.scan(texts))
        redacted = [
            text and _redact_spans(text, spans, placeholder) for text, spans in pairs
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn("text", redact("text"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _scan(
    scanner: Scanner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        spans = pa.array(scanner.scan(batch["text"]), _ARROW_SPANS)
        yield with_columns(batch.drop_columns("text"), spans=spans)


def _in_high_entropy_window(
    symbols: np.ndarray, character_class: CharacterClass
) -> np.ndarray:
    """Flag symbols in windows that use only this character class and meet its entropy threshold."""
    characters, width, min_bits = character_class
    prefix_counts = run_offsets(_in_charset(symbols, characters))
    all_in_class = prefix_counts[width:] - prefix_counts[:-width] == width
    starts = np.flatnonzero(
        all_in_class & (window_entropies(symbols, width) >= min_bits - 1e-9)
    )
    deltas = np.zeros(len(symbols) + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _in_charset(data: np.ndarray, characters: str) -> np.ndarray:
    lookup = np.zeros(256, bool)
    lookup[list(characters.encode("ascii"))] = True
    return lookup[data]


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
