"""Small test corpora. All text, including the low-quality samples, is synthetic."""

import os
import random
import re
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key identity block number place cell shard slot start score weight topic n_tokens "
    "probability selected kept held_out ids _id _partition _range _salt tie_break origin a.b"
).split()


def generate_text(
    rng: random.Random, n_words: int, lang: str = "en", vocabulary: int = 2000
) -> str:
    """Generate text in one language with a long-tailed word frequency distribution."""
    return " ".join(f"{lang}{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace or delete words in `text`."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "other", f"new{rng.random()}"]
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return typical documents plus null, blank, very long, duplicate and tied ones."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    return [
        *(
            (i, generate_text(rng, rng.randint(1, 90)), "en", f"s{i % 3}")
            for i in range(10, 50)
        ),
        (0, None, "en", "s0"),
        (1, "", None, "s0"),
        (2, " \t\n\x0b\x0c\r", "en", None),
        (3, long_text, "en", "s1"),
        (4, long_text + " more", "en", "s1"),
        (5, duplicate_text, "en", "s2"),
        (5, duplicate_text, "en", "s2"),
        (6, "Same ID", "en", "s0"),
        (6, "same id, other text", "de", "s0"),
        (None, "same  ID\n", "en", "s0"),
        (None, "no id at all", "en", "s0"),
        (None, None, None, None),
        (-7, "ÄÖ äö\u00a0x \u2003 y\x1cz 😀  <|endoftext|> it's\0 ", "de", "s1"),
        (2**62, "one", "en", "s1"),
    ]


def frame(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    """Create a checkpointed DataFrame from `rows`, coalesced to three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(3).checkpoint()


def from_texts(spark: SparkSession, texts: list[str]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return frame(spark, [(i, text, "en", "s0") for i, text in enumerate(texts)])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def words(text: str | None, lower_case: bool = True) -> list[bytes]:
    """Split `text` into words on ASCII whitespace (reference implementation)."""
    encoded = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", encoded.lower() if lower_case else encoded)


def split_mix(value: int) -> int:
    """Apply the SplitMix64 finalizer using Python integers."""
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a tokenizer vocabulary file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Encode the full text directly with the tokenizer and return its token ids."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
