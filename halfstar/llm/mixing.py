"""Sample a corpus to match target token proportions by source, language and topic jointly.

Documents with the same source, language and topic form a cell (stratum). Raking calibrates a
sampling probability for each cell, which is then applied to its documents. Implemented entirely
with DataFrame operations.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from halfstar.llm.corpus import text_or_empty, row_struct
from halfstar.llm.raking import Target, calibrate
from halfstar.llm.staging import stage
from halfstar.operators.lookup import attach, as_keyed_table

_DRAW_BITS = 53
_LABEL_TYPES = ("string", "tinyint", "smallint", "int", "bigint")


def token_count() -> Column:
    """Count the whitespace-separated words in `text`, plus one end-of-document token."""
    return (regexp_count(text_or_empty(), lit(r"\S+")) + 1).cast("bigint")


def keyword_topic(n_topics: int = 8) -> Column:
    """Derive a proxy topic label by hash-bucketing the most frequent long-word stem in `text`.

    Ties are broken by stem sort order. The topic is null if the text has no long words.
    """
    stems_sql = r"sort_array(regexp_extract_all(text, r'(\p{L}{5})\p{L}{3,}'))"
    top_stem_sql = f"""aggregate(
        {stems_sql},
        named_struct('last', '', 'run', 0, 'best', string(NULL), 'most', 0),
        (seen, stem) -> CASE
            WHEN stem = seen.last AND seen.run = seen.most OR seen.most = 0
            THEN named_struct('last', stem, 'run', seen.run + 1, 'best', stem, 'most', seen.run + 1)
            ELSE named_struct(
                'last', stem, 'run', if(stem = seen.last, seen.run + 1, 1),
                'best', seen.best, 'most', seen.most)
        END,
        seen -> seen.best)"""
    return expr(f"int(crc32({top_stem_sql}) % {n_topics})")


def topic_of(documents: DataFrame) -> Column:
    """Return the `topic` column if it has a string or integer type, otherwise `keyword_topic`."""
    is_labelled = dict(documents.dtypes).get("topic") in _LABEL_TYPES
    return col("topic") if is_labelled else keyword_topic()


def draw(df: DataFrame, cells: DataFrame, key: Column, seed: int = 0) -> DataFrame:
    """Look up each row's `probability` and `target_error` in `cells` and add a `selected` flag.

    Existing columns with those names are overwritten. Sampling uses a hash of `key` and `seed`, so
    it is deterministic across runs and task retries.
    """
    cell = struct(*cells.schema["cell"].dataType.names).alias("cell")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), key), 64 - _DRAW_BITS) / 2**_DRAW_BITS
    )
    joined_df = attach(
        df.select(row_struct(), cell, uniform.alias("uniform")),
        as_keyed_table(cells.select("cell", "probability", "target_error"), "cell"),
    )
    probability = coalesce("probability", lit(0.0))
    output_row = col("row").withField("probability", probability)
    output_row = output_row.withField("selected", col("uniform") < probability)
    output_row = output_row.withField("target_error", col("target_error"))
    return joined_df.select(output_row.alias("row")).select("row.*")


def plan_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    budget: float = 0.5,
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's sampling probability and whether it is selected for the mixture.

    `targets` may include `source`, `lang` and `topic`; the topic defaults to `keyword_topic`.
    Returns one row per input row with `doc_id`, those three columns, `n_tokens`, `probability`,
    `selected` and `target_error`. The error is within tolerance of 0 unless `calibrate` warns of
    unmet targets.

    Null is treated as a regular source, language or topic value. Null text is treated as empty and
    counts as one token; long texts are never truncated. Sampling is keyed on id and text, so
    duplicate rows get the same outcome, while rows that only share a null id are sampled
    independently. Other columns are ignored. Empty input produces empty output.
    """
    metadata_df = stage(_extract_mixing_metadata(documents, topic).drop("row")).rows
    cells = calibrate(metadata_df, "n_tokens", targets, budget)
    return draw(metadata_df, cells, col("key"), seed).drop("key")


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    budget: float = 0.5,
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows that `plan_mixture` selects, unchanged.

    Documents are not shuffled unless the number of cells is very large.
    """
    metadata_df = stage(_extract_mixing_metadata(documents, topic)).rows
    cells = calibrate(metadata_df, "n_tokens", targets, budget)
    return draw(metadata_df, cells, col("key"), seed).filter("selected").select("row.*")


def _extract_mixing_metadata(documents: DataFrame, topic: Column | None) -> DataFrame:
    return documents.select(
        "doc_id",
        "source",
        "lang",
        (keyword_topic() if topic is None else topic).alias("topic"),
        token_count().alias("n_tokens"),
        xxhash64("doc_id", text_or_empty()).alias("key"),
        row_struct(),
    )
