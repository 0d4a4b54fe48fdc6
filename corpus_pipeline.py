"""Pipeline from raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory. Every stage except the last returns a subset of its input rows with all
columns unchanged; input column names never collide with an operator's internal columns. Null text
is treated as empty, each text is processed in full and must fit in worker memory, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import repartition_small_scan
from halfstar.llm.corpus import read_table
from halfstar.llm.exact_dedup import drop_exact_duplicates
from halfstar.llm.jaccard_join import drop_near_duplicates
from halfstar.llm.jobs import MIXTURE, PACKING_END_ID, with_checksums
from halfstar.llm.mixing import sample_mixture, topic_of
from halfstar.llm.packing import pack_documents
from halfstar.llm.quality import drop_low_quality, trusted_ids
from halfstar.llm.staging import write_step
from halfstar.llm.tokens import Vocabulary
from halfstar.sources import files
from halfstar.sources.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above the typical value for their language.

    The model is trained on documents marked as good in `labels`. If there are none, only texts
    dominated by one repeated word are dropped. Duplicate rows are kept or dropped together, and a
    null language forms its own group.
    """
    return drop_low_quality(
        repartition_small_scan(docs), trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics.

    Null is its own category in each dimension. Uses the `topic` column if present. Duplicate rows
    are kept or dropped together.
    """
    return sample_mixture(docs, MIXTURE, topic=topic_of(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids.

    Every input row produces at least one segment.
    """
    return with_checksums(pack_documents(docs, Vocabulary.load(), PACKING_END_ID))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each output as scratch Parquet.

    Each output is deleted once the next is written, so at most two are on disk at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage_fn in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_step(stage_fn(spark, docs, sf_dir), stage_path)
        if previous_path is not None:
            files.remove(spark, previous_path)
        previous_path = stage_path
    return docs
