"""Exact deduplication of documents with byte-identical text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, monotonically_increasing_id, sha2

from halfstar.llm.corpus import text_or_empty
from halfstar.llm.hash_index import HashIndex, build_index
from halfstar.llm.staging import stage
from halfstar.sources.scratch import new_scratch_path


def find_exact_duplicate_groups(
    documents: DataFrame, index: HashIndex | None = None
) -> DataFrame:
    """Group documents by identical text and mark the row with the largest id as the one to keep.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row. `index` must
    cover the documents and may also include earlier batches; by default it is built in scratch.

    Full texts are compared, with null treated as empty. Null ids rank last. Among rows with the
    same id and text, at most one is `kept`. Other columns are ignored. Empty input produces an
    empty result.
    """
    texts = documents.select("doc_id", text_or_empty())
    index = index or _scratch_index(texts)
    entries = index.entries.select("text_sha256", "keep_id", "group_size")
    digests = texts.select("doc_id", sha2("text", 256).alias("text_sha256"))
    # Indexing already compared the texts byte for byte, so the digest suffices as the join key.
    members = stage(
        digests.join(entries, "text_sha256").withColumn(
            "number", monotonically_increasing_id()
        )
    ).rows
    keep_candidates = members.filter("group_size > 1 AND doc_id <=> keep_id").groupBy(
        "text_sha256"
    )
    first_rows = keep_candidates.agg(F.min("number").alias("first")).select("first")
    is_kept = expr("group_size = 1 OR first IS NOT NULL").alias("kept")
    return members.join(first_rows, expr("number = first"), "left").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows `find_exact_duplicate_groups` keeps, unchanged. A row hash breaks id ties.

    Rows are read from the index, so the texts are shuffled only once.
    """
    restored = col("row").withField("text", concat("row.text", "text"))
    return (
        _scratch_index(documents).entries.select(restored.alias("row")).select("row.*")
    )


def _scratch_index(documents: DataFrame) -> HashIndex:
    return build_index(
        documents, new_scratch_path(documents.sparkSession, "hash-index")
    )
