"""Jobs that run each operator with production settings on the full tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, octet_length, sha2

from halfstar.concurrency import repartition_small_scan
from halfstar.llm.conversations import repair_conversations
from halfstar.llm.corpus import has_table, read_table, text_or_empty
from halfstar.llm.exact_dedup import find_exact_duplicate_groups
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.jaccard_join import similarity_groups
from halfstar.llm.lm_scoring import score_documents
from halfstar.llm.mixing import plan_mixture, topic_of
from halfstar.llm.neighbours import build_code_index, nearest_neighbours
from halfstar.llm.packing import pack_documents
from halfstar.llm.quality import judge_quality, trusted_ids
from halfstar.llm.raking import Tempered
from halfstar.llm.secret_scan import (
    ENTROPY,
    FORMATS,
    Scanner,
    format_spans,
    find_secrets,
    redact_secrets,
)
from halfstar.llm.sharding import write_shards
from halfstar.llm.staging import write_step
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.tokens import Vocabulary
from halfstar.llm.url_filter import (
    Rule,
    evaluate_on_unseen_hosts,
    fit_url_model,
    classify_urls,
    labels_from_rules,
)
from halfstar.sources.scratch import new_scratch_path

PACKING_END_ID = 1
FILE_END_ID = 0
N_SHARDS = 16
IS_QUERY = "vec_id % 100 = 0"
MIXTURE = {"topic": Tempered(0.7), "lang": Tempered(0.7), "source": Tempered(0.5)}
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(_documents(spark, data_dir), held_out)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return similarity_groups(
        _documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep/drop decision, training on trusted documents."""
    trusted = trusted_ids(read_table(spark, data_dir, "labels"))
    return judge_quality(_documents(spark, data_dir), trusted)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return find_exact_duplicate_groups(_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        _documents(spark, data_dir), Vocabulary.load(), PACKING_END_ID
    )
    return with_checksums(pieces).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(build_code_index(embeddings), embeddings.filter(IS_QUERY))


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as seekable token files and read them back, one row per document."""
    folder = output_dir or new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, folder, Vocabulary.load(), FILE_END_ID)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def mixture_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents for a half-size corpus with more balanced sources, languages and topics."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mixture(documents, MIXTURE, topic=topic_of(documents))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a tree-based model.

    The model is trained on the `url_labels` table, or on rule-derived labels if it is missing.
    """
    model = fit_url_model(_url_labels(spark, data_dir))
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES, model)


def url_filter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model used by `url_verdicts` on held-out hosts."""
    return evaluate_on_unseen_hosts(_url_labels(spark, data_dir))


def shard_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the corpus into 16 shards with equal row counts and list each slot's document."""
    folder = output_dir or new_scratch_path(spark, "shards")
    return write_shards(
        read_table(spark, data_dir, "documents"), folder, N_SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def hard_negative_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives, each with five hard negatives, for embedding ids divisible by 100."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), expr(IS_QUERY)
    )


def conversation_repairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each conversation's errors and minimum-cost repair.

    The repaired turns are written to `output_dir` if it is set.
    """
    repairs = repair_conversations(read_table(spark, data_dir, "conversations"))
    if output_dir is not None:
        write_step(repairs.turns(), output_dir)
    return repairs.report()


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those in known formats.

    The span of an assignment starts at the variable name. If `output_dir` is set, the documents
    are written there with the secrets redacted and the variable names preserved.
    """
    if output_dir is not None:
        write_step(redact_secrets(_documents(spark, data_dir)), output_dir)
    known_format_spans = F.filter("spans", lambda span: span.kind != ENTROPY)
    counts = [
        f"bigint(size(filter(spans, s -> s.kind = '{f.kind}'))) n_{f.kind}"
        for f in FORMATS
    ]
    return find_secrets(
        _documents(spark, data_dir), Scanner(whole_matches=True)
    ).select(
        "doc_id",
        *map(expr, counts),
        sha2(format_spans(known_format_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so readers can verify their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _url_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_table(spark, data_dir, "url_labels"):
        return read_table(spark, data_dir, "url_labels").selectExpr(
            "url", "boolean(blocked)"
        )
    return labels_from_rules(read_table(spark, data_dir, "pages"), URL_RULES)
