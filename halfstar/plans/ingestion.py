"""Jobs that ingest zip archives and text files into typed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.facts import enrich
from halfstar.operators.lookup import as_keyed_table
from halfstar.operators.merge import latest_movies
from halfstar.operators.quality import audit_archives
from halfstar.sources import archives, delimited
from halfstar.sources.dataset import read_input
from halfstar.sources.export import as_text_lines, export_archives, parse_archive_id
from halfstar.sources.scratch import new_scratch_path, store
from halfstar.sources.tables import Outputs

INGESTED_TABLES = (
    "ratings",
    "movies",
    "damaged_archives",
    "rejected_rating_lines",
    "rejected_movie_lines",
)


def load_archive_folder(
    archive_dir: str,
    outputs: Outputs,
    trace: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, DataFrame]:
    """Overwrite the `INGESTED_TABLES` with the contents of the zip files in `archive_dir`.

    Movies are deduplicated, keeping the record from the last file in name order. `trace` can add
    lineage columns to the quarantined rows.
    """
    unpacked = archives.unpack(archives.read_archives(outputs.spark, archive_dir))
    blocks = store(archives.repartition_blocks(unpacked))
    rating_lines = archives.explode_member_lines(blocks, archives.RATINGS_MEMBER)
    movie_lines = archives.explode_member_lines(blocks, archives.MOVIES_MEMBER)
    tables = (
        delimited.parse_valid_ratings(rating_lines),
        latest_movies(movie_lines, ["file_name", "member", "line_no"]),
        trace(blocks.filter("problem IS NOT NULL").select("file_name", "problem")),
        trace(delimited.get_rejected_ratings(rating_lines)),
        trace(delimited.get_rejected_movies(movie_lines)),
    )
    return outputs.write_all(dict(zip(INGESTED_TABLES, tables)))


def load_stored_archives(data_dir: str, outputs: Outputs) -> dict[str, DataFrame]:
    """Export the `rating_archives` table as zip files and load them with `load_archive_folder`.

    Quarantined rows carry their archive's `archive_id` and `file_name` from that table.
    """
    stored_archives = read_input(outputs.spark, data_dir, "rating_archives")
    archive_dir = new_scratch_path(outputs.spark, "archives")
    export_archives(stored_archives, archive_dir)

    def add_lineage(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("archive_id", parse_archive_id()).drop("file_name")
        return stored_archives.select("archive_id", "file_name").join(
            keyed_df, "archive_id"
        )

    return load_archive_folder(archive_dir, outputs, add_lineage)


def load_rating_folder(text_dir: str, outputs: Outputs) -> DataFrame:
    """Overwrite the `ratings` table with the valid lines of the text files in `text_dir`."""
    lines = delimited.read_lines(outputs.spark, text_dir)
    return outputs.write("ratings", delimited.parse_valid_ratings(lines))


def ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the zipped exports, and return each rating with its movie's title and genres.

    Writes `ratings` and `movies`, and quarantines corrupt archives and invalid lines.
    """
    tables = load_stored_archives(data_dir, Outputs(spark, output_dir))
    return enrich(tables["ratings"], as_keyed_table(tables["movies"], "item_id"))


def archive_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of the rating and catalog members of all valid archives."""
    unpacked = archives.unpack(
        read_input(spark, data_dir, "rating_archives").drop("file_name")
    )
    return archives.explode_member_lines(archives.repartition_blocks(unpacked))


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archives are corrupt, duplicate an earlier one, or must be fetched again."""
    return audit_archives(read_input(spark, data_dir, "rating_archives"))


def parse_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw rating files into the typed `ratings` table and return it."""
    text_dir = new_scratch_path(spark, "lines")
    as_text_lines(read_input(spark, data_dir, "rating_lines")).write.text(text_dir)
    return load_rating_folder(text_dir, Outputs(spark, output_dir))


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rating lines with their source location and rejection reason."""
    rejected = delimited.get_rejected_ratings(
        read_input(spark, data_dir, "rating_lines")
    )
    return Outputs(spark, output_dir).write("rejected_rating_lines", rejected)


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalog line into ID, title and genres. Malformed IDs become null."""
    return delimited.parse_movies(read_input(spark, data_dir, "movie_lines")).drop(
        "line"
    )
