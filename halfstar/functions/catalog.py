"""Column expressions for movie catalogue metadata: release year, decade and genres."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    lit,
    lower,
    pmod,
    split,
    substring,
    trim,
    when,
)


def release_year(title_col: str = "title") -> Column:
    """Parse the year from the four characters before the title's last one; null if not numeric.

    Parsing is positional, not pattern-based: 'X (1995)' gives 1995, 'X 2000' gives 200 and
    'X (1995) ' gives null. `catalog_issues` reports the titles that are parsed incorrectly.
    """
    digits = trim(substring(title_col, -5, 4))
    return when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("int"))


def decade(year: Column) -> Column:
    """Round `year` down to the start of its decade."""
    return year - pmod(year, lit(10))


def genre_pieces(genres_col: str = "genres") -> Column:
    """Split pipe-delimited genres into raw labels, keeping empty and duplicate ones."""
    return split(genres_col, r"\|")


def genre_count(genres_col: str = "genres") -> Column:
    """Return the number of fact rows each rating of the movie explodes into; 1 for null genres."""
    return coalesce(array_size(genre_pieces(genres_col)), lit(1))


def normalise_label(label_col: str) -> Column:
    """Normalise the label to Unicode NFC, then trim and lowercase it."""

    @arrow_udf("string")
    def normalise_nfc(labels: pa.Array) -> pa.Array:
        return pc.utf8_normalize(labels, form="NFC")

    return lower(trim(normalise_nfc(label_col)))
