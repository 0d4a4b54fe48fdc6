"""Small input tables for tests. All titles, ratings and corrupt files are synthetic."""

import io
import random
import warnings
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.functions.ratings import RATING_SCALE
from halfstar.sources.dataset import SCHEMAS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NEW_YEAR_2024 = 1_704_067_200

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

EDGE_CASE_MOVIES = [
    (1, "Harbor Lights (1995)", "Comedy|Drama"),
    (2, "Harbor Lights (1995)", "Drama|Comedy"),
    (3, '"Unseen" Caf\u00e9 (2008)', "Drama|Drama|drama| Drama"),
    (4, "Blues 2000", "|Noir||"),
    (5, "Trailing Space (1995) ", ""),
    (6, None, None),
    (7, "", "R\u00eave|Re\u0302ve"),
    (8, "42!", "Comedy"),
    (9, "Padded ( 87)", "Noir"),
    (10, "Signed (-199)", "Comedy"),
    (11, "Other Digits (\u0661\u0669\u0669\u0665)", "\U0001f3ac|\uff21"),
    (12, "Clapper 1977\U0001f3ac", "Drama"),
    (13, "Line End (1984)\n", "Drama"),
    (14, "Tab (198\t)", "Noir"),
    (15, "Never Rated (1931)", "Western"),
    (0, "Zero (0000)", "Comedy"),
    (-7, "x" * 5000 + " (2001)", "Noir|Comedy"),
    (LARGEST, "Last Tram (1942)", "Noir"),
]

EDGE_CASE_RATING_LINES = [
    "1::1::5::100",
    "1::1::5::100",
    "007::1::4.50::NA",
    " 2 :: 3 :: 0.5 :: 7 ",
    "2::999::003::",
    "2::4::3:::4",
    "2::6::3::" + "9" * 19,
    "9" * 18 + "::7::1.0::" + "9" * 18,
    "3::1::4::1\r",
    "3::1::4::5\n3::2::4::5",
    "\ufeff3::1::4::5",
    "",
    "user::movie::rating::time",
    "1,2,3,4",
    "1::2::3",
    "1::2::3::4::",
    "1::2::3::::",
    "::2::3::4",
    "1:::2::3::4",
    '"1"::2::3::4',
    "-1::2::3::4",
    "\t1::2::3::4",
    "1::\u0662::3::4",
    "9" * 19 + "::2::3::4",
    *(
        f"1::2::{text}::4"
        for text in ["", ".5", "4.", "4,5", "NaN", "1e0", "+3", "3\n"]
    ),
    *(
        f"1::2::{text}::4"
        for text in ["0", "5.5", "3.7", "10", "4.5" + "0" * 20 + "1", "9" * 400]
    ),
]


def write(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive and return its bytes. Duplicate member paths are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for path, content in members:
            archive.writestr(zipfile.ZipInfo(path), content, method)
    return buffer.getvalue()


def make_event(event_id: int, user_id, item_id, rating, ts) -> tuple:
    """Build a rating feed row received `event_id` hours after the start of 2024 (UTC)."""
    received_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=event_id)
    return event_id, user_id, item_id, rating, ts, received_at


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with all data quality edge cases. A third of the ratings duplicate one row."""
    choice = random.Random(7).choice
    users = [*range(-2, 14), LARGEST, SMALLEST]
    items = [movie[0] for movie in EDGE_CASE_MOVIES if movie[0] != 15] + [404, SMALLEST]
    timestamps = [
        None,
        0,
        -1,
        -86_401,
        1,
        NEW_YEAR_2024 - 1,
        NEW_YEAR_2024,
        NEW_YEAR_2024 * 1000,
    ]
    timestamps += [NEW_YEAR_2024 - years * 31_000_000 for years in range(1, 5)]
    invalid = [(None, 1, 3.0, 5), (1, None, 3.0, 5), (None, None, None, None)]
    invalid += [
        (1, 1, value, 5) for value in (None, float("nan"), float("inf"), 0.0, -1.0, 3.7)
    ]

    def make_random_rating() -> tuple:
        return choice(users), choice(items), choice(RATING_SCALE), choice(timestamps)

    ratings = [make_random_rating() for _ in range(400)]
    ratings += [(100 + i, 500 + i % 25, choice(RATING_SCALE), i) for i in range(30)]
    ratings += (
        [(77, item, 4.0, 9) for item in items] + [(3, 1, 2.0, 50)] * 220 + invalid
    )

    feed_ratings = [make_random_rating() for _ in range(90)] + ratings[:20] + invalid
    feed_ratings += [
        (900, 1, 5.0, LARGEST),
        (900, 901, 4.0, SMALLEST),
        (100, 2, 4.5, 8),
    ]
    feed = [make_event(event_id, *row) for event_id, row in enumerate(feed_ratings)]

    movie_lines = [
        ("b.dat", 2, "1::Harbor Lights (1996)::Drama"),
        ("b.dat", 1, "1::Superseded (1900)::Noir"),
        ("a.dat", 9, "1::Superseded (1901)::Noir"),
        ("a.dat", 1, "2::Harbor Lights (1995)::Drama|Comedy"),
        ("a.dat", 2, " 404 ::Found: at Last (2020)::Noir|Noir::extra"),
        ("a.dat", 3, "6"),
        ("a.dat", 4, "03::Only a Title"),
        ("a.dat", 5, ""),
        ("a.dat", 6, "id::title::genres"),
        ("a.dat", 7, "8:::Colon (1999):::"),
        ("\uff21.dat", 1, "9::Earlier by Code Point::Noir"),
        ("\U0001f3ac.dat", 1, "9::Later by Code Point::Noir"),
    ]
    pairs = [
        (user, item)
        for user in (1, 77, 999, None)
        for item in (1, 3, 6, 15, 404, 999, None)
    ]
    return {
        "ratings": ratings,
        "movies": EDGE_CASE_MOVIES,
        "rating_feed": feed + feed[::7] + feed[:1] * 30,
        "rating_lines": [
            (f"{i % 2}.dat", i, line)
            for i, line in enumerate(EDGE_CASE_RATING_LINES, 1)
        ],
        "movie_lines": movie_lines,
        "prediction_requests": [
            (request_id, *pair) for request_id, pair in enumerate(pairs * 2)
        ],
    }


def constant_rating_tables() -> dict[str, list[tuple]]:
    """Build tables with a constant rating, so every effect is zero and all models tie."""
    return {
        "ratings": [
            (user, item, 3.5, user) for user in range(12) for item in (1, 2, 8)
        ],
        "movies": EDGE_CASE_MOVIES,
    }


def rare_genre_tables() -> dict[str, list[tuple]]:
    """Build tables where a movie rated once has 40 unique genres, so some are validation-only."""
    choice = random.Random(3).choice
    ratings = [
        (user, item, choice(RATING_SCALE), user)
        for user in range(12)
        for item in (1, 2, 8)
    ]
    return {
        "ratings": [*ratings, (1, 99, 4.0, 1)],
        "movies": [
            *EDGE_CASE_MOVIES,
            (99, "Medley (1960)", "|".join(f"Label {i}" for i in range(40))),
        ],
    }
