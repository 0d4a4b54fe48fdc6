"""Tests for diagnostics on synthetic datasets small enough to verify by hand."""

import math

import pytest

from halfstar.models.comparison import fit_nested, incremental_effect_gains
from halfstar.models.diagnostics import effect_sizes
from halfstar.models.spec import GENRE, ModelSpec, Shrinkage
from halfstar.operators.quality import genre_variants
from halfstar.sources.dataset import SCHEMAS
from tests.support import assert_same_rows

FACTS = "user_id bigint, item_id bigint, rating double, genre string, release_year int"
# The global mean is 3 and the item effects are 1 and -1, leaving no residual for other effects.
TRAIN = [
    (user, *row)
    for user in (1, 2)
    for row in [(1, 4.0, "A", 1990), (2, 2.0, "B", 1990)]
]


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        # Squared error drops by 2 ** 2 - 1 ** 2 = 3 and 1 ** 2 - 0 = 1 (mean 2, standard error 1).
        ([(1, 5.0), (2, 4.0)], (2, 2, 2.0, 1.0, False)),
        ([(1, 5.0), (2, 5.0)], (2, 2, 3.0, 0.0, True)),
        ([(1, 5.0), (1, 4.0)], (2, 1, 2.0, None, None)),
    ],
    ids=["two users differ", "two users agree", "one user"],
)
def test_incremental_gain_of_item_effect(spark, ratings, expected):
    nested_models = fit_nested(spark.createDataFrame(TRAIN, FACTS))
    validation_rows = [(user, 1, rating, "A", 1990) for user, rating in ratings]
    gains_df = incremental_effect_gains(
        nested_models, spark.createDataFrame(validation_rows, FACTS)
    )
    assert_same_rows(gains_df.filter("step = 2"), [(2, "item", *expected)])


def test_effect_sizes_for_each_shrinkage_method(spark):
    methods = {
        "plain": ModelSpec.plain((GENRE,)),
        "ridge": ModelSpec.ridge(2, (GENRE,)),
        "damped": ModelSpec(genre=Shrinkage(2, damped=True)),
    }
    # Each genre has two rows, with a residual sum of 2 and a mean of 1 in absolute value.
    sizes = {"plain": 2 / 2, "ridge": 2 / (2 + 2), "damped": 1 / (2 + 2)}
    expected = [(method, "genre", 2, size, size) for method, size in sizes.items()]
    assert_same_rows(
        effect_sizes(spark.createDataFrame(TRAIN, FACTS), methods), expected
    )


def test_effect_sizes_weight_keys_by_row_count(spark):
    df = spark.createDataFrame([TRAIN[0]] * 3 + [TRAIN[1]], FACTS)
    expected = [("plain", "genre", 2, math.sqrt((3 * 0.5**2 + 1.5**2) / 4), 1.5)]
    assert_same_rows(effect_sizes(df, {"plain": ModelSpec.plain((GENRE,))}), expected)


def test_genre_variants(spark):
    genres = ["Noir|Rêve", "Noir|Rêve", "noir|noir", " Noir|Rêve", "Noire"]
    movies_df = spark.createDataFrame(
        [(i, "", g) for i, g in enumerate(genres)], SCHEMAS["movies"]
    )
    ratings_df = spark.createDataFrame(
        [(1, item, 3.0, 0) for item in (0, 2, 2)], SCHEMAS["ratings"]
    )
    expected = [
        ("noir", "Noir", 1, 2),
        (" Noir", "Noir", 1, 0),
        ("Rêve", "Rêve", 1, 0),
    ]
    assert_same_rows(genre_variants(movies_df, ratings_df), expected)
