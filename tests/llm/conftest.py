"""Fixtures that reduce shuffle partitions, since the corpus operators run many small stages."""

import pytest

from tests.support import settings

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "4"}):
        yield


@pytest.fixture(scope="package")
def shuffling_spark(spark):
    """A session dedicated to this package, with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "5")
    return session
