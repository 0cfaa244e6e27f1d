"""Spark settings for testing jobs with many small stages."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(with_settings):
    with_settings({"spark.sql.shuffle.partitions": "3"})
