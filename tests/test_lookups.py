"""Test key lookups that avoid shuffling or listing an entire log or journal."""

import pytest
from pyspark.sql.functions import expr
from spanloom.runtime.bloom import BloomFilter
from spanloom.sources.stores import LayeredTable
from tests.support import assert_same_rows, table

RECORD_SCHEMA = "name string, version int"


@pytest.mark.parametrize("max_pages", [1, 1_000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, max_pages):
    df = spark.range(3_000).selectExpr(
        "int(nullif(id, 0)) AS number", "string(id % 7) AS name"
    )
    is_member = expr("nvl(number % 3, 0) = 0")
    keys_df = df.filter(is_member).selectExpr("bigint(number)", "name")
    bloom = BloomFilter.of(keys_df, 1_000, max_pages)
    hits_df, misses_df = (
        probe(df, "number", "name") for probe in (bloom.passing, bloom.failing)
    )
    assert misses_df.filter(is_member).isEmpty() and bloom.pages.count() <= max_pages
    assert_same_rows(hits_df.union(misses_df), df)
