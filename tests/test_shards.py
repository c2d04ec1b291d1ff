"""Test per-file scoring of an input directory."""

import pyarrow.parquet as pq
import pytest
from spanloom.runtime import filesystem

HEADER = "comment_unique_key,cleaned_comment\n"


def test_arrow_uri_preserves_s3a_endpoint(spark):
    # The buckets and endpoint are fake; no network requests are made.
    spark._jsc.hadoopConfiguration().set(
        "fs.s3a.bucket.own.endpoint", "http://store.invalid"
    )
    assert (
        filesystem.arrow_uri(spark, "s3a://plain/_a b.csv") == "s3://plain/_a%20b.csv"
    )
    expected_uri = "s3://own/_a.csv?scheme=http&endpoint_override=store.invalid"
    assert filesystem.arrow_uri(spark, "s3a://own/_a.csv") == expected_uri
