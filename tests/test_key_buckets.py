"""Test that key lookups in large layers prune buckets without missing any matching rows."""

import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanloom.functions.bisection import find_partition_point
from spanloom.sources.stores import LayeredTable
from tests.support import assert_same_rows, table

ROW_SCHEMA = "id bigint, value bigint"


@pytest.fixture
def layered(spark, tmp_path):
    return LayeredTable(
        spark, str(tmp_path), ROW_SCHEMA, "id", lambda df: df, bucket_rows=100
    )


def look_up(spark, layered, keys):
    """Return the rows matching `keys` and the number of bucket files scanned."""
    candidates = layered.around(
        table(spark, zip(keys), "id bigint"), layered.next_number()
    )
    bucket_files = [path for path in candidates.inputFiles() if "batch=" in path]
    return [row for row in candidates.collect() if row.id in keys], len(bucket_files)


@pytest.mark.parametrize("values", [[], [3], [1, 3, 3, 7], [0, 1, 2, 4, 6, 8, 8]])
def test_find_partition_point_matches_bisect_left(spark, values):
    partition_point = find_partition_point(
        values, "bigint", lambda value: value < col("id")
    )
    expected = [(target, bisect_left(values, target)) for target in range(-1, 10)]
    assert_same_rows(spark.range(-1, 10, 1, 1).select("id", partition_point), expected)


def test_lookup_of_scattered_keys_scans_one_bucket_per_key(spark, layered):
    layered.upsert(spark.range(4_000).withColumn("value", -col("id")), 0)
    keys = [0, 1_001, 2_002, 3_999]
    actual, buckets_scanned = look_up(spark, layered, [*keys, -5, 1 << 62, None])
    assert_same_rows(actual, [(key, -key) for key in keys])
    assert buckets_scanned == 4 and len(layered.read().inputFiles()) == 40
    assert look_up(spark, layered, [-5]) == ([], 0)


def test_hot_key_is_split_across_buckets_and_found_in_all_layers(spark, layered):
    rng = random.Random(0)
    rows = [
        (rng.choice([500, rng.randrange(1_000), None]), value) for value in range(1_500)
    ]
    for batch_id, batch in enumerate((rows[:1_200], rows[1_200:1_450], rows[1_450:])):
        layered.upsert(table(spark, batch, ROW_SCHEMA), batch_id)
    keys = [500, *rng.sample(range(1_000), 20)]
    assert_same_rows(
        look_up(spark, layered, keys)[0], [row for row in rows if row[0] in keys]
    )
    bucket_sizes = layered.read_folders([0]).groupBy("_metadata.file_name").count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 200
    assert_same_rows(layered.read(), rows)
