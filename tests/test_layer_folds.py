"""Test that LayeredTable skips redundant aggregations and scans."""

from spanloom.sources.stores import LayeredTable
from tests.support import assert_same_rows, table

ROW_SCHEMA = "id bigint, value bigint"


def test_preaggregated_rows_are_reaggregated_only_on_compaction(spark, tmp_path):
    calls = []

    def aggregate_max(df):
        calls.append(df)
        return df.groupBy("id").max("value").toDF("id", "value")

    layered = LayeredTable(spark, str(tmp_path), ROW_SCHEMA, "id", aggregate_max)
    layered.upsert(table(spark, [(1, 1), (2, 5)], ROW_SCHEMA), 0, folded=True)
    assert not calls
    layered.upsert(table(spark, [(1, 3), (2, 4)], ROW_SCHEMA), 1, folded=True)
    assert_same_rows(layered.unfolded(2), [(1, 3), (2, 5)])


def test_lookup_in_empty_table_does_not_evaluate_keys(spark, tmp_path):
    layered = LayeredTable(spark, str(tmp_path), ROW_SCHEMA, "id", lambda df: df)
    keys = spark.range(1).selectExpr("bigint(raise_error('the keys were read')) AS id")
    assert layered.around(keys, before=0).collect() == []
