"""Test physical plans with auto-broadcast disabled, to simulate tables too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import col

from spanloom.columns import KEY, TEXT
from spanloom.plans.spans.overlaps import resolve_cross_theme
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.session import overridden
from spanloom.runtime.skew import join_skewed
from tests.support import table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with overridden(spark, conf):
        yield explain


def count_key_shuffles(plan):
    return len(re.findall(r"Exchange (hash|range)partitioning", plan))


def test_annotation_has_no_python_udfs_or_key_shuffles(spark, tiny_dir, plan_of):
    warehouse = Warehouse(spark, tiny_dir)
    plan = plan_of(warehouse.annotator().annotate(warehouse.comments, col(TEXT), [KEY]))
    assert count_key_shuffles(plan) == 0 and "Python" not in plan


def test_post_processing_shuffles_each_table_once(spark, tiny_dir, plan_of):
    plan = plan_of(Warehouse(spark, tiny_dir).finished_hits())
    assert (
        count_key_shuffles(plan) == 2
        and "Python" not in plan
        and "scored_at" not in plan
    )


def test_knn_model_runs_once_with_a_single_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(resolve_cross_theme(spark, tiny_dir))
    assert count_key_shuffles(plan) == 1 and plan.count("ArrowEvalPython") == 1


def test_skewed_partition_is_split_when_joined_to_an_aggregate(spark, plan_of):
    df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with overridden(spark, skew_join_conf):
        joined_df = join_skewed(df, df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined_df)
