"""Test writing scored spans to shards without shuffling the comment text once per span."""

from pyspark.sql.functions import expr

from spanloom.columns import KEY, ROW_ID, TEXT
from spanloom.operators.scoring import ScoringSteps, score_rows
from spanloom.plans.warehouse import Warehouse
from tests.support import assert_same_rows, force_multiple_partitions, table


def test_paged_scoring_matches_join_based_scoring(spark, awkward_dir):
    texts = ["rude", "very slow staff", None, "the", "kind staff, rude staff"]
    rows = [
        (n, n % 2, n % 7 or None, texts[n % 5], None if n % 3 else n, 0.5)
        for n in range(60)
    ]
    schema = (
        f"{ROW_ID} int, part int, {KEY} bigint, {TEXT} string, `a.b` int, score double"
    )
    args = (
        table(spark, rows, schema),
        Warehouse(spark, awkward_dir).annotator(),
        ScoringSteps(),
    )
    with force_multiple_partitions(spark):
        joined_df = score_rows(*args, within=["part"])
        paged_df = score_rows(*args, within=["part"], page=expr(f"{ROW_ID} div 16"))
        assert paged_df.dtypes == joined_df.dtypes and not joined_df.isEmpty()
        assert_same_rows(paged_df, joined_df)
