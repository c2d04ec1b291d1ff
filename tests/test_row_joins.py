"""Test that scored spans join to input rows without an extra shuffle and are written compressed."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from spanloom.columns import KEY, ROW_ID, TEXT
from spanloom.models.word_spans import WordAnnotator
from spanloom.operators.scoring import ScoringSteps, score_rows
from spanloom.plans.warehouse import DEFAULT_CHECK_DATE
from spanloom.runtime.session import overridden
from spanloom.sources.files import write_file
from tests.support import assert_same_rows, table

ROW_SCHEMA = f"{ROW_ID} bigint, {KEY} bigint, {TEXT} string"
STEPS = ScoringSteps(check_date=DEFAULT_CHECK_DATE)


@pytest.fixture(scope="module")
def annotator(spark):
    words_df = table(spark, [("kind", [("staff", 1.0)], [0.0], [0.0])], "model_words")
    return WordAnnotator(
        words_df, table(spark, [("staff", 1, "", 0.5)], "theme_models")
    )


def test_spans_and_rows_are_shuffled_once_each(spark, annotator, capsys):
    df = table(
        spark, [(1, 1, "so kind"), (2, 1, "so kind"), (3, 2, "kind")], ROW_SCHEMA
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        score_rows(df, annotator, STEPS).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_span_join_handles_hot_keys_null_keys_and_large_groups(spark, annotator):
    comments = [
        (1, "so kind"),
        (1, "kind of"),
        (None, "so kind"),
        (None, "so kind"),
        (2, None),
    ]
    comments += [(3, "very kind")] * 40 + [(4, "kind " * 1_800)]
    df = table(
        spark, [(row_id, *row) for row_id, row in enumerate(comments)], ROW_SCHEMA
    )
    df = df.withColumn("number", col(ROW_ID))
    paged_rows = score_rows(df, annotator, STEPS, page=lit(0)).drop(TEXT).collect()
    assert {row.number for row in paged_rows} == set(range(len(comments))) - {4}
    assert_same_rows(score_rows(df, annotator, STEPS).drop(TEXT), paged_rows)


def test_parquet_output_is_compressed_with_zstd(spark, tmp_path):
    write_file(spark.range(5, numPartitions=1), f"{tmp_path}/out")
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"
