"""Query plan tests for CSV dumps: casts are JIT-compilable and spans avoid redundant sorts."""

import re

from pyspark.sql import DataFrameWriter

from spanloom.columns import KEY, ROW_ID, TEXT
from spanloom.models.word_spans import WordAnnotator
from spanloom.operators.scoring import ScoringSteps, score_rows
from spanloom.plans.runs.dumps import DUMP_OPTIONS
from spanloom.runtime.session import overridden
from spanloom.sources.files import read_csv_records
from tests.support import table

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_BYTES = 8_000


def test_field_cast_codegen_stays_under_jit_limit(spark, tmp_path, capsys, monkeypatch):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("codegen")
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    (tmp_path / "dump.csv").write_text("id,rating,text\n1,3,kind\n2,NA,slow\n")
    schema = "id bigint, rating int, text string"
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed = read_csv_records(spark, f"{tmp_path}/dump.csv", schema, DUMP_OPTIONS)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_BYTES
    assert {row.rating for row in parsed.usable().collect()} == {3, None}


def test_resolved_spans_join_input_rows_without_extra_sort(spark, capsys):
    words = table(spark, [("kind", [("staff", 1.0)], [0.0], [0.0])], "model_words")
    annotator = WordAnnotator(
        words, table(spark, [("staff", 1, "", 0.5)], "theme_models")
    )
    rows = table(
        spark, [(1, 1, "so kind")], f"{ROW_ID} bigint, {KEY} bigint, {TEXT} string"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        score_rows(rows, annotator, ScoringSteps()).explain()
    assert capsys.readouterr().out.count("Sort [") == 3
