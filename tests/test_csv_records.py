"""Compare parallel CSV parsing with a sequential parser. All malformed files are synthetic."""

import csv
import io
import json
import random
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spanloom.columns import SCORED_COLUMNS
from spanloom.operators.scoring import ScoringSteps
from spanloom.plans.runs.dumps import score_csv_dump
from spanloom.plans.warehouse import Warehouse
from tests.support import assert_same_rows

LINES = st.text('a,"\n\ré', max_size=30).map(lambda text: f"{text}\n")


def parse_sequentially(text):
    """Return the complete CSV records in `text` and whether it ends with an unclosed quote."""
    lines = io.StringIO(f"{text}end", newline="")
    *records, last = filter(None, csv.reader(lines, quoting=csv.QUOTE_NOTNULL))
    return records, last != ["end"]


def session_with_split_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session


def test_score_csv_dump_reports_status_of_every_record(spark, awkward_dir, tmp_path):
    lines = [
        "comment_id,rating,body",
        "1,5,rude",
        '1,abc,"rude"',
        "2,1,rude,more",
        "3",
        "4,NA,NA",
    ]
    (tmp_path / ".dump").write_text("\n".join([*lines, '5,1,"rude\n6,1,rude']))
    annotator = Warehouse(spark, awkward_dir).annotator()
    out_dir = tmp_path / "out"
    schema = "comment_id bigint, rating int, body string"
    record_audit = score_csv_dump(
        spark,
        f"{tmp_path}/.dump",
        schema,
        str(out_dir),
        annotator,
        ScoringSteps(),
        text_col="body",
    )
    assert_same_rows(
        record_audit,
        [
            (1, None, 1, 5, "rude", 1, 1),
            (2, "bad_value", 1, None, "rude", 1, 0),
            (3, "field_count", None, None, None, 0, 0),
            (4, "field_count", None, None, None, 0, 0),
            (5, None, 4, None, "", 0, 0),
            (6, "unclosed_quote", None, None, None, 0, 0),
        ],
    )
    bad_records = spark.read.parquet(f"{out_dir}/faulty_records").filter(
        col("file") == f"{tmp_path}/.dump"
    )
    expected = [*((n, lines[n]) for n in (2, 3, 4)), (6, '5,1,"rude\n6,1,rude\n')]
    assert_same_rows(bad_records.select("record_no", "raw_text"), expected)
    spans = spark.read.parquet(f"{out_dir}/scored_spans")
    assert spans.columns == [
        "comment_id",
        "rating",
        "body",
        "record_no",
        *SCORED_COLUMNS,
    ]
    assert list(json.loads((out_dir / "report.json").read_text()).values()) == [
        6,
        3,
        3,
        1,
    ]
