import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from spanloom.columns import ROW_ID
from spanloom.operators.overlaps import Relabelling
from spanloom.operators.scoring import ScoringSteps, score_rows
from spanloom.plans.warehouse import Warehouse
from spanloom.sources.files import read_file, read_folder, read_written, write_file
from tests.support import arrow_table, assert_same_rows, table

# Synthetic field values that exercise null handling, quoting, escaping and encoding.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        '"',
        '""',
        'a"b',
        '"a",b',
        "\\",
        '\\"',
        "a\\",
        "#x",
        "\0",
        "a\0b",
    ),
    *(
        "\r",
        "\n",
        "\r\n",
        "a\r\nb\rc\n\nd",
        " both ",
        "\t",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "😀\x85",
    ),
]


@pytest.fixture(scope="module")
def annotator(spark, awkward_dir):
    return Warehouse(spark, awkward_dir).annotator()


@pytest.mark.parametrize("name", ["out.CSV", "out.pq"])
def test_edge_case_values_round_trip(spark, tmp_path, name):
    rows = [(text, n / 3 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    df = table(spark, rows, "first string, score double, last string")
    assert write_file(df, f"{tmp_path}/{name}") == len(rows)
    assert_same_rows(read_written(spark, f"{tmp_path}/{name}", df.schema), rows)


def test_csv_output_round_trips_through_read_folder(spark, tmp_path):
    rows = [(text, text) for text in [*EDGE_CASE_TEXTS, "long\n" * 50_000]]
    write_file(table(spark, rows, "first string, last string"), f"{tmp_path}/out.csv")
    assert_same_rows(read_folder(spark, f"{tmp_path}/out.csv").drop(ROW_ID), rows)


def test_read_folder_handles_mixed_line_endings_and_ragged_records(
    spark, tmp_path, caplog
):
    (tmp_path / "a.csv").write_bytes(
        b'id,body\n1,x\r\n2,"y\r"\n3\r\n4,z,surplus\r5,"w"\r\nsix,v'
    )
    (tmp_path / "b.csv").write_text("ward\n")
    bad_records = []
    assert_same_rows(
        read_folder(spark, str(tmp_path), "id int", on_faults=bad_records.append).drop(
            ROW_ID
        ),
        [
            (1, "x", None),
            (2, "y\r", None),
            (3, None, None),
            (5, "w", None),
            (None, "v", None),
        ],
    )
    assert_same_rows(
        bad_records[0].drop("part"),
        [
            ("a.csv", 4, "field_count", "4,z,surplus"),
            ("a.csv", 6, "bad_value", "six,v"),
        ],
    )
    assert (
        "2 CSV records are faulty, such as bad_value in record 6 of a.csv"
        in caplog.text
    )


def test_replace_overwrites_only_previous_output(spark, tmp_path):
    output_path = f"{tmp_path}/out.csv"
    write_file(spark.range(5), output_path)
    assert write_file(spark.range(2), output_path, replace=True) == 2
    assert_same_rows(read_written(spark, output_path, "id bigint"), [(0,), (1,)])

    (tmp_path / "notes.csv").write_text("keep me")
    for existing_path in (str(tmp_path), f"{tmp_path}/notes.csv"):
        with pytest.raises(AnalysisException, match="already exists"):
            write_file(spark.range(2), existing_path, replace=True)
    with pytest.raises(ValueError, match="ending"):
        write_file(spark.range(2), f"{tmp_path}/out.json")


def test_read_folder_unions_mixed_formats_by_name_in_file_order(spark, tmp_path):
    pq.write_table(
        arrow_table([(1, "one"), (2, None)], "id bigint, body string"),
        tmp_path / "a.PQ",
    )
    (tmp_path / "b.Csv").write_bytes(
        b'\xef\xbb\xbfbody,id,ward\r\n"x\r\ny",3,A\r\nNA,4,\r\n'
    )
    (tmp_path / "c d.csv").write_text('\nid,body\n5,""\n')
    (tmp_path / "empty.csv").touch()
    (tmp_path / "listed.txt").write_text("id,body\n6,named only\n")
    (tmp_path / "stray.json").write_text("{}")
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "e.csv").write_text("id,body\n7,nested\n")

    def read_rows(reader, path, **options):
        return (
            reader(spark, str(path), **options).orderBy(ROW_ID).drop(ROW_ID).collect()
        )

    expected = [
        (1, "one", None),
        (2, None, None),
        (3, "x\r\ny", "A"),
        (4, "NA", None),
        (5, "", None),
    ]
    assert read_rows(read_folder, tmp_path) == expected
    recursive_rows = read_rows(
        read_folder,
        tmp_path,
        schema="id bigint, body string",
        recursive=True,
        na_values=["NA"],
    )
    assert recursive_rows == [
        *expected[:3],
        (4, None, None),
        expected[4],
        (7, "nested", None),
    ]
    assert read_rows(read_file, tmp_path / "listed.txt") == [("6", "named only")]


@pytest.mark.parametrize(
    ("columns", "relevant"),
    [
        (["comment_id", "comment_unique_key"], [1, 0, 1, 1]),
        (["comment_unique_key"], [1, 1, 0, 0]),
        ([], [1, 1, 1, 1]),
    ],
)
def test_overlap_resolution_groups_spans_by_key_column(
    spark, annotator, columns, relevant
):
    rows = [
        (0, "a", 1, "rude"),
        (1, "a", 2, "rude"),
        (2, None, 2, "rude"),
        (3, None, 2, "rude"),
    ]
    rows = table(
        spark,
        rows,
        "n int, comment_id string, comment_unique_key int, cleaned_comment string",
    )
    scored = score_rows(
        rows.select("n", "cleaned_comment", *columns), annotator, ScoringSteps()
    )
    assert_same_rows(scored.select("n", "relevant"), enumerate(relevant))


@pytest.mark.parametrize(
    ("row_major", "survivor"), [(False, (1, "Speed")), (True, (0, "Manners"))]
)
def test_ties_are_broken_by_load_order(
    spark, awkward_dir, annotator, row_major, survivor
):
    # The rows produce equal-length spans that share two words but have different themes.
    rows = [(0, 1, "kind rude very"), (1, 1, "slow rude very")]
    rows = table(spark, rows, "n int, comment_id int, cleaned_comment string")
    warehouse = Warehouse(spark, awkward_dir)
    two_theme_annotator = type(annotator)(
        warehouse.model_words, warehouse.themes.filter("theme != 'Warmth'")
    )
    steps = ScoringSteps(
        relabelling=Relabelling(warehouse.neighbour_model()), cutoff_pct=60
    )
    scored = score_rows(rows, two_theme_annotator, steps, row_major=row_major)
    assert_same_rows(
        scored.filter("relevant = 1 AND length(theme_text) = 14").select("n", "theme"),
        [survivor],
    )


def test_missing_text_column_raises(spark, annotator):
    with pytest.raises(ValueError, match="no text column"):
        score_rows(spark.range(1), annotator, ScoringSteps())
