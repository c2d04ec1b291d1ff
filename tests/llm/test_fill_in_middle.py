import hashlib
import re

import pytest
from pyspark.sql.functions import col, lit

from spanloom.llm.definitions import INFILLING_SAMPLES_SQL
from spanloom.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from spanloom.llm.queries import infilling_samples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows

PATTERNS = {"token": "[A-Za-z]+|[^A-Za-z]", "char": "(?s).", "line": "[^\n]*\n|[^\n]+"}


def brute_force(doc_id, text, config):
    text = text or ""
    units = re.findall(PATTERNS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or draws[2] % 100 >= config.rate_pct
    ):
        return "plain", len(units), None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [config.prefix_mark + prefix, config.suffix_mark + suffix]
    form = "spm" if draws[3] % 100 < config.spm_pct else "psm"
    sample = (
        "".join(context[:: -1 if form == "spm" else 1]) + config.middle_mark + middle
    )
    return form, len(units), len(prefix), len(middle), sample, text


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig("char", 100, 50, seed=7),
        InfillingConfig("line", middle_mark="⟨middle⟩"),
    ],
    ids=PATTERNS,
)
def test_samples_match_brute_force_and_round_trip(spark, how):
    # Include synthetic texts that contain complete or partial sentinel tokens.
    texts = [
        "<P>",
        "a <S> b",
        "x<M>",
        "<<P<S<M",
        "P>S>M><",
        "<" * 9,
        "a",
        "\n\nb\nc\n",
        "é😀é",
    ]
    texts = [
        *texts * 12,
        *(generate_text(n, n) for n in range(40)),
        f"{generate_text(500, 0)}\n" * 900,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    samples_df = fill_in_middle(documents(spark, rows).withColumn("form", lit(0)), how)
    restored = restore_text(col("sample"), col("form"), how)
    output_columns = [
        "form",
        "n_units",
        "prefix_chars",
        "middle_chars",
        "sample",
        restored,
    ]
    assert_same_rows(
        samples_df.select("doc_id", "cut", *output_columns),
        [(doc_id, "extra", *brute_force(doc_id, text, how)) for doc_id, text in rows],
    )
    assert "Exchange" not in get_executed_plan(samples_df)


def test_empty_table_returns_no_samples(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize("mark", ["", "<S>", "<S>x", "x<", "aba"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillingConfig(prefix_mark=mark)


def test_report_matches_reference_sql(spark, small_dir):
    report_df = infilling_samples(spark, small_dir)
    expected = run_corpus_sql(small_dir, INFILLING_SAMPLES_SQL)
    assert report_df.columns == expected.column_names
    assert_same_rows(report_df, expected)
