"""Corpus pipeline tests. All documents, including the toxic example, are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, table

PASSAGE = generate_text(51, "passage")
CLEAN = [(doc_id, generate_text(150, doc_id)) for doc_id in range(10)]
TOXIC = (20, generate_text(50, 20) + " you worthles moron")
DUPLICATES = [(21, CLEAN[0][1]), (22, apply_random_edits(CLEAN[1][1], 2, 0))]
PASSAGE_ROWS = [
    (23, f"{generate_text(90, 23)}<{PASSAGE}>"),
    (24, f"({PASSAGE}){generate_text(90, 24)}"),
    (25, PASSAGE),
]


@pytest.fixture
def corpus_dir(spark, tmp_path):
    def write_corpus(rows, labels=()):
        docs = documents(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_targeted_content(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage_fn):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs)
            return stage_fn(spark, docs, sf_dir)

        return wrapper

    stages = [
        (name, spy_on_stage(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    plan_df = corpus_pipeline.run(
        spark, corpus_dir([*CLEAN, TOXIC, *DUPLICATES, *PASSAGE_ROWS, *EDGE_CASE_ROWS])
    )

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    _, non_toxic_df, deduplicated_df, cleaned_df = (
        docs.select("doc_id", "text") for docs in stage_inputs
    )
    unique_edge_cases = list(dict.fromkeys(EDGE_CASE_ROWS))
    assert_same_rows(
        non_toxic_df, [*CLEAN, *DUPLICATES, *PASSAGE_ROWS, *EDGE_CASE_ROWS]
    )
    assert_same_rows(deduplicated_df, [*CLEAN, *PASSAGE_ROWS, *unique_edge_cases])
    expected = [
        *CLEAN,
        (23, f"{generate_text(90, 23)}<>"),
        (24, f"(){generate_text(90, 24)}"),
        *unique_edge_cases,
    ]
    assert_same_rows(cleaned_df, expected)
    assert (
        stage_inputs[-1]
        .filter("NOT n_chars <=> length(text) OR score != 'extra'")
        .isEmpty()
    )
    assert_same_rows(
        plan_df.filter("piece = 0").select("doc_id"), [row[:1] for row in expected]
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    def generate_passage(n_words, max_chars):
        return " ".join(
            word[:max_chars]
            for word in generate_text(n_words, (n_words, max_chars)).split()
        )

    passages = [
        generate_passage(51, 1),
        generate_passage(51, 4),
        generate_passage(70, 2),
        generate_text(90, 0).replace(" ", ""),
    ]
    templates = ["{}", "before<{}>after", "é ({}) ü", "one\n{}\ttwo"]
    cases = [
        (template.format(text), template.format(""))
        for text in passages
        for template in templates
    ]
    cases += [(template.format(generate_passage(50, 3)),) * 2 for template in templates]
    cases += [
        (f"[{generate_passage(52, 2)}|{generate_passage(52, 2)}]", "[|]"),
        (generate_passage(60, 1),) * 2,
    ]
    halves = generate_passage(30, 3), generate_passage(31, 3)
    cases += [(text, text) for text in (f"{halves[0]} ", halves[1], " ".join(halves))]

    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    cleaned_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    expected = [
        (doc_id, cleaned) for doc_id, (_, cleaned) in enumerate(cases) if cleaned
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_pipeline_uses_labels_and_scores_long_texts_in_full(spark, corpus_dir):
    rows = [
        (doc_id, generate_text(30, doc_id) + " blorg" * (doc_id % 5 == 0))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)]
    long_text = generate_text(60_000, "long")
    rows += [
        (200, f"{long_text} blorg"),
        (201, long_text),
        (202, apply_random_edits(long_text, 5, 0)),
    ]
    plan_df = corpus_pipeline.run(spark, corpus_dir(rows, labels))
    retained_df = documents(
        spark, [row for row in rows if row[0] % 5 and row[0] != 202]
    )
    piece_columns = ("doc_id", "start", "ids_crc32")
    expected_df = corpus_pipeline.pack_sequences(spark, retained_df, "").select(
        *piece_columns
    )
    assert_same_rows(plan_df.select(*piece_columns), expected_df.collect())


def test_empty_corpus_returns_empty_plan(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).collect() == []
