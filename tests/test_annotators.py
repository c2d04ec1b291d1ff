import json
import os
import random
import sys
import tarfile

import pytest
from pyspark.sql.functions import col, lit

from spanloom.columns import KEY, SPAN_COLUMNS, TEXT
from spanloom.models.plugins import (
    PluginAnnotator,
    PluginPredictor,
    Span,
    find_model_folder,
)
from spanloom.models.sentences import WEIGHTS_FILE, SentenceModel
from spanloom.models.word_spans import WordAnnotator
from spanloom.operators.groups import SpanGroups
from spanloom.operators.overlaps import Relabelling, settle_overlaps
from spanloom.operators.scoring import ScoringSteps, score_comments
from spanloom.plans.warehouse import Warehouse
from tests import brute_force
from tests.awkward import TEXTS, THEMES, WEIGHTS
from tests.support import assert_same_rows, table


@pytest.mark.parametrize("widest", [1, 3, 4])
def test_word_annotator_matches_brute_force_across_block_boundaries(
    spark, awkward_dir, widest
):
    rng = random.Random(0)
    tokens = [" kind", "\tVERY", "\xa0slow", "!", " rude", " the", ",", " staff"]
    texts = TEXTS + [
        "".join(rng.choices(tokens, k=size)) for size in (63, 64, 65, 66, 67, 400)
    ]
    thresholds = {theme: threshold or 0.5 for theme, _, _, threshold in THEMES}
    expected = [
        (key, *span, text[span[3] : span[3] + 1] == "!")
        for key, text in enumerate(texts)
        for span in brute_force.find_word_spans(text or "", WEIGHTS, thresholds, widest)
    ]
    warehouse = Warehouse(spark, awkward_dir)
    spans = WordAnnotator(warehouse.model_words, warehouse.themes, widest).annotate(
        table(spark, enumerate(texts), "cleaned_comments"), col(TEXT), [KEY]
    )
    assert_same_rows(
        spans.selectExpr(KEY, *SPAN_COLUMNS, "next_char <=> '!'"), expected
    )


def save_model(folder, weights):
    folder.mkdir(parents=True)
    (folder / WEIGHTS_FILE).write_text(json.dumps(weights))


@pytest.fixture(scope="module")
def sentence_themes(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("models")
    save_model(root / "warmth" / "model-last", {"kind": 0.75, "ok": 0.25})
    save_model(root / "warmth" / "model-best", {"slow": 1.0})
    save_model(root / "speed" / "model-best", {"slow": 0.5})
    with tarfile.open(root / "speed.tar.gz", "w:gz") as archive:
        archive.add(root / "speed" / "model-best", "model-best")
    themes = [
        ("Warmth", 0, f"{root}/warmth", 0.4),
        ("Speed", 1, f"{root}/speed.tar.gz", None),
    ]
    return table(spark, themes, "theme_models")


@pytest.mark.parametrize(
    ("load_mode", "batch_size"), [("sequential", 32), ("all", 1), ("all", 2)]
)
def test_loads_plugin_models_from_folders_and_archives(
    spark, sentence_themes, load_mode, batch_size
):
    comments = [
        (1, "OK then.. 😀 Kind,\xa0but slow ! Fine"),
        (2, None),
        (3, "slow"),
        (4, "?"),
    ]
    annotator = PluginAnnotator(
        sentence_themes, SentenceModel.load, load_mode, batch_size
    )
    spans = annotator.annotate(
        table(spark, comments, "id int, body string"), col("body"), ["id"]
    )
    assert_same_rows(
        spans.select("id", *SPAN_COLUMNS),
        [
            (1, "Warmth", "😀 Kind,\xa0but slow", 10, 26, 4, 9, 0.75),
            (1, "Speed", "😀 Kind,\xa0but slow", 10, 26, 4, 9, 0.5),
            (3, "Speed", "slow", 0, 4, 0, 1, 0.5),
        ],
    )


def test_remote_model_folders_with_same_name_do_not_collide(spark, tmp_path):
    for word in ("kind", "slow"):
        save_model(tmp_path / word / "model" / "model-last", {word: 1.0})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./m", tmp_path.as_uri()
    )
    themes = [
        (w, n, f"viewfs://far/m/{w}/model", None)
        for n, w in enumerate(["kind", "slow"])
    ]
    annotator = PluginAnnotator(
        table(spark, themes, "theme_models"), SentenceModel.load
    )
    spans = annotator.annotate(spark.range(1), lit("kind. slow"), ["id"])
    assert_same_rows(
        spans.select("theme", "theme_text"), [("kind", "kind"), ("slow", "slow")]
    )


def test_worker_loads_each_model_once(spark, sentence_themes, tmp_path):
    def load_model(folder):
        with open(tmp_path / "loads", "a") as log:
            print(os.getpid(), folder, file=log)
        return lambda texts: [None] * len(texts)

    annotator = PluginAnnotator(sentence_themes, load_model, "all")
    n_tasks = 60
    annotator.annotate(
        spark.range(0, n_tasks, numPartitions=n_tasks), lit("x"), ["id"]
    ).collect()
    loads = (tmp_path / "loads").read_text().splitlines()
    assert len(set(loads)) == len(loads) < 2 * n_tasks


def test_predictor_runs_only_on_winners_of_cross_theme_overlaps(spark, tmp_path):
    def predict(texts):
        with open(tmp_path / "asked", "a") as log:
            print(*texts, sep="\n", file=log)
        return ["B"] * len(texts)

    spans = [
        (1, "A", "so kind"),
        (1, "B", "kind"),
        (1, "B", "else"),
        (2, "A", "so kind"),
    ]
    spans += [(2, "B", "kind"), (3, "A", "so slow"), (3, "A", "slow")]
    rows = [
        (n, key, 1, *span, 0, 9, 0, 1, 1.0, None)
        for n, (key, *span) in enumerate(spans)
    ]
    resolved = settle_overlaps(
        SpanGroups.split(table(spark, rows, "span_candidates")),
        col("span_id"),
        across_themes=Relabelling(PluginPredictor(lambda: predict), "theme"),
    )
    assert [row.theme for row in resolved.orderBy("span_id").collect()] == list(
        "BBBBBAA"
    )
    assert (tmp_path / "asked").read_text() == "so kind\n"


def test_scoring_handles_duplicate_and_invalid_plugin_spans(spark, sentence_themes):
    def load_model(_):
        spans = [
            Span(0, 4, 0, 1, 0.45),
            Span(0, 4, 0, 1, 0.45),
            Span(7, 99, 2, 3, 0.45, "off."),
        ]
        return lambda texts: [spans if text else None for text in texts]

    comments = table(spark, [(1, "kind! yes"), (2, "")], "cleaned_comments")
    scored = score_comments(
        comments, PluginAnnotator(sentence_themes, load_model), ScoringSteps()
    )
    assert_same_rows(
        scored.select("theme_text", "relevant"),
        [("kind!", 1), ("kind!", 0), ("off.", 1)],
    )


def test_find_model_folder_falls_back_to_config_file_location(tmp_path):
    with pytest.raises(FileNotFoundError):
        find_model_folder(tmp_path)
    (tmp_path / "export" / "v2").mkdir(parents=True)
    (tmp_path / "export" / "v2" / "config.cfg").touch()
    assert find_model_folder(tmp_path) == tmp_path / "export" / "v2"


def test_unknown_load_mode_raises(sentence_themes):
    with pytest.raises(ValueError, match="load_mode"):
        PluginAnnotator(sentence_themes, SentenceModel.load, "lazy")


def test_second_sentence_model_avoids_per_text_function_calls():
    texts = [f"Visit {i}. All fine" for i in range(500)] + ["So. Slow"]
    calls = []
    SentenceModel({"kind": 1.0})(texts)
    model = SentenceModel({"slow": 0.5})
    sys.setprofile(lambda frame, event, _: event == "call" and calls.append(frame))
    try:
        spans = model(texts)
    finally:
        sys.setprofile(None)
    assert spans == [[]] * 500 + [[Span(4, 8, 2, 3, 0.5)]] and len(calls) < 50
