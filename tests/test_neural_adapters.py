"""Test the neural model adapters on executors, using stubs for the optional dependencies."""

import importlib.util
import zipfile

import pytest
from pyspark.sql.functions import col

from spanloom.models import neural
from spanloom.operators.overlaps import Relabelling
from spanloom.operators.scoring import ScoringSteps, score_comments
from tests.support import assert_same_rows, table

STUB_MODULES = {
    "spacy": """
from types import SimpleNamespace as Thing

class Group(list):
    attrs = {"scores": [0.75, 0.25]}

def analyse(text):
    whole = Thing(text=text, start_char=0, end_char=len(text), start=0, end=len(text.split()))
    spans = {"sc": Group([whole, whole])} if text else {}
    return Thing(spans=spans, cats={"no": 0.25, "yes": 0.75})

def load(folder):
    assert folder.name == "model-last"
    return Thing(pipe=lambda texts: map(analyse, texts))
""",
    "sentence_transformers": """
import numpy

class SentenceTransformer(str):
    def encode(self, texts, show_progress_bar):
        return numpy.array([[len(text), 1] for text in texts], numpy.float32)
""",
    "joblib": """
from types import SimpleNamespace as Thing

def load(path):
    classes = open(path).read().split()
    return Thing(
        predict=lambda vectors: [int(vector[1]) for vector in vectors],
        inverse_transform=lambda numbers: [classes[number] for number in numbers],
    )
""",
}

pytestmark = pytest.mark.skipif(
    any(map(importlib.util.find_spec, STUB_MODULES)),
    reason="a stand-in would hide a real package",
)


def test_trained_models_run_through_all_scoring_steps(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "stand_ins.zip", "w") as archive:
        for name, source in STUB_MODULES.items():
            archive.writestr(f"{name}.py", source)
    spark.sparkContext.addPyFile(f"{tmp_path}/stand_ins.zip")
    (tmp_path / "model-last").mkdir()
    (tmp_path / "neighbours.sav").touch()
    (tmp_path / "classes.sav").write_text("Speed Warmth")

    themes = [("Speed", 0, str(tmp_path), None), ("Warmth", 1, str(tmp_path), None)]
    predictor = neural.estimator_predictor(
        spark, f"{tmp_path}/neighbours.sav", f"{tmp_path}/classes.sav"
    )
    comments_df = table(spark, [(1, "Warmth"), (2, None)], "cleaned_comments")
    scored_df = score_comments(
        comments_df,
        neural.spacy_annotator(table(spark, themes, "theme_models")),
        ScoringSteps(
            None, Relabelling(predictor), neural.spacy_classifier(spark, str(tmp_path))
        ),
    )
    assert_same_rows(
        scored_df.select("theme", "score", "relevant", "recommend"),
        [("Warmth", 0.75, 1, "yes"), ("Warmth", 0.75, 0, None)],
    )
    embedded_df = neural.sentence_encoder().embed(comments_df, col("cleaned_comment"))
    assert_same_rows(embedded_df, [(1, "Warmth", [6.0, 1.0]), (2, None, None)])
