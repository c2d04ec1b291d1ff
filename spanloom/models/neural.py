"""Adapters for trained spaCy, sentence-transformers and scikit-learn models.

These dependencies are optional. They are imported inside tasks, so only executors need them.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spanloom.models.plugins import (
    DEFAULT_BATCH_SIZE,
    LoadMode,
    PluginAnnotator,
    PluginClassifier,
    PluginEncoder,
    PluginPredictor,
    Span,
    SpanModel,
    distribute_path,
    distribute_model,
)

# The span group that spaCy's span categoriser writes to by default.
SPANS_KEY = "sc"
# The pretrained encoder that a saved neighbour model is assumed to have been trained with.
DEFAULT_SENTENCE_ENCODER = "paraphrase-MiniLM-L6-v2"


def _load_span_categoriser(folder: Path) -> SpanModel:
    import spacy

    def extract_spans(doc) -> list[Span]:
        group = doc.spans.get(SPANS_KEY)
        scores = () if group is None else group.attrs.get("scores", ())
        return [
            Span(
                span.start_char,
                span.end_char,
                span.start,
                span.end,
                float(score),
                span.text,
            )
            for span, score in zip(group or (), scores)
        ]

    nlp = spacy.load(folder)
    return lambda texts: map(extract_spans, nlp.pipe(texts))


def _load_sentence_encoder(name: str):
    from sentence_transformers import SentenceTransformer

    model = SentenceTransformer(name)
    return lambda texts: model.encode(texts, show_progress_bar=False).tolist()


def spacy_annotator(
    themes: DataFrame,
    load_mode: LoadMode = "sequential",
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> PluginAnnotator:
    """Create an annotator from the spaCy span categoriser at each theme's `model_uri`."""
    return PluginAnnotator(themes, _load_span_categoriser, load_mode, batch_size)


def spacy_classifier(spark: SparkSession, model_uri: str) -> PluginClassifier:
    """Create a classifier from the spaCy text categoriser in a directory or archive."""
    resolve_model_dir = distribute_model(spark, model_uri)

    def load():
        import spacy

        nlp = spacy.load(resolve_model_dir())
        return lambda texts: (dict(doc.cats) for doc in nlp.pipe(texts))

    return PluginClassifier(load)


def sentence_encoder(name: str = DEFAULT_SENTENCE_ENCODER) -> PluginEncoder:
    """Create an encoder from a pretrained sentence-transformers model."""
    return PluginEncoder(lambda: _load_sentence_encoder(name))


def estimator_predictor(
    spark: SparkSession,
    estimator_uri: str,
    label_encoder_uri: str,
    encoder_name: str = DEFAULT_SENTENCE_ENCODER,
) -> PluginPredictor:
    """Create a theme predictor from a saved scikit-learn classifier over sentence embeddings.

    The saved label encoder maps class indices back to themes. Both files are unpickled on
    the executors, so they must come from a trusted source.
    """
    path_resolvers = [
        distribute_path(spark, uri) for uri in (estimator_uri, label_encoder_uri)
    ]

    def load():
        import joblib

        estimator, label_encoder = (
            joblib.load(resolve()) for resolve in path_resolvers
        )
        embed = _load_sentence_encoder(encoder_name)
        return lambda texts: map(
            str, label_encoder.inverse_transform(estimator.predict(embed(texts)))
        )

    return PluginPredictor(load)
