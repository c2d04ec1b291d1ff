"""Inference with user-supplied Python models inside Spark tasks, over Arrow batches.

Each model is supplied as a loader function, so it is built on the executors and never has
to be pickled. Python workers cache loaded models for reuse across tasks.
"""

import hashlib
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter
from pathlib import Path
from types import ModuleType
from typing import Literal, NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from spanloom.columns import SPAN_SCHEMA
from spanloom.functions.evaluation import evaluate_once
from spanloom.operators.hits import threshold_or_default
from spanloom.runtime import filesystem
from spanloom.runtime.scratch import application_folder
from spanloom.runtime.sizing import collect_bounded, repartition_for_compute
from spanloom.sources.settings import MAX_THEMES

LoadMode = Literal["sequential", "all"]

DEFAULT_BATCH_SIZE = 32

# Model output directories of a training run, in order of preference.
MODEL_FOLDERS = ("model-last", "model-best")
MODEL_CONFIG = "config.cfg"

_ARCHIVE_ENDINGS = (".tar.gz", ".tgz", ".tar", ".zip")
# How much input a task buffers while it applies the models sequentially.
_SEQUENTIAL_CHUNK_BYTES = 128 << 20
# Per-worker LRU cache size: enough for the annotator, encoder, predictor and classifier.
_LOADS_PER_WORKER = 4

_FOUND_SPAN = (
    f"{SPAN_SCHEMA}, theme_ord int, span_no bigint, found_text string, next_char string"
)


class Span(NamedTuple):
    """A span predicted by a model. If `text` is None, the substring between the offsets is used."""

    start_char: int
    end_char: int
    start_token: int
    end_token: int
    score: float
    text: str | None = None


# Maps a batch of texts to the predicted spans for each text.
SpanModel = Callable[[list[str]], Iterable[Iterable[Span]]]


def find_model_folder(root: Path) -> Path:
    """Return the first of `MODEL_FOLDERS` under `root`, else a directory with a `MODEL_CONFIG`."""
    candidates = (root / name for name in MODEL_FOLDERS if (root / name).is_dir())
    model_dir = next(candidates, None) or min(
        (f.parent for f in root.rglob(MODEL_CONFIG)), default=None
    )
    if model_dir is None:
        raise FileNotFoundError(
            f"{root} holds none of {[*MODEL_FOLDERS, MODEL_CONFIG]}"
        )
    return model_dir


def distribute_path(spark: SparkSession, uri: str) -> Callable[[], Path]:
    """Distribute a file or directory to all executors and return a path resolver to call in tasks.

    Spark identifies distributed files by basename, which often collides between models, so the
    source is copied to the shared directory under a unique name. The copy is then added to Spark,
    unless that directory is mounted and can be read directly.
    """
    name = f"model-{uuid.uuid4().hex}"
    staged_uri = filesystem.copy(spark, uri, f"{application_folder(spark).path}/{name}")
    if staged_uri.startswith("file:"):
        return partial(Path, staged_uri.removeprefix("file:"))
    spark.sparkContext.addFile(staged_uri, recursive=True)
    return lambda: Path(SparkFiles.get(name))


def distribute_model(spark: SparkSession, uri: str) -> Callable[[], Path]:
    """Like `distribute_path`, but the returned function resolves the model directory.

    Spark fetches and unpacks an archive once per executor. A local directory path is assumed to be
    mounted on every executor.
    """
    parsed_uri = urlparse(uri)
    if uri.endswith(_ARCHIVE_ENDINGS):
        name = "model-" + hashlib.sha256(uri.encode()).hexdigest()[:16]
        spark.sparkContext.addArchive(f"{uri}#{name}")
        return lambda: find_model_folder(Path(SparkFiles.get(name)))
    if parsed_uri.scheme in ("", "file"):
        return partial(
            find_model_folder,
            Path(parsed_uri.path if parsed_uri.scheme else uri).absolute(),
        )
    resolve_root = distribute_path(spark, uri)
    return lambda: find_model_folder(resolve_root())


def _cache_per_worker[Loaded](load: Callable[[], Loaded]) -> Callable[[], Loaded]:
    """Cache the result of `load` in the worker process for reuse across tasks.

    This module is serialised with each task, so its own globals would not persist.
    """
    key = uuid.uuid4().hex

    def load_cached() -> Loaded:
        cache_module = sys.modules.setdefault(
            "_spanloom_worker", ModuleType("_spanloom_worker")
        )
        cache = vars(cache_module).setdefault("loaded", {})
        if key not in cache and len(cache) >= _LOADS_PER_WORKER:
            del cache[next(iter(cache))]
        cache[key] = cache.pop(key) if key in cache else load()
        return cache[key]

    return load_cached


def _predict_in_batches(
    model: Callable[[list[str]], Iterable], texts: list[str], batch_size: int
) -> Iterator:
    for start in range(0, len(texts), batch_size):
        yield from model(texts[start : start + batch_size])


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    chunk, chunk_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


class _Theme(NamedTuple):
    name: str
    order: int
    threshold: float
    find_folder: Callable[[], Path]

    def describe(self, text: str, span_no: int, span: Span) -> tuple:
        """Convert a span to a tuple matching the `_FOUND_SPAN` schema."""
        start, end = span.start_char, span.end_char
        found_text = text[start:end] if 0 <= start <= end <= len(text) else None
        theme_text = (found_text or "") if span.text is None else span.text
        context_fields = (found_text, text[end : end + 1])
        return (
            self.name,
            theme_text,
            *span[:4],
            float(span.score),
            self.order,
            span_no,
            *context_fields,
        )


def _apply_preloaded_models(
    themes: Sequence[_Theme],
    load_all: Callable,
    apply: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(partial(apply, batch), themes, load_all())


def _apply_models_sequentially(
    themes: Sequence[_Theme],
    load: Callable,
    apply: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, _SEQUENTIAL_CHUNK_BYTES):
        for theme in themes:
            model = load(theme.find_folder())
            for batch in chunk:
                yield apply(batch, theme, model)
            del model


class PluginAnnotator:
    """Annotates texts with one user-supplied `SpanModel` per row of `themes`.

    `load` builds a model from the directory resolved from the theme's `model_uri`. In "sequential"
    mode a task holds one model in memory at a time; in "all" mode a worker loads every model once
    and streams its texts through them. Both modes read the input once and produce the same rows.
    """

    def __init__(
        self,
        themes: DataFrame,
        load: Callable[[Path], SpanModel],
        load_mode: LoadMode = "sequential",
        batch_size: int = DEFAULT_BATCH_SIZE,
    ):
        if load_mode not in ("sequential", "all"):
            raise ValueError(
                f"load_mode must be 'sequential' or 'all', not {load_mode!r}"
            )
        settings = themes.select(
            "theme", "theme_ord", threshold_or_default(), "model_uri"
        )
        theme_configs = [
            _Theme(name, order, threshold, distribute_model(themes.sparkSession, uri))
            for name, order, threshold, uri in collect_bounded(
                settings, MAX_THEMES, "themes"
            )
        ]
        if load_mode == "all":
            load_all = _cache_per_worker(
                lambda: [load(theme.find_folder()) for theme in theme_configs]
            )
            self._passes = partial(_apply_preloaded_models, theme_configs, load_all)
        else:
            self._passes = partial(_apply_models_sequentially, theme_configs, load)
        self._batch_size = batch_size

    def annotate(
        self, df: DataFrame, text: Column, keep_columns: Sequence[str]
    ) -> DataFrame:
        span_type = StructType.fromDDL(_FOUND_SPAN)
        arrow_type = to_arrow_type(span_type)
        batch_size = self._batch_size

        def annotate_batch(
            batch: pa.RecordBatch, theme: _Theme, model: SpanModel
        ) -> pa.RecordBatch:
            texts = batch["model_input"].to_numpy(zero_copy_only=False).tolist()
            results = zip(
                range(len(texts)),
                _predict_in_batches(model, texts, batch_size),
                strict=True,
            )
            row_indices, span_records = [], []
            for row_idx, spans in filter(itemgetter(1), results):
                for span_no, span in enumerate(spans):
                    if float(span.score) >= theme.threshold:
                        row_indices.append(row_idx)
                        span_records.append(
                            theme.describe(texts[row_idx], span_no, span)
                        )
            passthrough = batch.select(keep_columns).take(
                pa.array(row_indices, pa.int64())
            )
            return passthrough.append_column("span", pa.array(span_records, arrow_type))

        schema = StructType(df.select(*keep_columns).schema.fields[:]).add(
            "span", span_type
        )
        return (
            repartition_for_compute(
                df.select(*keep_columns, coalesce(text, lit("")).alias("model_input"))
            )
            .mapInArrow(partial(self._passes, annotate_batch), schema)
            .select(*keep_columns, "span.*")
        )


def _make_text_udf(
    load: Callable[[], Callable[[list[str]], Iterable]],
    result_type: str,
    batch_size: int,
) -> Callable[[Column], Column]:
    """Wrap a text model in an Arrow UDF that deduplicates each batch before inference."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    load = _cache_per_worker(load)

    @arrow_udf(result_type)
    def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = texts.dictionary_encode()
            unique_texts = encoded.dictionary.to_pylist()
            results = (
                list(_predict_in_batches(load(), unique_texts, batch_size))
                if unique_texts
                else []
            )
            yield pa.array(results, arrow_type).take(encoded.indices)

    return lambda text: evaluate_once(run_model(text))


class PluginEncoder:
    """Wraps a user-supplied encoder; `load()` returns a function mapping texts to embeddings."""

    def __init__(
        self,
        load: Callable[[], Callable[[list[str]], Iterable[Sequence[float]]]],
        batch_size: int = DEFAULT_BATCH_SIZE,
    ):
        self._embed = _make_text_udf(load, "array<double>", batch_size)

    def embed(self, df: DataFrame, text: Column) -> DataFrame:
        return df.withColumn("embedding", self._embed(text))


class PluginClassifier:
    """Wraps a user-supplied classifier; `load()` returns a function mapping texts to category scores."""

    def __init__(
        self,
        load: Callable[[], Callable[[list[str]], Iterable[Mapping[str, float]]]],
        batch_size: int = DEFAULT_BATCH_SIZE,
    ):
        self._categorise = _make_text_udf(load, "map<string,double>", batch_size)

    def categorise(self, df: DataFrame, text: Column) -> DataFrame:
        return df.withColumn("categories", self._categorise(text))


class PluginPredictor:
    """Wraps a user-supplied theme predictor; `load()` returns a function mapping texts to labels."""

    def __init__(
        self,
        load: Callable[[], Callable[[list[str]], Iterable[str]]],
        labels: Sequence[str] | None = None,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ):
        self._predict = _make_text_udf(load, "string", batch_size)
        self.labels = labels

    def predict(self, df: DataFrame, text: Column) -> DataFrame:
        return df.withColumn("label", self._predict(text))
