"""Access to tables in a folder or catalog, plus the built-in models and views shared by plans."""

import datetime
import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from spanloom.columns import HIT_COLUMNS, TEXT
from spanloom.models.neighbours import NeighbourModel
from spanloom.models.word_spans import WordAnnotator
from spanloom.models.word_vectors import WordClassifier, WordEncoder
from spanloom.operators.groups import SpanGroups
from spanloom.operators.hits import keep_hits
from spanloom.operators.overlaps import Relabelling
from spanloom.operators.scoring import ScoringSteps, post_process
from spanloom.sources.tables import table_exists, read_table

logger = logging.getLogger(__name__)

# Default scoring date added to output rows. It is fixed so that results are reproducible.
DEFAULT_CHECK_DATE = datetime.date(2024, 10, 1)


def _table(name: str) -> property:
    return property(lambda self: read_table(self.spark, self.data_dir, name))


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    data_dir: str

    comments = _table("cleaned_comments")
    facts = _table("comment_facts")
    candidates = _table("span_candidates")
    retrained = _table("retrained_outputs")
    labels = _table("labelled_spans")
    requests = _table("run_requests")
    scored_log = _table("scored_log")
    stored_files = _table("stored_files")
    themes = _table("theme_models")
    exclusions = _table("exclusion_lines")
    model_words = _table("model_words")
    theme_points = _table("theme_neighbours")

    def annotator(self) -> WordAnnotator:
        return WordAnnotator(self.model_words, self.themes)

    def encoder(self) -> WordEncoder:
        return WordEncoder.from_model_words(self.model_words)

    def classifier(self) -> WordClassifier:
        return WordClassifier.from_model_words(self.model_words)

    def neighbour_model(self) -> NeighbourModel:
        return NeighbourModel(self.encoder(), self.theme_points)

    def _has(self, step: str, *tables: str) -> bool:
        missing = [
            name for name in tables if not table_exists(self.spark, self.data_dir, name)
        ]
        if missing:
            logger.warning(
                "Skipping %s: there is no %s in %s", step, missing[0], self.data_dir
            )
        return not missing

    def model_steps(self) -> ScoringSteps:
        """Build the cross-theme and classification steps, skipping any whose model is missing."""
        steps = ScoringSteps()
        if self._has("overlaps across themes", "model_words", "theme_neighbours"):
            steps = replace(steps, relabelling=Relabelling(self.neighbour_model()))
        if self._has("classification", "model_words"):
            steps = replace(steps, classifier=self.classifier())
        return steps

    def steps(self, skip_models: bool = False) -> ScoringSteps:
        """Build the scoring steps: exclusions, if any, and `model_steps` unless `skip_models`."""
        exclusions = (
            self.exclusions if self._has("exclusions", "exclusion_lines") else None
        )
        return replace(
            ScoringSteps() if skip_models else self.model_steps(), exclusions=exclusions
        )

    def texts(self) -> DataFrame:
        """Return deduplicated comments with non-null text."""
        return self.comments.dropna(subset=TEXT).distinct()

    def _keep_hits(self, spans: DataFrame) -> DataFrame:
        return keep_hits(spans, self.themes, self.steps(skip_models=True).exclusions)

    def hits(self) -> DataFrame:
        """Return the candidates that pass their threshold and are not excluded, before cleaning."""
        return self._keep_hits(self.candidates.select(*HIT_COLUMNS))

    def hit_groups(self, *columns: str) -> SpanGroups:
        """Return hit `columns` grouped by comment. Groups are sized before the costlier filters."""
        groups = SpanGroups.split(self.candidates)
        return groups.map(lambda spans: self._keep_hits(spans).select(*columns))

    def finished_hits(self, steps: ScoringSteps | None = None) -> DataFrame:
        """Apply `steps` to the hits; by default, clean them and resolve same-theme overlaps."""
        steps = steps or self.steps(skip_models=True)
        return post_process(
            self.candidates.select(*HIT_COLUMNS), self.comments, self.themes, steps
        )
