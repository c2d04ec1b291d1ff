"""Model protocols for the scoring steps. Any object that implements these methods can be used."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame


class Annotator(Protocol):
    def annotate(
        self, df: DataFrame, text: Column, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per span that meets its theme's threshold.

        The output contains `keep_cols`, the span columns, `theme_ord`, `span_no` (the span's
        position within its row and theme), and `found_text` and `next_char` for cleaning.
        """


class Encoder(Protocol):
    def embed(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `embedding`, a fixed-length numeric array; null where the text is null."""


class Classifier(Protocol):
    def categorise(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `categories`, a map from category to score; null where the text is null."""


class ThemePredictor(Protocol):
    @property
    def labels(self) -> Sequence[str] | None:
        """All labels that `predict` can return, or None if unknown."""

    def predict(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `label`, the theme predicted for the text; null where the text is null."""
