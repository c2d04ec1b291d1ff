"""The built-in encoder and classifier, both based on summed word vectors."""

import zlib
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    crc32,
    explode_outer,
    expr,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    sha2,
    transform,
    try_element_at,
    when,
)

from spanloom.functions.arrays import divide_vector, unit_vector, vector_sum
from spanloom.functions.evaluation import nested_literal
from spanloom.functions.text import lowered_tokens
from spanloom.runtime.scratch import stage
from spanloom.runtime.skew import join_skewed

# The categories of `model_words.category_weights`. Their order is also used to break ties.
RECOMMEND_CATEGORIES = ("unsure", "yes", "no")

# A vocabulary up to this size is inlined in the query plan; a larger one is joined.
MAX_INLINE_WORDS = 5_000
MAX_INLINE_NUMBERS = 100_000
# Spark interprets array folds, so sums up to this many words and dimensions are unrolled for codegen.
_SHORT_WORDS, _SHORT_NUMBERS = 4, 8


class WordVectors:
    """A lookup table of `word` and `vector`, used to sum the word vectors of a text."""

    def __init__(
        self,
        table: DataFrame,
        tokenise: Callable[[Column], Column] = lowered_tokens,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        self._table = table.selectExpr(
            "word", "cast(vector AS array<double>) AS vector"
        )
        self._split = tokenise
        self._max_inline_words = max_inline_words

    @classmethod
    def from_column(cls, words: DataFrame, column: str) -> "WordVectors":
        return cls(words.withColumnRenamed(column, "vector"))

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        tokenise: Callable[[Column], Column] = lowered_tokens,
    ) -> "WordVectors":
        return cls(
            spark.read.schema("word string, vector array<double>").parquet(path),
            tokenise,
        )

    @cached_property
    def _head(self) -> dict[str, list[float]]:
        return dict(self._table.take(self._max_inline_words + 1))

    @property
    def length(self) -> int:
        return len(next(iter(self._head.values()), ()))

    def with_sums(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the count (`known_tokens`) and vector sum (`vector_total`) of in-vocabulary tokens."""
        num_words = len(self._head)
        can_inline = (
            num_words <= self._max_inline_words
            and num_words * self.length <= MAX_INLINE_NUMBERS
        )
        return self._look_up(df, text) if can_inline else self._join(df, text)

    def _look_up(self, df: DataFrame, text: Column) -> DataFrame:
        # Spark map lookups are linear scans, so hash the vocabulary into many small buckets.
        buckets: list[dict] = [{} for _ in range(len(self._head) // 2 + 1)]
        for word, vector in self._head.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = vector
        vocabulary = nested_literal(buckets, "array<map<string, array<double>>>")
        words = col("text_words")

        def get_vector(word: Column) -> Column:
            return try_element_at(
                vocabulary[(crc32(word) % len(buckets)).cast("int")], word
            )

        has_uniform_length = all(
            len(vector) == self.length for vector in filter(None, self._head.values())
        )
        can_unroll = array_size(words) <= _SHORT_WORDS
        can_unroll &= lit(has_uniform_length and 0 < self.length <= _SHORT_NUMBERS)
        leading_vectors = {
            f"vector_{n}": get_vector(get(words, n)) for n in range(_SHORT_WORDS)
        }
        vectors = when(~can_unroll, array_compact(transform(words, get_vector)))
        sum_exprs = (
            " + ".join(
                [
                    "0D",
                    *(
                        f"nvl2({name}, get({name}, {i}), 0D)"
                        for name in leading_vectors
                    ),
                ]
            )
            for i in range(min(self.length, _SHORT_NUMBERS))
        )
        known_count_sql = " + ".join(
            f"int({name} IS NOT NULL)" for name in leading_vectors
        )
        sums = {
            "known_tokens": when(can_unroll, expr(known_count_sql)).otherwise(
                array_size("known")
            ),
            "vector_total": when(can_unroll, array(*map(expr, sum_exprs))).when(
                ~can_unroll, expr(vector_sum("known", self.length))
            ),
        }
        return (
            df.withColumn("text_words", self._split(text))
            .withColumns({**leading_vectors, "known": vectors})
            .withColumns(sums)
            .drop("text_words", "known", *leading_vectors)
        )

    def _join(self, df: DataFrame, text: Column) -> DataFrame:
        df = stage(df.withColumn("summed_text", text), "texts")
        df = df.withColumn("digest", sha2("summed_text", 256))
        sums_sql = ", ".join(
            f"coalesce(sum(vector[{i}] * count), 0D)" for i in range(self.length)
        )
        sums_df = (
            df.select("digest", "summed_text")
            .distinct()
            .withColumn("word", explode_outer(self._split(col("summed_text"))))
            .groupBy("digest", "word")
            .count()
            .join(self._table, "word", "left")
            .groupBy("digest")
            .agg(
                expr("int(sum(nvl2(vector, count, 0))) AS known_tokens"),
                expr(f"array({sums_sql}) AS vector_total"),
            )
        )
        joined_df = join_skewed(df, sums_df, "digest", "left")
        return joined_df.drop("summed_text", "digest")


class WordEncoder:
    """Embeds a text as the mean vector of its in-vocabulary words, or zeros if there are none."""

    def __init__(self, vectors: WordVectors, unit_length: bool = False):
        self._vectors = vectors
        self._unit_length = unit_length

    @classmethod
    def from_model_words(cls, words: DataFrame) -> "WordEncoder":
        return cls(WordVectors.from_column(words, "embedding"))

    def embed(self, df: DataFrame, text: Column) -> DataFrame:
        return self.embed_counted(df, text).drop("known_tokens")

    def embed_counted(self, df: DataFrame, text: Column) -> DataFrame:
        """Like `embed`, but also add `known_tokens`, the number of in-vocabulary tokens."""
        if self._unit_length:
            embedding = unit_vector("vector_total")
        else:
            embedding = divide_vector("vector_total", "greatest(known_tokens, 1)")
        summed_df = self._vectors.with_sums(df, text)
        return summed_df.withColumn("embedding", expr(embedding)).drop("vector_total")


class WordClassifier:
    """A linear classifier: the softmax of the summed per-category weights of a text's words."""

    def __init__(
        self, weights: WordVectors, categories: Sequence[str] = RECOMMEND_CATEGORIES
    ):
        self._weights = weights
        self._categories = list(categories)

    @classmethod
    def from_model_words(cls, words: DataFrame) -> "WordClassifier":
        return cls(WordVectors.from_column(words, "category_weights"))

    def categorise(self, df: DataFrame, text: Column) -> DataFrame:
        indices = range(self._weights.length or len(self._categories))
        logits = (
            "vector_total"
            if self._weights.length
            else f"array_repeat(0D, {len(indices)})"
        )
        exp_logits = [
            expr(f"exp(get({logits}, {i}) - array_max({logits}))") for i in indices
        ]
        exp_sum = expr(" + ".join(f"powers[{i}]" for i in indices))
        probabilities = array(*(col("powers")[i] / exp_sum for i in indices))
        scores = map_from_arrays(
            nested_literal(self._categories, "array<string>"), probabilities
        )
        summed_df = self._weights.with_sums(df, text).withColumn(
            "powers", array(*exp_logits)
        )
        scored_df = summed_df.withColumn(
            "categories", when(isnotnull("vector_total"), scores)
        )
        return scored_df.drop("known_tokens", "vector_total", "powers")
