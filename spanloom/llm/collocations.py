"""Mine collocations: frequent phrases whose parts rarely occur separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull, lit, split, when

from spanloom.llm.corpus import TEXT, to_valid_text
from spanloom.llm.phrase_counts import frequent_phrases
from spanloom.operators.ranking import running_totals
from spanloom.runtime.scratch import stage

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


def _cast_to_decimal(expr: str) -> str:
    return f"cast({expr} AS decimal(20, 0))"


def _min_dice_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the head/tail split with the lowest Dice coefficient for each phrase."""
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS k"
    ).selectExpr(
        *("group", "phrase", "count", "k"),
        "array_join(slice(words, 1, k), ' ') AS head",
        "array_join(slice(words, k + 1, size(words)), ' ') AS tail",
    )
    for part in ("head", "tail"):
        splits = splits.join(
            counts.toDF("group", part, f"{part}_count"), ["group", part]
        )
    score = f"({2 * SCORE_SCALE} * {_cast_to_decimal('count')}) div ({_cast_to_decimal('head_count')} + tail_count)"
    min_split = F.expr(
        f"min(struct({score} AS score, k, head_count, tail_count)) AS cut"
    )
    scored = splits.groupBy("group", "phrase", "count").agg(min_split)
    return scored.select("group", "phrase", "count", "cut.*")


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the maximum count among the longer candidates containing it."""
    return (
        candidates.filter("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS width")
        .selectExpr("*", "explode(sequence(1, size(words) - width + 1)) AS first")
        .groupBy(
            "group", F.expr("array_join(slice(words, first, width), ' ') AS phrase")
        )
        .agg(F.max("count").alias("container_count"))
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    contained_pct: int = 80,
    lang_col: str = "lang",
    text_col: str = TEXT,
    n_shards: int = 3,
) -> DataFrame:
    """Rank each language's phrases of 2 to `max_words` words that occur at least `min_count` times.

    A-Z is lowercased, and phrases never span a line break or any of `.,;:!?`. `score` is the
    minimum Dice coefficient, 2 * count / (head_count + tail_count), over a phrase's splits, in
    millionths and rounded down. Ties resolve to the first split. A phrase is dropped if a longer
    phrase containing it accounts for at least `contained_pct` percent of its count. `rank` orders
    by score and count, both descending, then by the phrase's bytes. `n_words` is the language's
    total word count.

    A null text is treated as empty and a null language as 'und'. Duplicate rows and overlapping
    occurrences are all counted, regardless of text length. Other columns are ignored, and empty
    input produces empty output.
    """
    language = when(isnull(lang_col), UNKNOWN_LANGUAGE).otherwise(
        to_valid_text(lang_col)
    )
    texts = docs.select(language.alias("group"), to_valid_text(text_col).alias("text"))
    counts = frequent_phrases(texts, min_count, max_words, n_shards)
    candidates = counts.withColumn("words", split("phrase", " ")).filter(
        "size(words) > 1"
    )
    not_subsumed = f"100 * {_cast_to_decimal('container_count')} < {contained_pct} * {_cast_to_decimal('count')}"
    collocations = (
        _min_dice_splits(candidates, counts)
        .join(_max_superphrase_counts(candidates), ["group", "phrase"], "left")
        .filter(f"nvl({not_subsumed}, true)")
        .withColumn("phrases", lit(1))
    )
    rank_order = [desc("score"), desc("count"), "phrase"]
    ranked = running_totals(
        stage(collocations, "collocations"), ["group"], rank_order, "phrases"
    )
    totals = counts.filter("phrase = ''").selectExpr("group", "count AS n_words")
    return ranked.join(totals, "group").selectExpr(
        "group AS lang",
        "phrases_before + 1 AS rank",
        *("phrase", "count", "head_count", "tail_count", "n_words", "score"),
    )
