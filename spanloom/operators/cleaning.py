"""Validation of spans against their comment text, and cleanup of trailing characters.

The rules need only two derived columns rather than the full comment: `found_text`, the substring
between the span's offsets (null if they are out of bounds), and `next_char`, the character after
it. Annotators supply both; for stored spans `locate_spans` looks them up.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    rtrim,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from spanloom.columns import END, KEY, START, TEXT
from spanloom.functions.emoji import has_emoji
from spanloom.functions.text import WHITE_SPACE, char_slice
from spanloom.operators.groups import SpanGroups
from spanloom.runtime.scratch import stage
from spanloom.runtime.sizing import repartition_for_compute

# Punctuation preserved at the end of a span; all other trailing ASCII punctuation is trimmed.
PRESERVED_PUNCTUATION = "!?"
_TRIM_CHARS = WHITE_SPACE + "".join(
    char for char in string.punctuation if char not in PRESERVED_PUNCTUATION
)

_PAGE_CHARS = 2048


def _parse_offsets() -> tuple[Column, Column]:
    """Cast the offsets, which may be strings, to integers; unparseable values become null."""
    return col(START).try_cast("int"), col(END).try_cast("int")


def locate_in_text(spans: DataFrame, text: Column | str = TEXT) -> DataFrame:
    """Add `has_text`, `found_text` and `next_char` to spans that include their comment text."""
    start, end = _parse_offsets()
    in_bounds = start.between(0, end) & (end <= length(text))
    return spans.withColumns(
        {
            "has_text": isnotnull(text),
            "found_text": when(in_bounds, char_slice(text, start, end)),
            "next_char": when(in_bounds, substring(text, end + 1, 1)),
        }
    )


def _locate_in_pages(spans: DataFrame, comments: DataFrame) -> DataFrame:
    """Locate spans of skewed comments by joining each distinct range to the text pages it covers."""
    texts = stage(
        comments.join(spans.select(KEY).distinct(), KEY, "left_semi")
        .dropDuplicates([KEY])
        .select(KEY, TEXT, length(TEXT).alias("text_chars")),
        "crowded-texts",
    )
    split_text = regexp_extract_all(TEXT, lit(f"(?s).{{0,{_PAGE_CHARS}}}"), 0)
    pages = texts.select(KEY, posexplode(split_text).alias("page_no", "page"))

    range_keys = [KEY, START, END]
    start, end = col(START), col(END)
    page_start = col("page_no") * _PAGE_CHARS
    in_bounds = start.between(0, end) & (end <= col("text_chars"))
    page_numbers = sequence(floor(start / _PAGE_CHARS), floor(end / _PAGE_CHARS))
    page_slice = char_slice(
        "page", greatest(start - page_start, lit(0)), end + 1 - page_start
    )
    sorted_slices = sort_array(
        collect_list(struct("page_no", page_slice.alias("part")))
    )["part"]
    located_ranges = (
        spans.select(*range_keys)
        .distinct()
        .join(texts.select(KEY, "text_chars"), KEY, "left")
        .withColumn(
            "page_no", explode_outer(when(in_bounds, page_numbers.cast("array<int>")))
        )
        .join(pages, [KEY, "page_no"], "left")
        .groupBy(*range_keys, "text_chars")
        .agg(when(in_bounds, array_join(sorted_slices, "")).alias("excerpt"))
        .select(
            *range_keys,
            isnotnull("text_chars").alias("has_text"),
            when(in_bounds, left("excerpt", end - start)).alias("found_text"),
            when(in_bounds, substring("excerpt", end - start + 1, 1)).alias(
                "next_char"
            ),
        )
    )
    return spans.join(stage(located_ranges, "located-ranges"), range_keys, "left")


def locate_spans(groups: SpanGroups, comments: DataFrame) -> SpanGroups:
    """Add `has_text`, `found_text` and `next_char` from a comment table that may have duplicates."""
    texts = comments.filter(isnotnull(TEXT)).select(KEY, TEXT)

    def locate_in_full_texts(spans: DataFrame) -> DataFrame:
        joined_df = repartition_for_compute(spans, KEY).join(
            texts.dropDuplicates([KEY]), KEY, "left"
        )
        return locate_in_text(joined_df).drop(TEXT)

    return groups.map(
        locate_in_full_texts, lambda spans: _locate_in_pages(spans, texts)
    )


def span_validation_status() -> Column:
    """Return a located span's status: 'no_text', 'bad_offsets', 'text_differs' or 'valid'."""
    return (
        when(~col("has_text"), "no_text")
        .when(isnull("found_text"), "bad_offsets")
        .when(col("found_text") != col("theme_text"), "text_differs")
        .otherwise("valid")
    )


def clean(spans: DataFrame) -> DataFrame:
    """Clean located spans and add `span_valid` and `relevant`.

    Spans containing an emoji are marked irrelevant. Valid spans have trailing whitespace and
    punctuation (except '!' and '?') trimmed; if there is none, they are extended to include one
    following '!' or '?'. (After a trim the next character is a trimmed one, so no extension
    applies.) Invalid spans keep their text and offsets.
    """
    start, _ = _parse_offsets()
    text = col("theme_text")
    next_char = col("next_char")
    is_valid = col("span_valid")
    needs_trim = expr(f"ascii(right(theme_text, 1)) IN {tuple(map(ord, _TRIM_CHARS))}")
    cleaned_text = (
        when(~is_valid, text)
        .when(needs_trim, rtrim(text, lit(_TRIM_CHARS)))
        .when(next_char.isin(*PRESERVED_PUNCTUATION), concat(text, next_char))
        .otherwise(text)
    )
    existing_relevance = (
        coalesce("relevant", lit(1)) if "relevant" in spans.columns else lit(1)
    )
    relevant = when(has_emoji(text), 0).otherwise(existing_relevance)
    new_end = (start + length(text)).cast(spans.schema[END].dataType)
    return (
        spans.withColumn("span_valid", col("found_text").eqNullSafe(text))
        .withColumns({"relevant": relevant, "theme_text": cleaned_text})
        .withColumn(END, when(is_valid, new_end).otherwise(col(END)))
        .drop("has_text", "found_text", "next_char")
    )
