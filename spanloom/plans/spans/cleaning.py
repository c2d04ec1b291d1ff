"""Filter, validate and clean the stored candidate spans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    sort_array,
    struct,
)

from spanloom.columns import END, END_TOKEN, HIT_COLUMNS, KEY, START, START_TOKEN
from spanloom.operators.cleaning import clean, locate_spans, span_validation_status
from spanloom.operators.groups import SpanGroups
from spanloom.operators.tokens import realign_tokens
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import scratch_path, stage
from spanloom.sources.files import write_file


def _located_candidates(warehouse: Warehouse) -> DataFrame:
    return locate_spans(
        SpanGroups.split(warehouse.candidates), warehouse.comments
    ).rows()


def filter_span_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the candidates that meet their theme's threshold and are not on the exclusion list."""
    return Warehouse(spark, data_dir).hits().select(*HIT_COLUMNS)


def validate_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each candidate against its comment, also writing invalid ones to `faulty_spans`."""
    results = _located_candidates(Warehouse(spark, data_dir)).withColumn(
        "verdict", span_validation_status()
    )
    invalid_details = expr(
        f"if(verdict != 'valid', struct(theme, theme_text, {START}, {END}), null)"
    )
    results = stage(
        results.select(
            "span_id",
            KEY,
            "verdict",
            expr("if(verdict = 'text_differs', found_text, null) AS found_text"),
            invalid_details.alias("faulty"),
        ),
        "verdicts",
    )
    output_dir = output_dir or scratch_path(spark, "validation")
    invalid_spans = (
        results.filter("verdict != 'valid'").select("*", "faulty.*").drop("faulty")
    )
    write_file(invalid_spans, f"{output_dir}/faulty_spans")
    return results.drop("faulty")


def clean_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark emoji spans irrelevant, trim trailing punctuation and include a following '!' or '?'."""
    return clean(_located_candidates(Warehouse(spark, data_dir))).select(
        "span_id",
        "theme_text",
        START,
        END,
        START_TOKEN,
        END_TOKEN,
        "span_valid",
        "relevant",
    )


def realign_token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute valid spans' token offsets, which become stale when cleaning moves a boundary."""
    warehouse = Warehouse(spark, data_dir)
    valid_spans = clean(_located_candidates(warehouse)).filter("span_valid")
    realigned = realign_tokens(valid_spans, warehouse.texts())
    return realigned.select("span_id", "start_token", "end_token", "stale")


def nest_hits_by_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each comment's hits into an array in model order, for use in annotation tools.

    The output is one array per comment, so a comment's hits must fit in a single row.
    """
    warehouse = Warehouse(spark, data_dir)
    span = struct("span_id", "theme", "theme_text", START, END)
    sorted_spans = sort_array(collect_list(struct("theme_ord", span.alias("span"))))[
        "span"
    ]
    nested_hits = warehouse.hits().groupBy(KEY).agg(sorted_spans.alias("spans"))
    return (
        warehouse.comments.dropDuplicates([KEY])
        .join(nested_hits, KEY, "left")
        .withColumn("spans", coalesce("spans", array()))
    )
