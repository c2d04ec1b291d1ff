"""Reports for maintaining the exclusion list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_distinct, lower

from spanloom.columns import KEY
from spanloom.operators.hits import parse_exclusions, filter_by_threshold
from spanloom.operators.labels import confirm_spans, in_labelled_comments
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.sizing import broadcast_if_small


def exclusion_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many spans each exclusion removes, and which entries are unused or duplicated."""
    warehouse = Warehouse(spark, data_dir)
    entries = parse_exclusions(warehouse.exclusions)
    removed_counts = (
        filter_by_threshold(warehouse.candidates, warehouse.themes)
        .withColumn("entry", lower("theme_text"))
        .join(broadcast_if_small(entries), "entry", "left_semi")
        .groupBy("entry")
        .agg(
            count("*").alias("removed_spans"),
            count_distinct(KEY).alias("comments"),
            count_distinct("theme").alias("themes"),
        )
    )
    entry_counts = entries.groupBy("entry").agg(count("*").alias("list_lines"))
    return entry_counts.join(removed_counts, "entry", "left").fillna(0)


def exclusion_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new exclusions: hit texts that occur in labelled comments but never match a label."""
    warehouse = Warehouse(spark, data_dir)
    hits = (
        warehouse.hits()
        .filter("theme_text != ''")
        .withColumn("entry", lower("theme_text"))
    )
    never_confirmed = (
        confirm_spans(
            in_labelled_comments(hits, warehouse.labels), warehouse.labels, [KEY]
        )
        .groupBy("entry")
        .agg(
            count_distinct(KEY).alias("reviewed_comments"),
            bool_or("confirmed").alias("ever"),
        )
        .filter("NOT ever")
        .drop("ever")
    )
    return never_confirmed.join(
        hits.groupBy("entry").agg(count("*").alias("all_hits")), "entry"
    )
