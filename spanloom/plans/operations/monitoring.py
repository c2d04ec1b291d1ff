"""Alerting metrics for source data quality, failed and missed runs, and the scoring backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lead,
    to_date,
)

from spanloom.columns import KEY, TEXT
from spanloom.functions.text import is_blank
from spanloom.operators.ranking import exact_median
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import stage
from spanloom.runtime.skew import join_skewed

LATE_LOAD_HOURS = 168
SLOW_RUN_HOURS = 4
MISSED_RUN_DAYS = 30


def _seconds_between(start_col: str, end_col: str) -> Column:
    return expr(f"double(cast({end_col} - {start_col} AS decimal(24, 6)))")


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that make an export drop, duplicate or misorder comments."""
    warehouse = Warehouse(spark, data_dir)
    comment_stats = warehouse.comments.groupBy(KEY).agg(
        count("*").alias("copies"),
        bool_or(isnull(TEXT)).alias("no_text"),
        bool_or(is_blank(TEXT)).alias("blank"),
    )
    fact_stats = (
        warehouse.facts.groupBy(KEY, "up_id")
        .agg(
            expr("count(*) AS facts"),
            expr("count_if(posted_date IS NULL) AS undated"),
            expr("count_if(posted_date > loaded_at) AS postdated"),
            expr(
                f"count_if(loaded_at - posted_date > INTERVAL {LATE_LOAD_HOURS} HOURS) AS late"
            ),
        )
        .groupBy(KEY)
        .agg(
            expr("count(*) AS organisations"),
            expr("max(facts) AS facts"),
            *(F.sum(name).alias(name) for name in ("undated", "postdated", "late")),
        )
    )
    checks = {
        "repeated_comment": "count_if(copies > 1)",
        "null_text": "count_if(no_text)",
        "blank_text": "count_if(blank)",
        "comment_without_fact": "count_if(facts IS NULL)",
        "fact_without_comment": "count_if(copies IS NULL)",
        "several_facts": "count_if(facts > 1)",
        "several_organisations": "count_if(organisations > 1)",
        "null_posted_date": "sum(undated)",
        "posted_after_load": "sum(postdated)",
        "loaded_late": "sum(late)",
    }
    return (
        comment_stats.join(fact_stats, KEY, "full")
        .agg(*(expr(check_expr).alias(name) for name, check_expr in checks.items()))
        .fillna(0)
        .unpivot([], list(checks), "check_name", "faults")
    )


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored, pending and repeatedly scored comments for each organisation."""
    warehouse = Warehouse(spark, data_dir)
    run_counts = warehouse.scored_log.groupBy(KEY).agg(
        count_distinct("run_id").alias("runs")
    )
    scorable_keys = warehouse.comments.dropna(subset=TEXT).select(KEY).distinct()
    comments = warehouse.facts.groupBy("up_id", KEY).agg(
        expr("date(min(posted_date)) AS posted")
    )
    return (
        join_skewed(
            comments, scorable_keys.join(run_counts, KEY, "left").fillna(0), KEY, "left"
        )
        .groupBy("up_id")
        .agg(
            expr("count(runs) AS comments"),
            expr("count_if(runs > 0) AS already_scored"),
            expr("count_if(runs = 0) AS to_score"),
            expr("count_if(runs > 1) AS scored_repeatedly"),
            expr("min(posted) FILTER (WHERE runs = 0) AS oldest_waiting"),
        )
    )


def scoring_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency between loading and scoring comments for each organisation."""
    warehouse = Warehouse(spark, data_dir)
    join_keys = ["up_id", KEY]
    arrivals = warehouse.facts.groupBy(*join_keys).agg(
        F.min("loaded_at").alias("arrival")
    )
    scoring_events = warehouse.scored_log.select(*join_keys, "scored_at")
    delays = stage(
        join_skewed(scoring_events, arrivals, join_keys)
        .filter("scored_at >= arrival")
        .groupBy(*join_keys)
        .agg((F.min(_seconds_between("arrival", "scored_at")) / 3600).alias("hours"))
        .drop(KEY),
        "delays",
    )
    stats = delays.groupBy("up_id").agg(
        expr("count(*) scored"), expr("max(hours) max_hours")
    )
    return (
        arrivals.groupBy("up_id")
        .agg(count("*").alias("comments"))
        .join(stats, "up_id", "left")
        .join(exact_median(delays, ["up_id"], "hours"), "up_id", "left")
        .selectExpr(
            "up_id",
            "comments",
            "coalesce(scored, 0) AS scored_comments",
            "median AS median_hours",
            "max_hours",
        )
    )


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of runs, failures and slow runs, including days with no runs."""
    runs = (
        Warehouse(spark, data_dir)
        .requests.filter("status != 'QUEUED'")
        .withColumn("day", to_date("requested_at"))
        .withColumn("seconds", _seconds_between("requested_at", "finished_at"))
    )
    daily_counts = runs.groupBy("day").agg(
        expr("count(*) AS runs"),
        expr("count_if(status = 'SUCCEEDED') AS succeeded"),
        expr("count_if(status IN ('FAILED', 'TIMED_OUT', 'ABORTED')) AS failed"),
        expr(f"count_if(seconds > {SLOW_RUN_HOURS * 3600}) AS slow_runs"),
    )
    medians = exact_median(
        runs.filter("status = 'SUCCEEDED' AND seconds >= 0"), ["day"], "seconds"
    )
    date_spine = runs.selectExpr("explode(sequence(min(day), max(day))) AS day")
    return (
        date_spine.join(daily_counts, "day", "left")
        .fillna(0)
        .join(medians.toDF("day", "median_seconds"), "day", "left")
    )


def missed_run_gaps(
    spark: SparkSession, data_dir: str, min_days: int = MISSED_RUN_DAYS
) -> DataFrame:
    """Find gaps of over `min_days` with no successful run and count the comments loaded in each."""
    warehouse = Warehouse(spark, data_dir)
    latest_request_date = warehouse.requests.selectExpr(
        "date(max(requested_at))"
    ).scalar()
    next_run = lead("gap_start").over(Window.partitionBy("up_id").orderBy("gap_start"))
    gaps = stage(
        warehouse.requests.filter("status = 'SUCCEEDED' AND up_id > 0")
        .selectExpr("up_id", "date(requested_at) AS gap_start")
        .distinct()
        .withColumn("next_run", next_run)
        .withColumn("gap_end", coalesce("next_run", latest_request_date))
        .selectExpr(
            "up_id",
            "gap_start",
            "gap_end",
            "datediff(gap_end, gap_start) AS gap_days",
            "next_run IS NULL AS still_open",
        )
        .filter(col("gap_days") > min_days),
        "gaps",
    )
    gap_months = "explode(sequence(trunc(gap_start, 'MM'), trunc(gap_end, 'MM'), INTERVAL 1 MONTH))"
    loaded_counts = (
        warehouse.facts.withColumn("month", expr("trunc(date(loaded_at), 'MM')"))
        .join(gaps.withColumn("month", expr(gap_months)), ["up_id", "month"])
        .filter("date(loaded_at) > gap_start AND date(loaded_at) <= gap_end")
        .groupBy("up_id", "gap_start")
        .agg(count_distinct(KEY).alias("comments_loaded"))
    )
    return gaps.join(loaded_counts, ["up_id", "gap_start"], "left").fillna(0)
