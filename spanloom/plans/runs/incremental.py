"""Incremental scoring jobs. Both can be interrupted and resumed at any point.

Starting a second job in an output directory that is already in use raises ClaimError.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    lit,
    localtimestamp,
    pmod,
    xxhash64,
)

from spanloom.columns import KEY, SPAN_SCHEMA, TEXT
from spanloom.models.interfaces import Annotator
from spanloom.operators.requests import accepted_runs
from spanloom.operators.scoring import ScoringSteps, score_comments
from spanloom.operators.selection import (
    EXPORT_CAP,
    Wanted,
    select_as_requested,
    with_text,
)
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import (
    scratch_path,
    stage,
    stage_and_count,
    transient_scratch,
)
from spanloom.runtime.skew import join_skewed
from spanloom.sources.stores import ScoringLedger, SnapshotTable
from spanloom.sources.tables import SCHEMAS

# Number of comments a resumed job scores between progress commits.
COMMENTS_PER_COMMIT = 50_000_000


def _stored_schema(steps: ScoringSteps | None) -> str:
    verdict_fields = ", pattern_check_date string, recommend string, confidence double"
    return f"{SPAN_SCHEMA}, relevant int{verdict_fields if steps else ''}"


def _report_progress(
    runs: DataFrame, requested: DataFrame, pending: DataFrame, path: str
) -> None:
    """Write the number of already scored, new and assigned comments for each request."""
    org_counts = requested.groupBy("up_id").agg(
        expr("count_if(logged) AS already_scored"),
        expr("count_if(NOT logged) AS new_comments"),
    )
    report = (
        runs.select("request_id", "run_id", "up_id")
        .join(org_counts, "up_id", "left")
        .join(
            pending.groupBy("request_id").agg(expr("count(*) AS scored_here")),
            "request_id",
            "left",
        )
        .fillna(0)
    )
    SnapshotTable(runs.sparkSession, path, report.schema).write(report)


def _get_requested_comments(
    warehouse: Warehouse, runs: DataFrame, scored_log: DataFrame
) -> DataFrame:
    """Return the runs' comments with non-null text, their earliest request and a `logged` flag."""
    earliest_requests = runs.groupBy("up_id").agg(
        F.min("request_id").alias("request_id")
    )
    facts = join_skewed(warehouse.facts, earliest_requests, "up_id")
    requested = Wanted.of(facts.select(KEY, "up_id", "request_id"))
    keys_with_text = warehouse.comments.dropna(subset=TEXT).selectExpr(
        KEY, "false AS logged"
    )
    status = (
        requested.narrow(keys_with_text.union(scored_log.selectExpr(KEY, "true")))
        .groupBy(KEY)
        .agg(expr("bool_or(logged) AS logged"), expr("bool_or(NOT logged) AS has_text"))
    )
    return join_skewed(requested.rows.distinct(), status.filter("has_text"), KEY)


def score_new_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    annotator: Annotator | None = None,
    steps: ScoringSteps | None = None,
) -> DataFrame:
    """Score the requested organisations' unscored comments and return all stored spans.

    Each comment is scored once, for the earliest request that includes it. Its spans are appended
    to `spans` and its key to `done`, which supplements the warehouse log, so a rerun scores
    nothing. `report` holds the counts of already scored and new comments per request. Without
    `steps`, only cleaning and within-theme overlap resolution run, and spans have no verdict.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = output_dir or scratch_path(spark, "new-comments")
    spans_schema = f"request_id bigint, {KEY} bigint, {_stored_schema(steps)}"
    ledger = ScoringLedger(spark, output_dir, spans_schema, SCHEMAS["scored_log"])

    with ledger.claimed(), transient_scratch(spark):
        runs = stage(accepted_runs(warehouse.requests), "runs")
        scored_log = warehouse.scored_log.select(KEY).union(ledger.done().select(KEY))
        requested, pending_count = stage_and_count(
            _get_requested_comments(warehouse, runs, scored_log), "asked", "NOT logged"
        )
        pending = (
            requested.filter("NOT logged")
            .groupBy(KEY)
            .agg(expr("min(request_id) request_id"))
        )
        _report_progress(runs, requested, pending, f"{output_dir}/report")
        if pending_count:
            texts = with_text(pending, warehouse.comments)
            scoring_args = annotator or warehouse.annotator(), steps or ScoringSteps()
            now_utc = convert_timezone(None, lit("UTC"), localtimestamp())
            ledger.commit(
                spans=score_comments(texts, *scoring_args, ["request_id", KEY]),
                done=pending.join(runs, "request_id").withColumn("scored_at", now_utc),
            )
    return ledger.spans()


def resume_stopped_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = EXPORT_CAP,
    comments_per_commit: int = COMMENTS_PER_COMMIT,
    annotator: Annotator | None = None,
    steps: ScoringSteps | None = None,
) -> DataFrame:
    """Resume timed-out or aborted runs and return comment and span counts for each.

    Each run's export is rebuilt as of its request time, excluding comments logged under its ID.
    New spans are written to `spans` with their `run_id`, and progress is committed to `done` after
    each batch. A comment pending in several runs is annotated only once. For `steps`, see
    `score_new_comments`.
    """
    warehouse = Warehouse(spark, data_dir)
    task_keys = ["request_id", "run_id", KEY]
    task_schema = f"request_id bigint, run_id string, {KEY} bigint"
    ledger = ScoringLedger(
        spark,
        output_dir or scratch_path(spark, "resumed-runs"),
        spans_schema=f"{task_schema}, {_stored_schema(steps)}",
        done_schema=task_schema,
    )

    stopped_runs = warehouse.requests.filter(
        "status IN ('TIMED_OUT', 'ABORTED') AND run_id != '' AND up_id > 0"
    ).select("request_id", "run_id", "up_id", "requested_at")
    scored = warehouse.scored_log.join(stopped_runs, "run_id", "left_semi").select(
        "run_id", KEY
    )
    with ledger.claimed():
        run_comments, pending_count = stage_and_count(
            select_as_requested(warehouse.comments, warehouse.facts, stopped_runs, cap)
            .join(stopped_runs.select("request_id", "run_id"), "request_id")
            .select(*task_keys)
            .distinct()
            .join(
                scored.distinct().withColumn("reached", lit(True)),
                ["run_id", KEY],
                "left",
            )
            .join(ledger.done().withColumn("committed", lit(True)), task_keys, "left")
            .fillna(False)
            .withColumn("waiting", expr("NOT (reached OR committed)")),
            "due-comments",
            "waiting",
        )

        num_batches = math.ceil(pending_count / comments_per_commit)
        for batch_id in range(num_batches):
            batch = run_comments.filter(
                col("waiting") & (pmod(xxhash64(KEY), num_batches) == batch_id)
            )
            with transient_scratch(spark):
                texts = with_text(batch.select(KEY).distinct(), warehouse.comments)
                spans = score_comments(
                    texts, annotator or warehouse.annotator(), steps or ScoringSteps()
                )
                ledger.commit(join_skewed(batch, spans, KEY), done=batch)

    comment_counts = run_comments.groupBy("request_id").agg(
        expr("count(*) AS due_comments"),
        expr("count_if(reached) AS done_comments"),
        expr("count_if(NOT reached) AS resumed_comments"),
    )
    span_counts = ledger.spans().groupBy("request_id")
    span_counts = span_counts.agg(
        expr("count(*) spans"), expr("sum(relevant) relevant_spans")
    )
    return (
        stopped_runs.select("request_id", "run_id")
        .join(comment_counts, "request_id", "left")
        .join(span_counts, "request_id", "left")
        .fillna(0)
    )
