"""Process uncapped requests so that each comment is scored once and owned by one run (its holder).

Each request reports how many of the organisation's comments were new and which run folders
contain the rest. Jobs on the same data lake run serially and can be interrupted at any point.
"""

import datetime
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from spanloom.columns import KEY, TEXT
from spanloom.models.interfaces import Annotator
from spanloom.operators.scoring import ScoringSteps, score_comments
from spanloom.operators.selection import Wanted, with_text
from spanloom.plans.runs.exports import claimed_batch, claimed_run, reserve_ids
from spanloom.plans.runs.records import (
    RunLedger,
    close_runs,
    closed_on_failure,
    log_turn,
    own_log,
)
from spanloom.plans.warehouse import DEFAULT_CHECK_DATE, Warehouse
from spanloom.runtime.scratch import scratch_path, stage_and_count, transient_scratch
from spanloom.runtime.skew import join_skewed
from spanloom.sources.journals import Journal
from spanloom.sources.run_folders import RunFolders

_HOLDER_COLUMNS = ("holder_run_id", "holder_request_id")
_COUNT_COLUMNS = ("comments", "rows_written", "relevant_rows")
_HOLDINGS_SCHEMA = (
    "request_id bigint, run_id string, email string, source string, holder_run_id string, "
    "holder_request_id bigint, holder_folder string, comments bigint, rows_written bigint, "
    "relevant_rows bigint"
)


def holdings_table(spark: SparkSession, root: str) -> Journal:
    """Return the table mapping each run under `root` to its comments' folders and counts."""
    return Journal(
        spark, f"{root}/holdings", _HOLDINGS_SCHEMA, "run_id", "source", "holder_folder"
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _get_requested_comments(facts: DataFrame, runs: DataFrame) -> Wanted:
    """Return the runs' distinct comments per organisation, with the earliest request as `asker`."""
    earliest_requests = runs.groupBy("up_id").agg(F.min("request_id").alias("asker"))
    return Wanted.of(
        join_skewed(facts, earliest_requests, "up_id")
        .select(KEY, "up_id", "asker")
        .distinct()
    )


def _holders(
    warehouse: Warehouse, runs: DataFrame, requested: Wanted, root: str
) -> DataFrame:
    """Resolve the holder of each comment with non-null text and flag unscored ones as `due`.

    Comments scored by an earlier attempt of one of `runs` stay assigned to it and are not due.
    """
    lake_log = own_log(warehouse.spark, root).join(runs, "run_id", "left")
    comment_status = _union_all(
        warehouse.comments.dropna(subset=TEXT).selectExpr(KEY, "true AS has_text"),
        warehouse.scored_log.selectExpr(KEY, "struct(scored_at, run_id) AS logged"),
        lake_log.selectExpr(KEY, "struct(run_id, request_id) AS served"),
    )
    return (
        _union_all(requested.rows.drop("up_id"), requested.narrow(comment_status))
        .groupBy(KEY)
        .agg(
            F.min("asker").alias("asker"),
            *(F.max(c).alias(c) for c in comment_status.drop(KEY).columns),
        )
        .filter("has_text AND asker IS NOT NULL")
        .selectExpr(
            KEY,
            "nvl(logged.run_id, nvl2(served.request_id, null, served.run_id)) AS holder_run_id",
            "nvl2(logged, null, nvl2(served, served.request_id, asker)) AS holder_request_id",
            "logged IS NULL AND served IS NULL AS due",
        )
    )


def _count_holdings(
    assignments: DataFrame, spans: DataFrame, runs: DataFrame, root: str
) -> DataFrame:
    """Aggregate counts by request and holder.

    Comments are counted once per organisation, regardless of how many requests it has.
    """
    org_counts = assignments.groupBy("up_id", *_HOLDER_COLUMNS).agg(
        count("*").alias("comments")
    )
    self_holder_exprs = ("request_id", "request_id AS holder_request_id")
    partial_counts = _union_all(
        org_counts.join(runs, "up_id").select(
            "request_id", *_HOLDER_COLUMNS, "comments"
        ),
        spans.selectExpr(
            *self_holder_exprs, "1 AS rows_written", "relevant AS relevant_rows"
        ),
        runs.selectExpr(*self_holder_exprs),
    )
    source_expr = """CASE WHEN holder_request_id IS NULL THEN 'log'
                     WHEN holder_request_id = request_id THEN 'new' ELSE 'earlier_request' END"""
    holder_folder = RunFolders.scored(runs.sparkSession, root).folder()
    return (
        partial_counts.groupBy("request_id", *_HOLDER_COLUMNS)
        .agg(*(expr(f"nvl(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS))
        .join(
            runs.selectExpr(self_holder_exprs[1], "run_id"), "holder_request_id", "left"
        )
        .withColumn("run_id", coalesce("holder_run_id", "run_id"))
        .withColumns({"source": expr(source_expr), "holder_folder": holder_folder})
        .drop("run_id")
        .join(runs, "request_id")
    )


def _serve_requests(
    warehouse: Warehouse,
    runs: DataFrame,
    root: str,
    annotator: Annotator,
    steps: ScoringSteps,
) -> DataFrame:
    spark = warehouse.spark
    ledger = RunLedger(spark, root)
    with closed_on_failure(runs, root), log_turn(spark, root), transient_scratch(spark):
        reserve_ids(runs, root)
        requested = _get_requested_comments(warehouse.facts, runs)
        holders, pending_count = stage_and_count(
            _holders(warehouse, runs, requested, root), "holders", "due"
        )
        if pending_count:
            pending = holders.filter("due").selectExpr(
                "holder_request_id AS request_id", KEY
            )
            texts = with_text(pending, warehouse.comments)
            spans = score_comments(texts, annotator, steps, pending.columns)
            ledger.commit(
                spans.join(runs, "request_id"), done=pending.join(runs, "request_id")
            )
        ledger.deliver()

        holdings = _count_holdings(
            requested.rows.join(holders, KEY), ledger.spans_of(runs), runs, root
        )
        holdings = holdings_table(spark, root).append(holdings)
        totals = holdings.groupBy("request_id").agg(
            expr("sum(rows_written) AS rows_written"),
            expr("sum(relevant_rows) AS relevant_spans"),
            expr("sum(if(source = 'new', 0, comments)) AS already_scored"),
            expr("sum(if(source = 'new', comments, 0)) AS new_comments"),
        )
        close_runs(runs.join(totals, "request_id"), root, "SUCCEEDED")
    return holdings


def serve_requests_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    check_date: datetime.date | None = DEFAULT_CHECK_DATE,
) -> DataFrame:
    """Process accepted requests as if sequentially and return one row per request and holder.

    A logged comment belongs to the run that last scored it (`source` is 'log'). Other comments go
    through all scoring steps for the first request that includes them: `source` is 'new' for that
    request and 'earlier_request' for later ones. Every request has a 'new' row, even if its counts
    are zero. The job is idempotent: a rerun scores nothing and returns the same rows. The rows are
    stored in `holdings_table` with each holder's folder.
    """
    warehouse = Warehouse(spark, data_dir)
    root = output_dir or scratch_path(spark, "lake")
    with claimed_batch(warehouse, root) as runs:
        steps = replace(warehouse.steps(), check_date=check_date)
        holdings = _serve_requests(warehouse, runs, root, warehouse.annotator(), steps)
    return holdings.select("request_id", "source", *_HOLDER_COLUMNS, *_COUNT_COLUMNS)


def serve_request_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    up_id: int | str,
    run_date: datetime.date | str | None = None,
    run_id: str | None = None,
    *,
    annotator: Annotator | None = None,
    steps: ScoringSteps | None = None,
    email: str | None = None,
) -> DataFrame:
    """Process one request as in `serve_requests_once` and return its `holdings_table` rows.

    `email` is recorded but nothing is sent. Raises ValueError before writing anything if the
    request is invalid or the run ID belongs to another organisation or date.
    """
    warehouse = Warehouse(spark, data_dir)
    with claimed_run(spark, output_dir, up_id, run_date, run_id, email) as run:
        annotator, steps = (
            annotator or warehouse.annotator(),
            steps or warehouse.steps(),
        )
        return _serve_requests(warehouse, run, output_dir, annotator, steps)
