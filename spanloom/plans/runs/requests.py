"""Validate run requests and summarise finished runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr

from spanloom.columns import KEY
from spanloom.operators.notifications import read_states, summarise_states
from spanloom.operators.requests import RUN_COLUMNS, check_requests
from spanloom.plans.operations.storage import shard_states
from spanloom.plans.runs.records import failed_runs_table
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import scratch_path, stage, transient_scratch
from spanloom.runtime.session import overridden
from spanloom.runtime.sizing import repartition_for_compute
from spanloom.sources.stores import AppendTable

# Placeholder data lake root, used when the caller does not provide one.
PLACEHOLDER_LAKE = "s3://lake.invalid"

_FAILURE_STATUSES = ("FAILED", "TIMED_OUT", "ABORTED")

# JSON allows duplicate object keys, but Spark's parser rejects them by default.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def accept_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending requests and apply defaults, keeping rejected ones with their verdict."""
    return check_requests(Warehouse(spark, data_dir).requests).select(
        *RUN_COLUMNS, "verdict"
    )


def run_notifications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lake_root: str = PLACEHOLDER_LAKE,
) -> DataFrame:
    """Build and record one summary per finished run. No notifications are sent.

    Summaries are appended to `run_summaries`. States without a usable payload are quarantined in
    `unusable_states` with their raw text. Returns the union of both tables.
    """
    output_dir = output_dir or scratch_path(spark, "notifications")
    requests = Warehouse(spark, data_dir).requests
    with overridden(spark, _ALLOW_DUPLICATE_KEYS_CONF):
        summaries = stage(
            summarise_states(repartition_for_compute(requests), lake_root), "summaries"
        )
    summary_table = AppendTable(spark, f"{output_dir}/run_summaries", summaries.schema)
    quarantine_table = AppendTable(
        spark,
        f"{output_dir}/unusable_states",
        "request_id bigint, ok boolean, final_state string",
    )

    def read_recorded_runs() -> DataFrame:
        quarantined = quarantine_table.read().drop("final_state")
        return summary_table.read().unionByName(quarantined, allowMissingColumns=True)

    new_summaries = summaries.join(read_recorded_runs(), "request_id", "left_anti")
    if not new_summaries.isEmpty():
        summary_table.write(new_summaries.filter("ok"))
        quarantine_table.write(
            new_summaries.filter("NOT ok").join(requests, "request_id")
        )
    return read_recorded_runs()


def _describe_failed_runs(requests: DataFrame) -> DataFrame:
    """Return each failed run's stop reason and notification email; unverified run IDs are null."""
    failed_requests = requests.filter(col("status").isin(*_FAILURE_STATUSES))
    states = read_states(
        repartition_for_compute(failed_requests), PLACEHOLDER_LAKE
    ).alias("state")
    verdicts = check_requests(requests, _FAILURE_STATUSES).select(
        "request_id", "verdict"
    )
    return (
        failed_requests.alias("request")
        .join(verdicts, "request_id")
        .join(states, "request_id", "left")
        .selectExpr(
            "request_id",
            "status",
            "verdict",
            """CASE WHEN ok THEN state.run_id
                    WHEN verdict = 'accepted' THEN nullif(request.run_id, '') END AS run_id""",
            "request.up_id",
            "notify_email",
            "ecs_exit_code",
            "ecs_stopped_reason",
        )
    )


def _with_progress(runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    file_counts = shard_states(warehouse.stored_files).groupBy("run_id")
    file_counts = file_counts.agg(
        expr("count(*) input_files"), expr("count(problem) unfinished_files")
    )
    comment_counts = warehouse.scored_log.join(runs, "run_id", "left_semi").groupBy(
        "run_id"
    )
    comment_counts = comment_counts.agg(count_distinct(KEY).alias("logged_comments"))
    count_cols = {
        name: expr(f"nvl2(run_id, nvl({name}, 0), null)")
        for name in ("input_files", "unfinished_files", "logged_comments")
    }
    return runs.join(
        file_counts.join(comment_counts, "run_id", "full"), "run_id", "left"
    ).withColumns(count_cols)


def close_failed_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each failed, timed-out or aborted run once, with its email, reason and progress.

    The email, exit code and stop reason are read from any well-formed state, with or without a
    payload. File and logged comment counts are null if the run ID cannot be verified. Returns
    the contents of `failed_runs_table`, which also includes runs that failed while being processed
    under `output_dir`. No notifications are sent.
    """
    warehouse = Warehouse(spark, data_dir)
    table = failed_runs_table(spark, output_dir or scratch_path(spark, "lake"))
    with transient_scratch(spark):
        recorded = table.history().selectExpr(
            "request_id AS closed_request", "run_id AS closed_id"
        )
        is_same_run = expr("request_id = closed_request AND run_id <=> closed_id")
        with overridden(spark, _ALLOW_DUPLICATE_KEYS_CONF):
            failed_runs = _describe_failed_runs(warehouse.requests)
            failed_runs = stage(
                failed_runs.join(recorded, is_same_run, "left_anti"), "stopped-runs"
            )
        table.append(_with_progress(failed_runs, warehouse))
    return table.read()
