"""Post-process raw span model output into the final scored table."""

import datetime
import time
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from spanloom.columns import KEY, SCORED_COLUMNS
from spanloom.operators.scoring import ScoringSteps
from spanloom.plans.warehouse import DEFAULT_CHECK_DATE, Warehouse
from spanloom.runtime.scratch import scratch_path
from spanloom.runtime.timing import StepTimer
from spanloom.sources.files import publish
from spanloom.sources.reports import write_report


def write_scored_spans(
    warehouse: Warehouse, steps: ScoringSteps, output_dir: str
) -> DataFrame:
    """Post-process the candidates with `steps` and write `scored_spans` and `report.json`.

    The report records the row count, the number of spans that do not match their comment, and the
    elapsed seconds. If `steps.clock` is set, per-step timings are included under `steps`.
    """
    start_time = time.perf_counter()
    observation = Observation()
    processed = warehouse.finished_hits(steps).observe(
        observation,
        expr("count(*) AS rows_written"),
        expr("count_if(relevant = 1) AS relevant_spans"),
        expr("count_if(NOT span_valid) AS invalid_spans"),
    )
    scored = processed.select("span_id", KEY, "up_id", *SCORED_COLUMNS)
    scored = publish(scored, f"{output_dir}/scored_spans")
    metrics = {**observation.get, "seconds": time.perf_counter() - start_time}
    step_timings = {"steps": steps.clock.laps} if steps.clock else {}
    write_report(warehouse.spark, output_dir, **metrics, **step_timings)
    return scored


def post_process_spans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    check_date: datetime.date | None = DEFAULT_CHECK_DATE,
    skip_models: bool = False,
    time_steps: bool = False,
) -> DataFrame:
    """Filter and clean the candidates, resolve overlaps within and across themes, and classify.

    If `time_steps` is set, the report includes each step's row count and duration.
    """
    warehouse = Warehouse(spark, data_dir)
    timer = StepTimer() if time_steps else None
    steps = replace(warehouse.steps(skip_models), check_date=check_date, clock=timer)
    return write_scored_spans(
        warehouse, steps, output_dir or scratch_path(spark, "post-process")
    )


def post_process_without_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    check_date: datetime.date | None = DEFAULT_CHECK_DATE,
) -> DataFrame:
    """Post-process the candidates without the k-NN model or classifier; the schema is unchanged."""
    return post_process_spans(spark, data_dir, output_dir, check_date, skip_models=True)
