"""Row counts and durations for each step of a job."""

import logging
import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from spanloom.runtime.scratch import stage

logger = logging.getLogger(__name__)


class StepTimer:
    """Records `step`, `spans`, `relevant_spans` and `seconds` for each timed step.

    Spark pipelines steps into a single pass, so they cannot be timed individually. Each timed step
    is therefore materialized, which slows the job down somewhat but does not change its output.
    """

    def __init__(self):
        self.laps: list[dict] = []
        self.start()

    def start(self) -> None:
        self._since = time.perf_counter()

    def lap(self, step: str, spans: DataFrame) -> DataFrame:
        """Materialize `spans` and record the time since the last `lap` or `start` under `step`."""
        obs = Observation()
        predicate = "relevant = 1" if "relevant" in spans.columns else "true"
        counts = expr("count(*) AS spans"), expr(
            f"count_if({predicate}) AS relevant_spans"
        )
        spans = stage(spans.observe(obs, *counts), "timed-step")
        self.laps.append(
            {"step": step, **obs.get, "seconds": time.perf_counter() - self._since}
        )
        logger.info("%(step)s: %(spans)d spans in %(seconds).2f s", self.laps[-1])
        self.start()
        return spans
