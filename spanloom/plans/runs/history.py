"""Look up the scoring history of comments in pending requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spanloom.columns import KEY
from spanloom.operators.requests import accepted_runs
from spanloom.operators.selection import Wanted
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.skew import join_skewed


def with_scoring_history(requested: Wanted, scored_log: DataFrame) -> DataFrame:
    """Add `scoring_runs`, `last_run_id` and `last_scored_at` to each requested row.

    The log is filtered during the scan, so shuffle size scales with the request, not the log.
    """
    entries = (
        requested.narrow(scored_log)
        .groupBy(KEY, "run_id")
        .agg(F.max("scored_at").alias("at"))
    )
    histories = entries.groupBy(KEY).agg(
        expr("count(*) AS runs"), expr("max(struct(at, run_id)) AS latest")
    )
    return join_skewed(requested.rows, histories, KEY, "left").selectExpr(
        *requested.rows.columns,
        "nvl(runs, 0) AS scoring_runs",
        "latest.run_id AS last_run_id",
        "latest.at AS last_scored_at",
    )


def requested_comment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring run count and latest run for each comment of a requested organisation.

    A batch of requests can cover any number of comments, so the log is always prefiltered with a
    Bloom filter. Unscored comments have 0 runs. Timestamp ties are broken by the highest run ID.
    """
    warehouse = Warehouse(spark, data_dir)
    organisations = accepted_runs(warehouse.requests).select("up_id").distinct()
    org_facts = join_skewed(warehouse.facts, organisations, "up_id", "left_semi")
    requested = Wanted.of(org_facts.select("up_id", KEY).distinct(), max_exact_keys=0)
    return with_scoring_history(requested, warehouse.scored_log)
