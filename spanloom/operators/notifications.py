"""Build a run's completion summary from its final workflow state, whose JSON schema varies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    nullif,
    struct,
    to_json,
    try_variant_get,
    when,
)

from spanloom.functions.json_values import (
    coalesce_json_paths,
    json_integer,
    json_string,
    parse_json_strict,
)


def read_states(requests: DataFrame, lake_root: str) -> DataFrame:
    """Return `request_id`, `ok` and the summary fields present in each `final_state`.

    A state is `ok` if its export payload has all required fields with the expected types.
    """
    container = coalesce_json_paths("task", "$.Containers[0]", "$.containers[0]")
    parsed_states = (
        requests.dropna(subset="final_state")
        .select("request_id", parse_json_strict(col("final_state")).alias("state"))
        .withColumns(
            {
                "payload": coalesce_json_paths(
                    "state", "$.export", "$.Export.Payload", "$.Payload"
                ),
                "email": coalesce_json_paths("state", "$.email", "$.Email"),
                "compute": coalesce_json_paths("state", "$.ecs", "$.Ecs"),
            }
        )
        .withColumn("task", coalesce_json_paths("compute", "$.Tasks[0]", "$.tasks[0]"))
        .withColumn("container", container)
    )

    def get_field(column: str, name: str):
        return try_variant_get(column, f"$.{name}", "variant")

    run_id = json_string(get_field("payload", "run_id"))
    required_fields = {
        "run_id": run_id,
        "run_date": json_string(get_field("payload", "run_date")),
        "up_id": json_integer(get_field("payload", "up_id")),
        "raw_prefix": json_string(get_field("payload", "s3_prefix")),
    }
    fields = {
        **required_fields,
        "scored_prefix": concat(lit(f"{lake_root}/scored/run_id="), run_id, lit("/")),
        "notify_email": nullif(json_string(col("email")), lit("")),
        "ecs_exit_code": json_integer(get_field("container", "ExitCode"), "int"),
        "ecs_stopped_reason": nullif(
            json_string(get_field("container", "Reason")), lit("")
        ),
    }
    is_valid = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_fields))
    return parsed_states.withColumns(fields).select(
        "request_id", is_valid.alias("ok"), *fields
    )


def summarise_states(requests: DataFrame, lake_root: str) -> DataFrame:
    """Extend `read_states` with a JSON `message`. The fields and message are null unless `ok`."""
    states = read_states(requests, lake_root)
    fields = states.drop("request_id", "ok").columns
    message = to_json(struct(*fields), {"ignoreNullFields": "true"})
    masked_states = states.withColumns(
        {name: when(col("ok"), col(name)) for name in fields}
    )
    return masked_states.withColumn("message", when(col("ok"), message))
