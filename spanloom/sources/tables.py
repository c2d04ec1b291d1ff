"""Schemas and readers for the jobs' input tables.

A `data_dir` is a folder containing `<name>.parquet` for each table, as a file or a folder. It may
also be `catalog:<database>` for catalog tables, or just `catalog:` for tables in the current
database and temporary views.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanloom.runtime.filesystem import exists

_CATALOG_PREFIX = "catalog:"

_SPAN_FIELDS = (
    "theme_text string, theme_start_char int, theme_end_char int, "
    "theme_start_token int, theme_end_token int"
)

SCHEMAS = {
    "cleaned_comments": "comment_unique_key bigint, cleaned_comment string",
    "comment_facts": (
        "comment_unique_key bigint, up_id bigint, posted_date timestamp_ntz, "
        "loaded_at timestamp_ntz"
    ),
    "span_candidates": (
        f"span_id bigint, comment_unique_key bigint, up_id bigint, theme string, {_SPAN_FIELDS}, "
        "score float, scored_at timestamp_ntz"
    ),
    "retrained_outputs": (
        "output_id bigint, comment_unique_key bigint, theme string, "
        f"spans array<struct<{_SPAN_FIELDS}>>, scores array<float>, scored_at timestamp_ntz"
    ),
    "labelled_spans": (
        "label_id bigint, comment_unique_key bigint, fold string, theme string, "
        "theme_text string, theme_start_char int, theme_end_char int, recommend string"
    ),
    "run_requests": (
        "request_id bigint, requested_at timestamp_ntz, run_id string, run_date date, "
        "up_id bigint, status string, finished_at timestamp_ntz, final_state string"
    ),
    "scored_log": "comment_unique_key bigint, run_id string, up_id bigint, scored_at timestamp_ntz",
    "stored_files": (
        "file_path string, size_bytes bigint, modified_at timestamp_ntz, file_text string"
    ),
    "theme_models": "theme string, theme_ord int, model_uri string, threshold double",
    "exclusion_lines": "line_text string",
    "model_words": (
        "word string, theme_weights array<struct<theme string, weight double>>, "
        "category_weights array<double>, embedding array<float>"
    ),
    "theme_neighbours": "ref_id bigint, embedding array<float>, label string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _catalog_name(data_dir: str, name: str) -> str:
    return f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{name}".lstrip(".")


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    if data_dir.startswith(_CATALOG_PREFIX):
        return spark.catalog.tableExists(_catalog_name(data_dir, name))
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema in `SCHEMAS`."""
    if data_dir.startswith(_CATALOG_PREFIX):
        return spark.table(_catalog_name(data_dir, name)).to(
            StructType.fromDDL(SCHEMAS[name])
        )
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table that exists in `data_dir` as a temporary view of the same name."""
    for name in SCHEMAS:
        if data_dir != _CATALOG_PREFIX and table_exists(spark, data_dir, name):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
