"""Reports built from an object store listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, regexp_extract, when

from spanloom.functions import paths
from spanloom.operators.ranking import running_totals
from spanloom.plans.warehouse import Warehouse
from spanloom.sources.listing import InputListing

_RAW_FOLDER = r"^s3://[^/]+/raw/run_date=[^/]+/run_id=([^/]+)/"
_SHARD_FOLDER = r"^s3://[^/]+/scored/run_id=[^/]+/shard=[^/]+/"


def classify_input_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored path into its components and classify whether and how it can be read."""
    path = col("file_path")
    return Warehouse(spark, data_dir).stored_files.select(
        path,
        paths.bucket(path).alias("bucket"),
        paths.object_key(path).alias("object_key"),
        paths.parent_prefix(path).alias("parent_prefix"),
        paths.extension(path).alias("extension"),
        paths.classify_path_column(path).alias("kind"),
    )


def _run_inputs(stored_files: DataFrame) -> DataFrame:
    """Assign shard indexes to each raw folder's inputs.

    A folder containing only non-input files yields a single row with a null path and shard.
    """
    path = col("file_path")
    files = (
        stored_files.filter(path.rlike(_RAW_FOLDER))
        .groupBy(
            regexp_extract(path, _RAW_FOLDER, 0).alias("run_prefix"),
            when(paths.ends_with_any(path, paths.LISTED_EXTENSIONS), path).alias(
                "file_path"
            ),
        )
        .agg(F.max("size_bytes").alias("input_bytes"))
        .withColumn("inputs", expr("int(file_path IS NOT NULL)"))
    )
    return (
        running_totals(files, ["run_prefix"], ["file_path"], "inputs")
        .filter("inputs = 1 OR inputs_total = 0")
        .select(
            "run_prefix",
            regexp_extract("run_prefix", _RAW_FOLDER, 1).alias("run_id"),
            "file_path",
            expr("if(inputs = 1, int(inputs_before), null) AS shard"),
            expr("inputs_total AS input_count"),
            "input_bytes",
        )
    )


def list_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input files under each run's raw folder with their shard indexes."""
    return _run_inputs(Warehouse(spark, data_dir).stored_files).drop("input_bytes")


def list_folder_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the input files currently under `folder` with their shard indexes."""
    listing = InputListing(spark, folder)
    return listing.table().withColumn("input_count", lit(len(listing)).cast("bigint"))


def shard_states(stored_files: DataFrame) -> DataFrame:
    """List each run input with its output status in `problem`: 'missing', 'empty' or null."""
    path = col("file_path")
    outputs = (
        stored_files.filter(
            path.rlike(_SHARD_FOLDER) & paths.ends_with_any(path, (".parquet",))
        )
        .groupBy(regexp_extract(path, _SHARD_FOLDER, 0).alias("shard_folder"))
        .agg(F.max("size_bytes").alias("output_bytes"))
    )
    shard_folder = format_string(
        "s3://%s/scored/run_id=%s/shard=%d/", paths.bucket(path), "run_id", "shard"
    )
    return (
        _run_inputs(stored_files)
        .dropna(subset="file_path")
        .withColumn("shard_folder", shard_folder)
        .join(outputs, "shard_folder", "left")
        .selectExpr(
            "file_path",
            "run_id",
            "shard",
            "if(output_bytes > 0, null, nvl2(output_bytes, 'empty', 'missing')) AS problem",
            "input_bytes",
        )
    )


def unfinished_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inputs whose scored output is missing or empty, so only those are reprocessed."""
    return shard_states(Warehouse(spark, data_dir).stored_files).dropna(
        subset="problem"
    )
