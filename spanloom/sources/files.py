"""Read and write Parquet and CSV files, selecting the format by file extension.

CSV files are UTF-8 with a header and RFC 4180 quoting. Output from `write_file` round-trips
losslessly: an empty field is null, a quoted empty field is an empty string, and nothing is trimmed.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    regexp_replace,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from spanloom.columns import ROW_ID
from spanloom.functions.paths import UNSUPPORTED, classify_path
from spanloom.runtime import filesystem
from spanloom.sources.csv_records import CsvOptions, CsvRecords, parse_csv
from spanloom.sources.named_files import HIDING_MARKS, NamedFiles, file_uri

_PARQUET_NAMES = "*.{[pP][aA][rR][qQ][uU][eE][tT],[pP][qQ]}"
_CSV_NAMES = "*.[cC][sS][vV]"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _csv_reader(reader: DataFrameReader) -> DataFrameReader:
    # Spark reads a quoted empty field as null unless `nullValue` is a string that never occurs, and
    # normalises line breaks inside fields unless `lineSep` is set.
    lossless_options = {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
    }
    return reader.options(**_CSV_DIALECT, **lossless_options, mode="FAILFAST")


def output_format(path: str) -> str:
    """Return 'csv' or 'parquet' for an output path; paths without an extension use Parquet."""
    path_type = classify_path(path)
    if path_type not in ("csv", "parquet", "prefix"):
        raise ValueError(
            f"Cannot write {path}: the ending must be .parquet, .pq or .csv"
        )
    return "csv" if path_type == "csv" else "parquet"


def write_file(
    df: DataFrame, path: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> int:
    """Write `df` as part files in the folder `path` and return the number of rows written.

    If `replace` is set, existing output at that path is overwritten. A path that contains anything
    other than Spark output files is never overwritten.
    """
    spark = df.sparkSession
    file_format = output_format(path)
    names = (
        entry.rpartition("/")[2] for entry in filesystem.glob_paths(spark, f"{path}/*")
    )
    is_spark_output = all(
        name.startswith(("part-", "_SUCCESS", "_temporary")) for name in names
    )
    replace = replace and is_spark_output and filesystem.is_folder(spark, path)

    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.format(file_format)
    if file_format == "csv":
        writer = writer.options(**_CSV_DIALECT, lineSep="\n")
    else:
        # Each text is repeated for all of its spans, and Snappy compresses such repeats less well.
        writer = writer.option("compression", "zstd")
    mode = "overwrite" if replace else "errorifexists"
    writer.save(path, mode=mode, partitionBy=list(partition_by) or None)
    return observation.get["rows"]


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_file` with an explicit schema."""
    reader = spark.read.schema(schema)
    return (
        _csv_reader(reader).csv(path)
        if output_format(path) == "csv"
        else reader.parquet(path)
    )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a job's result to a new folder and return a DataFrame that reads from it."""
    write_file(df, path)
    return read_written(df.sparkSession, path, df.schema)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def empty_input_table(
    spark: SparkSession, schema: StructType | str | None
) -> DataFrame:
    """Return an empty input DataFrame with the columns of `schema`, if any, and `ROW_ID`."""
    df = empty_table(spark, schema or StructType())
    return df.withColumn(ROW_ID, lit(None).cast("struct<file string, row bigint>"))


def read_parquet_with_row_id(
    reader: DataFrameReader,
    paths: Sequence[str],
    file_col: Column,
    schema: StructType | str | None,
) -> DataFrame:
    """Read Parquet with `schema` or schema merging, adding `ROW_ID` as (`file_col`, row index)."""
    reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
    row_id = struct(file_col.alias("file"), expr("_metadata.row_index AS row"))
    return reader.parquet(*paths).withColumn(ROW_ID, row_id)


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a row's percent-encoded file path relative to `folder`, as carried by every span."""
    depth = filesystem.absolute_path(spark, folder).rstrip("/").count("/")
    return regexp_replace(file_uri(), f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/", "")


def _file_name() -> Column:
    return substring_index(file_uri(), "/", -1)


def _single_file_reader(
    spark: SparkSession, path: str
) -> tuple[DataFrameReader, list[str]]:
    if filesystem.is_folder(spark, path):
        raise ValueError(f"{path} names a folder, but one file was expected")
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    file = NamedFiles([filesystem.qualify_path(spark, path)])
    return spark.read.options(**file.options), file.paths


def read_csv_records(
    spark: SparkSession, path: str, schema: StructType | str | None, options: CsvOptions
) -> CsvRecords:
    """Parse one file as CSV regardless of its name. Missing `schema` columns are set to null."""
    reader, paths = _single_file_reader(spark, path)
    empty_df = empty_input_table(spark, schema)
    parsed = parse_csv(
        reader.text(paths, lineSep="\n"), _file_name(), empty_df.schema, options
    )
    records = empty_df.unionByName(parsed.records, allowMissingColumns=True)
    return CsvRecords(records, parsed.faults, parsed.n_faulty)


@dataclass(frozen=True)
class _FolderScanner:
    """Finds the files in a folder that match a glob pattern, including hidden files."""

    spark: SparkSession
    path: str
    recursive: bool

    def find(self, glob: str) -> tuple[DataFrameReader, list[str]] | None:
        """Return a reader and its input paths, or None if no non-empty file matches."""
        hidden_paths, folder_glob = [], self.path
        while filesystem.has_glob_match(self.spark, folder_glob):
            hidden_paths += filesystem.glob_paths(
                self.spark, f"{folder_glob}/[{HIDING_MARKS}]{glob}"
            )
            if not self.recursive:
                break
            folder_glob += f"/[^{HIDING_MARKS}]*"
        hidden = NamedFiles(
            path for path in hidden_paths if not filesystem.is_folder(self.spark, path)
        )
        options = hidden.options | {
            "pathGlobFilter": glob,
            "recursiveFileLookup": self.recursive,
        }
        paths = [self.path, *hidden.paths]
        if (
            self.spark.read.options(**options)
            .format("binaryFile")
            .load(paths)
            .isEmpty()
        ):
            return None
        return self.spark.read.options(**options), paths


def read_file(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    na_values: Sequence[str] = (),
    on_faults: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Read one '.parquet', '.pq', '.csv' or '.txt' file with the semantics of `read_folder`."""
    path_type = classify_path(path)
    if path_type == "prefix":
        raise ValueError(f"{path} names a folder, but one file was expected")
    if path_type == UNSUPPORTED:
        raise ValueError(
            f"Cannot read {path}: the ending must be .parquet, .pq, .csv or .txt"
        )
    if path_type != "parquet":
        return read_csv_records(spark, path, schema, CsvOptions(na_values)).usable(
            on_faults
        )
    return read_parquet_with_row_id(
        *_single_file_reader(spark, path), _file_name(), schema
    )


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    na_values: Sequence[str] = (),
    recursive: bool = False,
    on_faults: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Read a folder's '.parquet', '.pq' and '.csv' files (case-insensitive) into one DataFrame.

    Other files are ignored, and a folder without input yields no rows. Parquet is read with
    `schema` if given, otherwise with schema merging. CSV columns are matched to that schema by name
    and cast to its types; unmatched columns remain strings. CSV values in `na_values` become null.
    `ROW_ID` sorts by file path, then by the row's position in its file.

    CSV records with too few fields are padded with nulls, and values that cannot be cast become
    null. Records with extra fields or an unclosed quote are dropped. Any such parse errors are
    passed to `on_faults` in the format described in `CsvRecords`.

    Hidden files are included. Subfolders whose names start with '_' or '.' are treated as
    in-progress writes and skipped.
    """
    df = empty_input_table(spark, schema)
    scanner = _FolderScanner(spark, path, recursive)
    if not filesystem.exists(spark, path):
        return df
    file_col = relative_file_path(spark, path) if recursive else _file_name()
    if source := scanner.find(_PARQUET_NAMES):
        df = df.unionByName(
            read_parquet_with_row_id(*source, file_col, schema),
            allowMissingColumns=True,
        )
    if source := scanner.find(_CSV_NAMES):
        reader, paths = source
        lines = reader.text(paths, lineSep="\n")
        parsed = parse_csv(lines, file_col, df.schema, CsvOptions(na_values))
        df = df.unionByName(parsed.usable(on_faults), allowMissingColumns=True)
    return df
