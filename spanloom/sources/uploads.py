"""Parse manually uploaded CSV files whose contents are stored in a table, each with its own header.

Spark's CSV reader requires one schema for all files and tolerates malformed quoting, so records and
fields are parsed here with regular expressions that implement the RFC 4180 grammar.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    when,
)

from spanloom.columns import KEY, TEXT
from spanloom.functions.paths import ends_with_any
from spanloom.runtime.scratch import stage

# Field values that are treated as null.
NA_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FILE_PATTERN = rf"\A(?:{_RECORD_PATTERN}\r?\n)*+{_RECORD_PATTERN}\z"


def _parse_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)
    return transform(raw, unquote)


def _field_or_null(name: str) -> Column:
    field = get("fields", array_position("header", name).cast("int") - 1)
    return when(~field.isin(*NA_VALUES), field)


@dataclass(frozen=True)
class Uploads:
    """The valid `records` of all uploads, with rejected records and files in `set_aside`.

    `set_aside` has `file_path`, `record_no` (null for a rejected file), `reason` and `fields`.
    `files` lists the `file_path` of every upload that could be parsed.
    """

    records: DataFrame
    set_aside: DataFrame
    files: DataFrame


def _split_records(stored_files: DataFrame) -> DataFrame:
    """Explode files into one row per record; rejected or header-only files get one null record."""
    text, header = col("text"), col("header")
    lines = regexp_extract_all(text, lit(rf"\G({_RECORD_PATTERN})(?:\r?\n|\z)"), 1)
    file_error = (
        when(~text.rlike(_FILE_PATTERN), "broken_quoting")
        .when(size(array_distinct(header)) < size(header), "repeated_header_name")
        .when(header.isNull() | ~array_contains(header, TEXT), "no_text_column")
    )
    record_error = when(array_size("fields") != array_size(header), "ragged_record")
    return (
        stored_files.filter(
            ends_with_any(col("file_path"), (".csv",)) & isnotnull("file_text")
        )
        .select(
            "file_path", regexp_replace("file_text", r"\A\x{FEFF}", "").alias("text")
        )
        .withColumn("lines", array_remove(lines, ""))
        .withColumn("header", _parse_fields(get("lines", 0)))
        .withColumn("reason", file_error)
        .selectExpr(
            "file_path",
            "header",
            "reason",
            "posexplode_outer(if(reason IS NULL, slice(lines, 2, size(lines)), null)) (i, line)",
        )
        .repartition("file_path", expr("i div 1000"))
        .selectExpr("*", "bigint(i) + 1 AS record_no")
        .withColumn("fields", _parse_fields(col("line")))
        .withColumn("reason", coalesce("reason", record_error))
        .select("file_path", "record_no", "header", "fields", "reason")
    )


def read_uploads(stored_files: DataFrame) -> Uploads:
    """Parse every stored '.csv' file into typed records with their position in the file.

    A record has `file_path`, a 1-based `record_no`, `comment_id`, `comment_unique_key`,
    `posted_date` and `cleaned_comment`. Its `group_key` is its `comment_id` if the file has that
    column, otherwise its `comment_unique_key`.
    """
    parsed = stage(_split_records(stored_files), "uploads")
    iso_date = regexp_extract(
        _field_or_null("posted_date"), r"\A(?!0000)\d{4}-\d\d-\d\d\z", 0
    )
    group_key = when(
        array_contains("header", "comment_id"), _field_or_null("comment_id")
    )
    return Uploads(
        records=parsed.filter("reason IS NULL AND record_no IS NOT NULL").select(
            "file_path",
            "record_no",
            _field_or_null("comment_id").alias("comment_id"),
            _field_or_null(KEY).alias(KEY),
            iso_date.try_cast("date").alias("posted_date"),
            coalesce(_field_or_null(TEXT), lit("")).alias(TEXT),
            group_key.otherwise(_field_or_null(KEY)).alias("group_key"),
        ),
        set_aside=parsed.filter("reason IS NOT NULL").drop("header"),
        files=parsed.filter(
            "record_no = 1 OR (record_no IS NULL AND reason IS NULL)"
        ).select("file_path"),
    )
