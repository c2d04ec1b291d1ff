"""Storage path parsing and file format detection by extension."""

import posixpath

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    substring_index,
    try_element_at,
    when,
)

# Path kind by lowercase extension. A '.txt' file is read as CSV when specified explicitly, but is
# skipped in directory listings; a path without an extension is treated as a directory.
KIND_BY_EXTENSION = {
    "": "prefix",
    ".parquet": "parquet",
    ".pq": "parquet",
    ".csv": "csv",
    ".txt": "csv_if_named",
}
UNSUPPORTED = "unsupported"
LISTED_EXTENSIONS = (".parquet", ".pq", ".csv")


def classify_path(path: str) -> str:
    """Classify a single path string using the same rule as `classify_path_column`."""
    return KIND_BY_EXTENSION.get(posixpath.splitext(path)[1].lower(), UNSUPPORTED)


def bucket(path: Column) -> Column:
    """Return the bucket of an 's3://' path, or null for any other path."""
    return when(path.startswith("s3://"), regexp_extract(path, "^s3://([^/]*)", 1))


def object_key(path: Column) -> Column:
    """Return the S3 object key, or the whole path if there is no bucket."""
    return regexp_replace(path, "^s3://[^/]*/?", "")


def parent_prefix(path: Column) -> Column:
    """Return the path up to and including its last slash."""
    return regexp_extract(path, "(?s)^.*/", 0)


def extension(path: Column) -> Column:
    """Return the lowercase file extension, ignoring leading dots in the file name."""
    file_name = ltrim(substring_index(path, "/", -1), lit("."))
    return lower(regexp_extract(file_name, r"\.[^.]*\z", 0))


def classify_path_column(path: Column) -> Column:
    """Classify each path by looking up its extension in `KIND_BY_EXTENSION`."""
    kind_map = create_map(
        *(lit(part) for entry in KIND_BY_EXTENSION.items() for part in entry)
    )
    return coalesce(try_element_at(kind_map, extension(path)), lit(UNSUPPORTED))


def ends_with_any(path: Column, extensions: tuple[str, ...]) -> Column:
    """Return whether the path ends with one of `extensions`, ignoring case."""
    alternatives = "|".join(ext.removeprefix(".") for ext in extensions)
    return path.rlike(rf"(?i)\.(?:{alternatives})\z")
