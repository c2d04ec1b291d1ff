"""Column names shared by every stage.

Offsets are zero-based, end-exclusive and measured in Unicode code points.
"""

KEY = "comment_unique_key"
TEXT = "cleaned_comment"

# Identifies an input row and sorts in input order.
ROW_ID = "input_row_id"

# Hash of the grouping columns; sorting by it is faster than sorting by the columns themselves.
SORT_HASH = "sort_hash"

START = "theme_start_char"
END = "theme_end_char"
START_TOKEN = "theme_start_token"
END_TOKEN = "theme_end_token"

# Span model output columns, one row per span.
SPAN_COLUMNS = ("theme", "theme_text", START, END, START_TOKEN, END_TOKEN, "score")
SPAN_SCHEMA = (
    f"theme string, theme_text string, {START} int, {END} int, "
    f"{START_TOKEN} int, {END_TOKEN} int, score double"
)

# Columns added by scoring, regardless of which optional steps are enabled.
SCORED_COLUMNS = (
    *SPAN_COLUMNS,
    "relevant",
    "pattern_check_date",
    "recommend",
    "confidence",
)
SCORED_SCHEMA = f"{SPAN_SCHEMA}, relevant int, pattern_check_date string, recommend string, confidence double"

# Columns of a stored span, including its identifiers.
HIT_COLUMNS = ("span_id", KEY, "up_id", *SPAN_COLUMNS)

# Columns of a stored span used for overlap detection.
OVERLAP_COLUMNS = ("span_id", KEY, "theme", "theme_text", START, END)


def quoted(name: str) -> str:
    """Quote a user-supplied column name so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
