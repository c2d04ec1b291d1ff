"""Tokenization with character and token offsets, computed without a shuffle.

Each text is first split into blocks of a few dozen tokens. Later steps process one block at a
time, so their cost per row does not depend on the length of the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    left,
    length,
    lit,
    posexplode,
    size,
    when,
)

from spanloom.columns import END_TOKEN, KEY, START, START_TOKEN, TEXT
from spanloom.functions.arrays import exclusive_prefix_sums
from spanloom.functions.evaluation import let
from spanloom.functions.text import (
    SPACED_TOKEN_PATTERN,
    lowered_tokens,
    tokenize_with_whitespace,
    strip_leading,
    tokens,
)
from spanloom.runtime.sizing import repartition_for_compute

BLOCK_TOKENS = 64
_CELL_CHARS = 1024
# Maximum size in bytes of a text that is kept as a single passage.
_PASSAGE_BYTES = 512


def _blocks(fields: str) -> str:
    """Return SQL for one struct of `first_token`, `first_char` and `fields` per `pieces` block."""
    token_offsets = f"sequence(0, greatest(size(pieces) - 1, 0), {BLOCK_TOKENS})"
    block_length_fn = (
        f"first -> length(array_join(slice(pieces, first + 1, {BLOCK_TOKENS}), ''))"
    )
    char_offsets = exclusive_prefix_sums(
        f"transform({token_offsets}, {block_length_fn})"
    )
    return f"""zip_with(
        {token_offsets},
        if(size(pieces) <= {BLOCK_TOKENS}, array(0), {char_offsets}),
        (first_token, first_char) -> struct(first_token, first_char, {fields})
    )"""


def token_blocks(
    df: DataFrame,
    text: Column,
    keep_cols: Sequence[str],
    lookahead: int = 0,
    words: bool = False,
) -> DataFrame:
    """Split each text into blocks, returning `keep_cols`, `first_token`, `first_char` and `pieces`.

    `pieces` holds the block's tokens with their leading whitespace, followed by up to `lookahead`
    tokens of the next block. `words` adds the same tokens lowercased and without whitespace.
    """
    arrays = {"pieces": tokenize_with_whitespace("text")}
    if words:
        arrays["words"] = lowered_tokens("text")
    width = BLOCK_TOKENS + lookahead
    fields = ", ".join(
        f"slice({name}, first_token + 1, {width}) AS {name}" for name in arrays
    )
    tokenized = repartition_for_compute(
        df.select(*keep_cols, text.alias("text"))
    ).withColumns(arrays)
    return tokenized.selectExpr(*keep_cols, f"inline({_blocks(fields)})")


def token_passages(
    df: DataFrame, text: Column, keep_cols: Sequence[str], lookahead: int
) -> DataFrame:
    """Like `token_blocks`, but keep short texts whole; pieces from `own_pieces` on are lookahead.

    Only long texts go through the higher-order functions, which Spark interprets. Passages are
    tokenized in generated code, so their pieces reach the next step without being copied.
    """
    passage = (
        f"array_join(slice(pieces, first_token + 1, {BLOCK_TOKENS + lookahead}), '')"
    )
    chunks = let(
        pieces=f"regexp_extract_all(text, r'{SPACED_TOKEN_PATTERN}', 0)",
        result=_blocks(f"{BLOCK_TOKENS} AS own_pieces, {passage} AS passage"),
    )
    unsplit = f"0 AS first_token, 0 AS first_char, {_PASSAGE_BYTES} AS own_pieces, text AS passage"
    passages = f"if(octet_length(text) <= {_PASSAGE_BYTES}, array(struct({unsplit})), {chunks})"
    return (
        repartition_for_compute(df.select(*keep_cols, text.alias("text")))
        .selectExpr(*keep_cols, f"inline({passages})")
        .withColumn("pieces", tokenize_with_whitespace("passage"))
        .drop("passage")
    )


def end_of_pieces(count: str) -> Column:
    """Return the end offset of a block's first `count` pieces, relative to the full text."""
    return expr(f"first_char + length(array_join(slice(pieces, 1, {count}), ''))")


def tokenize(
    df: DataFrame, text_col: str = TEXT, keep_cols: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return a row per token: `keep_cols`, `token_no`, `token`, `start_char`, `end_char`, `piece`."""
    return (
        token_blocks(df, col(text_col), keep_cols)
        .select("*", posexplode("pieces").alias("index", "piece"))
        .withColumns(
            {"token": strip_leading("piece"), "end_char": end_of_pieces("index + 1")}
        )
        .selectExpr(
            *keep_cols,
            "first_token + index AS token_no",
            "token",
            "end_char - length(token) AS start_char",
            "end_char",
            "piece",
        )
    )


def realign_tokens(spans: DataFrame, comments: DataFrame) -> DataFrame:
    """Add `start_token`, `end_token` and `stale` to spans whose text matches their offsets.

    A span covers as many tokens as its own text has, so only the token at its first non-whitespace
    character needs a lookup. Spans are joined to token blocks by comment and offset bin, which
    spreads a long comment across many tasks. `comments` must have one row per key.
    """
    blocks = (
        token_blocks(comments, col(TEXT), [KEY])
        .selectExpr(
            f"{KEY} AS block_key",
            "first_token",
            "first_char",
            "array_join(pieces, '') AS block",
        )
        .withColumn("last_char", expr("first_char + length(block) - 1"))
        .withColumn(
            "cell",
            expr(
                f"explode(sequence(first_char div {_CELL_CHARS}, last_char div {_CELL_CHARS}))"
            ),
        )
    )
    anchor = col("anchor")
    covers_anchor = (
        (col(KEY) == col("block_key"))
        & (floor(anchor / _CELL_CHARS) == col("cell"))
        & anchor.between(col("first_char"), col("last_char"))
    )
    block_prefix = left("block", anchor - col("first_char") + 1)
    token_at_anchor = col("first_token") + size(tokens(block_prefix)) - 1
    leading_space = length("theme_text") - length(strip_leading("theme_text"))
    num_tokens = col("width")
    start_token = col("start_token")
    unchanged = (start_token == col(START_TOKEN)) & (
        start_token + num_tokens == col(END_TOKEN)
    )
    return (
        spans.withColumn("width", size(tokens("theme_text")))
        .withColumn("anchor", col(START) + leading_space)
        .join(blocks, covers_anchor, "left")
        .withColumn("start_token", when(num_tokens > 0, token_at_anchor))
        .select(
            *spans.columns,
            start_token,
            (start_token + num_tokens).alias("end_token"),
            (~coalesce(unchanged, lit(False))).alias("stale"),
        )
    )
