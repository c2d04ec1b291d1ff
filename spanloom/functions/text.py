"""Character classes, tokenisation and text normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    contains,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substring,
    transform,
    trim,
    when,
)

# Unicode White_Space, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

PUNCTUATION_PATTERN = r"\p{Punct}+"
WORD_PATTERN = f"[^{_SPACE}]+"
TERM_PATTERN = r"[\p{L}\p{N}]{2,}"
# A run of letters, numbers and underscores, or any other single non-whitespace character.
TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}_]+|[^{_SPACE}]"
SPACED_TOKEN_PATTERN = rf"\G[{_SPACE}]*+(?:{TOKEN_PATTERN})"


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def text_or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with the empty string."""
    return coalesce(value.cast("string"), lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return trim(text, lit(WHITE_SPACE))


def strip_leading(text: Column | str) -> Column:
    """Remove leading whitespace. Try ASCII spaces first, since Spark trims them much faster."""
    space_trimmed = ltrim(text)
    is_fully_trimmed = space_trimmed.between("!", "~") | space_trimmed.between(
        "\u200b", "\u2027"
    )
    return when(is_fully_trimmed, space_trimmed).otherwise(
        ltrim(text, lit(WHITE_SPACE))
    )


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~regexp_like(text, lit(f"[^{_SPACE}]"))


def char_slice(text: Column | str, start: Column, end: Column) -> Column:
    """Return the substring at the zero-based code point range [`start`, `end`)."""
    return substring(text, start + 1, end - start)


def tokens(text: Column | str) -> Column:
    """Tokenise the text, preserving case."""
    return _extract_matches(text, TOKEN_PATTERN)


def lowered_tokens(text: Column | str) -> Column:
    """Return lowercase tokens. For speed, lowercase before tokenising when that is equivalent."""
    needs_per_token_lower = contains(text, lit("İ")) | contains(text, lit("Σ"))
    lowered_per_token = transform(tokens(text), lower)
    return when(needs_per_token_lower, lowered_per_token).otherwise(tokens(lower(text)))


def tokenize_with_whitespace(text: Column | str) -> Column:
    """Tokenise, keeping each token's leading whitespace so cumulative lengths give offsets."""
    return _extract_matches(text, SPACED_TOKEN_PATTERN)


def normalise(text: Column | str) -> Column:
    """Remove ASCII punctuation, then lowercase."""
    return lower(regexp_replace(text, PUNCTUATION_PATTERN, ""))


def words(text: Column | str) -> Column:
    """Split on whitespace, omitting empty strings."""
    return _extract_matches(text, WORD_PATTERN)


def terms(text: Column | str) -> Column:
    """Extract the terms used for similarity: runs of two or more alphanumeric characters."""
    return _extract_matches(text, TERM_PATTERN)


def phrase(text: Column | str) -> Column:
    """Return the text's normalised words, joined by single spaces."""
    return array_join(words(normalise(text)), " ")
