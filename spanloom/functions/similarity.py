"""Cosine similarity of term-frequency vectors, using integer arithmetic until the final step."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.functions.evaluation import let
from spanloom.functions.text import PUNCTUATION_PATTERN, TERM_PATTERN, WORD_PATTERN

# Up to this many comparisons, a nested loop over the two arrays is faster than a sort-merge.
_MAX_DIRECT_COMPARISONS = 1024
# Up to this sum of two squared norms, the cosine comparison cannot overflow a bigint.
_MAX_BIGINT_NORMS = 10_000_000
# Up to this sum, the compared values stay below 2^53 and are exact as doubles.
_MAX_DOUBLE_NORMS = 100_000
# Up to this many terms, direct comparison is faster than building a hash set.
_SMALL_TERM_COUNT = 3


def _count_equal_pairs(a: str, b: str) -> str:
    """Count the pairs of equal values in two arrays, which is the dot product of their counts."""
    nested_loop = f"aggregate({a}, 0L, (n, term) -> n + size({b}) - size(array_remove({b}, term)))"
    sort_merge = f"""aggregate(
        sort_array(concat(
            transform({a}, term -> struct(term, 0 AS side)),
            transform({b}, term -> struct(term, 1 AS side))
        )),
        struct(string(null) AS term, 0L AS in_a, 0L AS n),
        (seen, next) -> struct(
            next.term,
            if(next.term = seen.term, seen.in_a, 0) + 1 - next.side AS in_a,
            if(next.term = seen.term, seen.in_a, 0) * next.side + seen.n AS n
        )
    ).n"""
    return f"if(bigint(size({a})) * size({b}) <= {_MAX_DIRECT_COMPARISONS}, {nested_loop}, {sort_merge})"


def _normalise_sql(text: str) -> str:
    return f"lower(regexp_replace({text}, r'{PUNCTUATION_PATTERN}', ''))"


def has_terms(text: str) -> str:
    """Return whether the text has any terms. Without terms it matches no text, not even itself."""
    return f"regexp_like({_normalise_sql(text)}, r'{TERM_PATTERN}')"


def _text_feature_exprs(text: str) -> dict[str, str]:
    """Return named expressions ending in the feature struct `result`; each may use earlier ones."""
    words = f"regexp_extract_all(normal, r'{WORD_PATTERN}', 0)"
    pairs = combinations(range(_SMALL_TERM_COUNT), 2)
    pairwise_distinct = " AND ".join(
        f"(size(terms) <= {j} OR terms[{i}] != terms[{j}])" for i, j in pairs
    )
    all_distinct = "size(array_distinct(terms)) = size(terms)"
    no_duplicates = (
        f"if(size(terms) <= {_SMALL_TERM_COUNT}, {pairwise_distinct}, {all_distinct})"
    )
    return {
        "normal": _normalise_sql(text),
        "terms": f"regexp_extract_all(normal, r'{TERM_PATTERN}', 0)",
        "result": f"""struct(
            if(normal = array_join(terms, ' '), terms, {words}) AS words,
            terms,
            if(terms IS NULL OR {no_duplicates}, array_size(terms), {_count_equal_pairs("terms", "terms")})
                AS squared_norm
        )""",
    }


def wording(text: str) -> str:
    """Return the similarity features of the normalised text: struct(words, terms, squared_norm)."""
    return let(**_text_feature_exprs(text))


def with_text_features(df: DataFrame, text: str) -> DataFrame:
    """Add the `wording` feature column, using separate projections so Spark can apply codegen."""
    feature_exprs = _text_feature_exprs(text)
    for name, expr in feature_exprs.items():
        df = df.withColumn("wording" if name == "result" else name, F.expr(expr))
    return df.drop("normal", "terms")


def cosine(a: str, b: str) -> str:
    """Return the cosine similarity of two feature structs, or 0 if either has no terms."""
    dot = _count_equal_pairs(f"{a}.terms", f"{b}.terms")
    return f"{dot} / sqrt(greatest(double({a}.squared_norm) * {b}.squared_norm, 1))"


def cosine_exceeds(a: str, b: str, percent: int | str) -> str:
    """Return whether two feature structs have cosine > `percent` / 100, using exact arithmetic."""
    dot = _count_equal_pairs(f"{a}.terms", f"{b}.terms")
    norm_a = f"{a}.squared_norm"
    norm_b = f"{b}.squared_norm"
    bigint_check, decimal_check = (
        f"{typed_one} * dot * dot * 10000 > {typed_one} * {norm_a} * {norm_b} * ({percent} * {percent})"
        for typed_one in ("1L", "cast(1 AS decimal(38))")
    )
    fits_bigint = f"{norm_a} + {norm_b} <= {_MAX_BIGINT_NORMS}"
    # Without duplicates the dot product is the intersection size; both sides are exact as doubles.
    no_duplicates = f"{norm_a} = size({a}.terms) AND {norm_b} = size({b}.terms)"
    match_flags = (
        f"if(array_contains({a}.terms, get({b}.terms, {n})), 1, 0)"
        for n in range(_SMALL_TERM_COUNT)
    )
    intersection_size = f"size(array_intersect({a}.terms, {b}.terms))"
    shared_count = f"if({norm_b} <= {_SMALL_TERM_COUNT}, {' + '.join(match_flags)}, {intersection_size})"
    return f"""if(
        {no_duplicates} AND {norm_a} + {norm_b} <= {_MAX_DOUBLE_NORMS},
        pow({shared_count} * 100, 2) > {norm_a} * {norm_b} * ({percent} * {percent}),
        {let(dot=dot, result=f"if({fits_bigint}, {bigint_check}, {decimal_check})")}
    )"""


def are_features_similar(a: str, b: str, percent: int) -> str:
    """Return whether two feature structs have cosine > `percent` / 100 and share a word."""
    return f"({cosine_exceeds(a, b, percent)} AND arrays_overlap({a}.words, {b}.words))"


def are_texts_similar(a: str, b: str, percent: int) -> str:
    """Extract features from two raw texts and compare them with `are_features_similar`."""
    return let(
        one=wording(a),
        other=wording(b),
        result=are_features_similar("one", "other", percent),
    )
