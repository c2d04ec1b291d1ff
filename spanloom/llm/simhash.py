"""SimHash fingerprints (Charikar, 2002); see `hamming` for near-duplicate search.

Only built-in Spark functions are used; no Python runs on the executors.

A text's terms are its distinct lower-cased words. Each fingerprint bit is the weighted majority
vote of that bit across the term hashes. Terms are weighted by length, since long words tend to be
rare. This needs no corpus statistics, so fingerprints are comparable across corpora and over time.
A token too long to be a word, as in scripts without spaces, is split into overlapping character
n-grams, so a single edit changes few terms.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull, isnull

from spanloom.functions.evaluation import evaluate_once
from spanloom.llm.corpus import TEXT, text_digest, to_valid_text, unique_column_name
from spanloom.runtime.scratch import stage
from spanloom.runtime.sizing import repartition_for_compute
from spanloom.runtime.skew import join_skewed

BITS = 96
WORD_BITS = 48
WORDS = range(BITS // WORD_BITS)

MAX_TERM_WEIGHT = 12
MAX_WORD_BYTES = 48
GRAM_CHARS = 4

_WORD_DIGITS = WORD_BITS // 4


def words_to_hex(words: Iterable[str]) -> str:
    """Return SQL that formats a fingerprint as hex, given SQL expressions for its integer words."""
    return " || ".join(
        f"lpad(lower(hex({word})), {_WORD_DIGITS}, '0')" for word in words
    )


def hex_to_words(fingerprint: str) -> list[str]:
    """Return SQL for the integer words of a hex fingerprint; the inverse of `words_to_hex`."""
    parts = (
        f"substr({fingerprint}, {1 + _WORD_DIGITS * word}, {_WORD_DIGITS})"
        for word in WORDS
    )
    return [f"bigint(conv({part}, 16, 10))" for part in parts]


def text_fingerprints(texts: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Return `digest` and a hexadecimal `fingerprint` for each distinct text.

    Votes are aggregated map-side, so only one small row per text is shuffled. Duplicates of a text
    scale all its vote totals equally and do not change the fingerprint.
    """
    is_word = f"octet_length(run) <= {MAX_WORD_BYTES}"
    ngrams = (
        f"array_distinct(regexp_extract_all(run, '(?s)(?=(.{{{GRAM_CHARS}}})).', 1))"
    )
    word_weight = f"least(octet_length(term), {MAX_TERM_WEIGHT})"
    votes = (
        texts.select(to_valid_text(text_col).alias("text"))
        .select("text", evaluate_once(text_digest(col("text"))).alias("digest"))
        .selectExpr(
            "digest",
            r"explode(array_distinct(split(lower(text), r'[\s\p{Z}]'))) AS run",
        )
        .selectExpr(
            "digest", "run", f"explode(if({is_word}, array(run), {ngrams})) AS term"
        )
        .selectExpr(
            "digest",
            f"if({is_word}, {word_weight}, int(octet_length(term) div {GRAM_CHARS})) AS weight",
            *(f"xxhash64(term, {word}) AS hash{word}" for word in WORDS),
        )
    )

    def build_bit_weights_expr(word: int) -> str:
        shifted_hashes = (f"shiftleft(hash{word}, {bit})" for bit in range(WORD_BITS))
        bit_weights = ", ".join(
            f"sum(shiftright({value}, 63) & weight)" for value in shifted_hashes
        )
        return f"array({bit_weights}) AS in_favour{word}"

    vote_totals = votes.groupBy("digest").agg(
        F.sum("weight").alias("total"),
        *(expr(build_bit_weights_expr(word)) for word in WORDS),
    )
    append_bit = "(bits, tally) -> 2 * bits + int(2 * tally > total)"
    words = (f"aggregate(in_favour{word}, 0L, {append_bit})" for word in WORDS)
    return vote_totals.selectExpr("digest", f"{words_to_hex(words)} AS fingerprint")


def with_fingerprints(docs: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Add `fingerprint` to every row, replacing any existing column of that name.

    Identical texts get identical fingerprints, and long texts are not truncated. A tied vote yields
    a 0 bit, so a null, empty or blank text, which has no votes, gets all zeros.
    """
    digest_col = unique_column_name(docs, "digest")
    fingerprints = text_fingerprints(
        repartition_for_compute(docs.select(text_col)), text_col
    ).toDF(digest_col, "fingerprint")
    rows = docs.withColumn(digest_col, text_digest(to_valid_text(text_col))).drop(
        "fingerprint"
    )
    return join_skewed(rows, fingerprints, digest_col).drop(digest_col)


def fingerprint_columns(
    rows: DataFrame, columns: Sequence[str], repeating: Sequence[str] = ()
) -> DataFrame:
    """Replace several text `columns`, such as versions of a document, with their fingerprints.

    `repeating` names additional columns whose texts all occur in `columns`; their fingerprints are
    looked up rather than recomputed. Edge cases are handled as in `with_fingerprints`, and all
    other columns pass through.
    """
    temp_cols = [unique_column_name(rows, name) for name in ("digest", "fingerprint")]
    texts = rows.select(explode(array(*columns)).alias(TEXT))
    digests = {
        name: text_digest(to_valid_text(name)) for name in (*columns, *repeating)
    }
    # Stage rows and fingerprints in one write so that both reuse any shuffle upstream of `rows`.
    combined = rows.withColumns(digests).unionByName(
        text_fingerprints(texts).toDF(*temp_cols), True
    )
    combined, (digest_col, fingerprint_col) = (
        stage(combined, "column-prints"),
        temp_cols,
    )
    fingerprints = combined.filter(isnotnull(digest_col)).select(temp_cols)
    result = combined.filter(isnull(digest_col)).drop(*temp_cols)
    for name in digests:
        result = join_skewed(
            result.withColumn(digest_col, col(name)),
            fingerprints.toDF(*temp_cols),
            digest_col,
        )
        result = result.withColumn(name, col(fingerprint_col)).drop(*temp_cols)
    return result


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits in two fingerprint columns (about 0.5 by chance)."""
    pairs = zip(hex_to_words(left_col), hex_to_words(right_col))
    hamming_distance = " + ".join(f"bit_count({a} ^ {b})" for a, b in pairs)
    return 1 - expr(hamming_distance) / BITS
