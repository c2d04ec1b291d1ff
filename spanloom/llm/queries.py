"""Predefined jobs over the corpus tables. Each takes `(spark, data_dir)` and returns a report.

The underlying operators return texts, spans and token ids. The reports contain digests of these
instead, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from spanloom.llm.batches import limit_arrow_batch_size
from spanloom.llm.bpe import round_trip
from spanloom.llm.collocations import mine_collocations
from spanloom.llm.corpus import ID, TEXT, read_corpus, to_valid_text, get_tokenizer_path
from spanloom.llm.embedding_dedup import dedup_embeddings
from spanloom.llm.fill_in_middle import fill_in_middle, restore_text
from spanloom.llm.hamming import with_neighbour_counts
from spanloom.llm.jaccard import jaccard_components
from spanloom.llm.licences import scan_licences, train_licence_model
from spanloom.llm.packing import pack_pieces
from spanloom.llm.repeats import remove_repeats
from spanloom.llm.sharding import shard_documents
from spanloom.llm.simhash import with_fingerprints
from spanloom.llm.substrings import remove_seen_passages
from spanloom.llm.token_pieces import split_into_pieces
from spanloom.llm.toxicity import ToxicityModel, score_toxicity
from spanloom.llm.toxicity_training import train_toxicity
from spanloom.runtime.sizing import repartition_for_compute

# Near-duplicates (80% similarity on five-word shingles) were measured to differ by up to 12 bits.
NEAR_DUPLICATE_RADIUS = 12
# Require more than fifty words so that boilerplate sentences do not count as passages.
PASSAGE_WORDS = 51
SEQUENCE_TOKENS = 2048
TOP_COLLOCATIONS = 2_000
TOXIC_SCORE = 0.5
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select(ID, TEXT)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of its token ids."""
    pieces = split_into_pieces(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, heuristically minimising the sequence count."""
    return build_packing_plan(_read_texts(spark, data_dir), tokenizer_dir)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col(ID).cast("string").cast("binary")) % 5 == 0


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding held-out labels."""
    return train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir))
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        ID, is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the digests of both results."""
    round_tripped = round_trip(
        _read_texts(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return round_tripped.selectExpr(
        ID,
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence families detected in each document and the matching paragraphs."""
    docs = _read_texts(spark, data_dir)
    scanned = scan_licences(docs, train_licence_model(docs))
    return scanned.select(ID, "licence", "licences", "notices")


def fingerprint_neighbours(
    spark: SparkSession, data_dir: str, radius: int = NEAR_DUPLICATE_RADIUS
) -> DataFrame:
    """For each document, count the others with a fingerprint within Hamming distance `radius`."""
    return with_neighbour_counts(
        with_fingerprints(_read_texts(spark, data_dir)).drop(TEXT), radius
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    return jaccard_components(_read_texts(spark, data_dir), width=3, threshold=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing repeated substrings of at least 400 bytes.

    A repeated passage of short words may fall below that threshold and be kept. `n_passage_words`
    counts the words in all repeated passages, removed or not. As a side effect, the job limits the
    session's Arrow batch size.
    """
    limit_arrow_batch_size(spark)
    cleaned = remove_repeats(
        _read_texts(spark, data_dir), min_bytes=400, passage_words=PASSAGE_WORDS
    )
    return cleaned.withColumn(
        "n_bytes", octet_length(to_valid_text(TEXT)).cast("bigint")
    ).selectExpr(
        ID,
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "n_passage_words",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate embeddings at cosine similarity >= 0.95, keeping the first of each cluster."""
    return dedup_embeddings(read_corpus(spark, data_dir, "embeddings"), threshold=0.95)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into eight shards balanced by byte size, co-locating identical texts."""
    return shard_documents(_read_texts(spark, data_dir), n_shards=8).selectExpr(
        ID,
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language, with phrase count `a` and part counts `l` and `r`."""
    ranked = mine_collocations(read_corpus(spark, data_dir), min_count=30, max_words=4)
    return ranked.filter(col("rank") <= TOP_COLLOCATIONS).toDF(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def seen_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word spans that appear in earlier documents."""
    cleaned = remove_seen_passages(_read_texts(spark, data_dir), window=50)
    normalised_text = trim(regexp_replace("kept_text", r"\s\s+|[\t-\r]", " "))
    return cleaned.select(
        ID,
        "n_words",
        expr(
            "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def infilling_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a fill-in-the-middle sample for each document and reconstruct the text from it."""
    return fill_in_middle(repartition_for_compute(_read_texts(spark, data_dir))).select(
        ID,
        col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        sha2("sample", 256).alias("output_sha256"),
        sha2(restore_text(col("sample"), col("form")), 256).alias("restored_sha256"),
    )
