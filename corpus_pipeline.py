"""Corpus pipeline: filter toxic documents, remove near-duplicates and repeated passages, then pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
but the last preserve the columns of `docs`. Because the stages run in sequence on the same
executors, each first limits the session's Arrow batch size (see `limit_arrow_batch_size`).

Every stage supports texts of any length, extra columns with any name, and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from spanloom.llm.batches import limit_arrow_batch_size
from spanloom.llm.corpus import TEXT, read_corpus
from spanloom.llm.jaccard import drop_near_duplicates
from spanloom.llm.queries import TOXIC_SCORE, build_packing_plan, fit_toxicity_model
from spanloom.llm.repeats import remove_repeats
from spanloom.llm.toxicity import score_toxicity
from spanloom.runtime.scratch import scratch_path, transient_scratch

# The minimum passage length excludes common stock sentences: over fifty words, or the typical
# equivalent in bytes. The byte threshold also covers scripts without word separators.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 300


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so an operator's output columns cannot overwrite them."""
    return docs.select(TEXT, struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept; duplicate rows get the same result."""
    limit_arrow_batch_size(spark)
    scored_df = score_toxicity(
        _nest_input_columns(docs), fit_toxicity_model(spark, docs, sf_dir)
    )
    return scored_df.filter((col("score") < TOXIC_SCORE) | (size("hits") == 0)).select(
        "row.*"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard threshold 0.8, 5-word shingles).

    Duplicate rows are reduced to one. Texts without words are not grouped and are all kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage and drop the documents that become empty.

    `n_chars` is recomputed for modified texts. Other rows, even null or empty texts, are unchanged.
    """
    limit_arrow_batch_size(spark)
    cleaned_df = remove_repeats(
        _nest_input_columns(docs), PASSAGE_BYTES, min_words=PASSAGE_WORDS
    )
    is_modified = size("removed_spans") > 0
    updates = {TEXT: col("kept_text"), "n_chars": length("kept_text")}
    columns = (
        (
            when(is_modified, updates[name]).otherwise(col("row")[name])
            if name in updates
            else col("row")[name]
        )
        for name in docs.columns
    )
    return (
        cleaned_df.filter(~is_modified | (col("kept_text") != ""))
        .select(*columns)
        .toDF(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a packed sequence.

    A null text counts as one token. Duplicate rows and rows without an ID are packed as usual.
    """
    limit_arrow_batch_size(spark)
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        path = scratch_path(spark, stage_name)
        with transient_scratch(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
