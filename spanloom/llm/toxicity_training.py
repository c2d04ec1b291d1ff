"""Learn a toxicity lexicon and its weights from a bounded sample of labelled documents."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from spanloom.functions.evaluation import nested_literal
from spanloom.llm.batches import run_start_mask, iter_chunk_slices
from spanloom.llm.corpus import ID, TEXT, to_valid_text
from spanloom.llm.lexicon import STEM_WILDCARD, WordBatch, folding_table
from spanloom.llm.toxicity import (
    CONTEXT_WEIGHTS,
    INSULTS,
    MAX_EDITS,
    ToxicityModel,
    sigmoid,
    score_toxicity,
    excess_count_score,
)
from spanloom.runtime.scratch import stage
from spanloom.runtime.sizing import repartition_for_compute

MAX_EXAMPLES = 20_000

_MIN_TERM_LETTERS = 3
_STEM_LETTERS = (4, 5, 7)
# Minimum toxic example count and log-likelihood ratio against the base rate for a candidate term.
_MIN_SUPPORT, _MIN_SIGNIFICANCE = 3, 7
# Minimum weight, when fitted jointly with the other terms, to add a candidate to the lexicon.
_MIN_WEIGHT = 0.05
# L2 penalties towards the prior weights and bias, and an L1 penalty on weights whose prior is 0.
_PULL, _BIAS_PULL, _SPARSITY = 0.02, 0.5, 0.6
_FIT_STEPS = 400


def _examples(
    texts_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` ids and return distinct `text`, `toxic` and an `example` hash."""
    any_toxic = F.max("toxic").alias("toxic")
    labelled_ids = (
        labels_df.dropna()
        .groupBy("id")
        .agg(any_toxic)
        .join(texts_df.select("id").distinct(), "id")
    )
    sampled_ids = broadcast(
        labelled_ids.orderBy(xxhash64("id"), "id").limit(max_examples)
    )
    deduped_by_id = (
        texts_df.join(sampled_ids, "id")
        .groupBy("id")
        .agg(F.max("text").alias("text"), any_toxic)
    )
    deduped_by_text = deduped_by_id.groupBy("text").agg(any_toxic)
    return stage(
        deduped_by_text.withColumn("example", xxhash64("text")), "toxicity-examples"
    )


def _select_candidate_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Return words and stems significantly associated with toxic labels, most significant first."""
    folding = folding_table()

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in iter_chunk_slices(full_batch["text"])
        ):
            words = WordBatch(batch["text"], folding)
            is_toxic = batch["toxic"].to_numpy(False)
            dict_encoded = words.spelled().dictionary_encode()
            word_lengths = pc.utf8_length(dict_encoded.dictionary).to_numpy()
            forms = [(dict_encoded.dictionary, word_lengths >= _MIN_TERM_LETTERS)]
            for stem_length in _STEM_LETTERS:
                stems = pc.utf8_slice_codeunits(dict_encoded.dictionary, 0, stem_length)
                forms.append(
                    (
                        pc.binary_join_element_wise(stems, STEM_WILDCARD, ""),
                        word_lengths >= stem_length,
                    )
                )
            for form, is_eligible in forms:
                terms = form.dictionary_encode()
                word_mask = is_eligible[dict_encoded.indices]
                term_doc_keys = terms.indices.take(
                    dict_encoded.indices
                ).to_numpy().astype(np.int64) * len(batch)
                term_doc_keys = np.sort((term_doc_keys + words.texts)[word_mask])
                term_ids, rows = np.divmod(
                    term_doc_keys[run_start_mask(term_doc_keys)], len(batch)
                )
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "docs": np.bincount(term_ids, minlength=len(terms.dictionary)),
                        "toxic": np.bincount(
                            term_ids[is_toxic[rows]], minlength=len(terms.dictionary)
                        ),
                    }
                ).take(term_ids[run_start_mask(term_ids)])

    counts = repartition_for_compute(examples).mapInArrow(
        count_doc_frequencies, "term string, docs bigint, toxic bigint"
    )
    significance_expr = (
        f"toxic * ln(toxic / docs / {base_rate}D) "
        f"+ nvl((docs - toxic) * ln((1 - toxic / docs) / {1 - base_rate}D), 0)"
    )
    candidates = (
        counts.groupBy("term")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .filter(f"toxic >= {_MIN_SUPPORT} AND toxic > {base_rate}D * docs")
        .withColumn("significance", expr(significance_expr))
        .filter(col("significance") >= _MIN_SIGNIFICANCE)
        .select(-col("significance"), "term")
    )
    return [row.term for row in sorted(candidates.collect())]


def _fit(examples: DataFrame, prior: ToxicityModel, max_edits: int) -> ToxicityModel:
    """Estimate baseline match rates and fit non-negative weights by penalised logistic regression."""
    context_weight = nested_literal(CONTEXT_WEIGHTS, "map<string, double>")[
        col("context")
    ]
    hits = (
        score_toxicity(examples, prior, max_edits=max_edits)
        .selectExpr("example", "toxic", "n_words", "inline_outer(hits)")
        .groupBy("example", "toxic", "n_words", "term", "edits")
        .agg(F.sum(context_weight).alias("count"))
        .toArrow()
    )
    hits = hits.sort_by([(name, "ascending") for name in ("example", "term", "edits")])
    is_example_start = run_start_mask(hits["example"].to_numpy())
    is_toxic, n_words = (
        hits[name].to_numpy()[is_example_start] for name in ("toxic", "n_words")
    )
    hits = hits.append_column(
        "doc", pa.array(np.cumsum(is_example_start) - 1)
    ).drop_null()
    doc_ids, edits, counts = (
        hits[name].to_numpy() for name in ("doc", "edits", "count")
    )
    term_ids = pc.index_in(hits["term"], pa.array(prior.terms, pa.string())).to_numpy()
    feature_ids = term_ids * (MAX_EDITS + 1) + edits
    prior_weights = prior.weights.ravel()

    rates = np.bincount(
        feature_ids, counts * ~is_toxic[doc_ids], len(prior_weights)
    ) / (n_words[~is_toxic].sum() + 1)
    features = excess_count_score(counts, rates[feature_ids] * n_words[doc_ids])
    params = np.append(prior_weights, prior.bias)
    squared_gradient_sum = np.full(len(params), 0.01)
    for _ in range(_FIT_STEPS):
        weights, bias = params[:-1], params[-1]
        errors = (
            sigmoid(
                bias
                + np.bincount(doc_ids, weights[feature_ids] * features, len(is_toxic))
            )
            - is_toxic
        )
        penalty_gradients = _PULL * (weights - prior_weights) + _SPARSITY * (
            prior_weights == 0
        )
        gradients = np.append(
            np.bincount(feature_ids, errors[doc_ids] * features, len(prior_weights))
            + penalty_gradients,
            errors.sum() + _BIAS_PULL * (bias - prior.bias),
        )
        squared_gradient_sum += gradients**2
        params -= gradients / np.sqrt(squared_gradient_sum)
        params[:-1] = params[:-1].clip(0)
    weights, rates = (
        array.reshape(prior.weights.shape) for array in (params[:-1], rates)
    )
    return ToxicityModel(prior.terms, weights, rates, float(params[-1]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = INSULTS,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = ID,
    text_col: str = TEXT,
    label_col: str = "toxic",
) -> ToxicityModel:
    """Extend `seed_terms` with words and stems that predict toxicity, and fit all term weights.

    At most `max_examples` labelled ids are sampled by hash, which bounds the table of matches
    collected to the driver. Null labels and ids are ignored. Duplicate ids or texts count as one
    example, which is toxic if any of its labels is. Unless both classes are present, the seed
    terms keep their default weights.
    """
    texts_df = docs.select(id_col, to_valid_text(text_col)).toDF("id", "text")
    labels_df = labels.select(id_col, col(label_col).cast("boolean")).toDF(
        "id", "toxic"
    )
    examples = _examples(texts_df, labels_df, max_examples)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    seed_model = ToxicityModel.from_lexicon(seed_terms)
    if len(class_counts) < 2:
        return seed_model

    candidates = _select_candidate_terms(
        examples, class_counts[True] / sum(class_counts.values())
    )
    candidate_model = ToxicityModel.from_lexicon([*seed_model.terms, *candidates])
    n_seeds = len(seed_model.terms)
    candidate_model.weights[n_seeds:] = 0
    candidate_weights = zip(
        candidate_model.terms[n_seeds:],
        _fit(examples, candidate_model, 0).weights[n_seeds:, 0],
    )
    selected_terms = {
        term: weight for term, weight in candidate_weights if weight >= _MIN_WEIGHT
    }

    prior = ToxicityModel.from_lexicon([*seed_model.terms, *selected_terms])
    for weights, fitted_weight in zip(prior.weights[n_seeds:], selected_terms.values()):
        weights *= fitted_weight / weights[0]
    return _fit(examples, prior, MAX_EDITS)
