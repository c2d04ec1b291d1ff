"""Tests for toxicity scoring and training. All insults and labels are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm.corpus import read_corpus
from spanloom.llm.lexicon import FuzzyMatcher, WordBatch, folding_table
from spanloom.llm.queries import is_held_out, toxicity_scores
from spanloom.llm.toxicity import CONTEXT_WEIGHTS, ToxicityModel, score_toxicity
from spanloom.llm.toxicity_training import _select_candidate_terms, train_toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import table

WORDS = st.text("abcé", min_size=1, max_size=6)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(max_examples=200, deadline=None)
@given(
    lexicon=st.lists(st.tuples(WORDS, st.booleans(), st.integers(0, 2)), max_size=5),
    words=st.lists(WORDS | st.just("zebra"), max_size=10),
)
def test_fuzzy_matcher_matches_brute_force(lexicon, words):
    expected = []
    for word_index, word in enumerate(words):
        for term_index, (term, is_stem, max_edits) in enumerate(lexicon):
            candidates = (
                [word[:end] for end in range(len(word) + 1)] if is_stem else [word]
            )
            if (
                edits := min(distance(candidate, term) for candidate in candidates)
            ) <= max_edits:
                expected.append((word_index, term_index, edits))
    terms = [term + "*" * is_stem for term, is_stem, _ in lexicon]
    matcher = FuzzyMatcher(terms, [max_edits for *_, max_edits in lexicon])
    matches = matcher.match(
        WordBatch(pa.array([", ".join(words).upper()]), folding_table())
    )
    assert list(zip(*matches)) == expected


def test_context_separates_quotation_from_abuse(spark):
    abusive = [
        "What an idiot.",
        "😀 You are an 1diot",
        "So wurthles.",
        'He typed "hello" and, stupid as ever, "bye".',
        "Isn't that moron Bob's friend?",
        'idiot" closes what the text before has opened',
        "You said it, moron",
        generate_text(100_000, 1) + " imbecil",
    ]
    harmless = [
        "The review said “what an idiot” and was removed.",
        "The word moron was once a clinical one.",
        "A scam is not a scrum.",
        'an open "quote',
    ]
    rows = [*enumerate(harmless + abusive[::-1]), *EDGE_CASE_ROWS]
    scored = score_toxicity(
        documents(spark, rows), ToxicityModel.from_lexicon()
    ).collect()
    assert len(scored) == len(rows)
    assert all(0 < row.score < 1 and row.key == "extra" for row in scored)
    assert {row.text for row in scored if row.score >= 0.5} == set(abusive)
    hits = {row.text: list(map(tuple, row.hits)) for row in scored}
    assert hits[abusive[1]] == [(13, 18, "idiot", 1, "addressed")]
    assert hits[harmless[0]] == [(25, 30, "idiot", 0, "quoted")]
    assert hits[None] == hits[""] == []


def test_contexts_and_scores_match_reference_implementation(spark):
    terms = {"idiot": 1, "jerk": 0, "worthless": 2}
    rng = random.Random(0)
    weights = np.array([[3.0, 2.0, 1.0], [1.5, 1.0, 0.5], [2.5, 0.7, 0.3]])
    model = ToxicityModel(tuple(terms), weights, np.full((3, 3), 0.01), bias=-2.0)
    vocabulary = [*terms, "idiat", "wurthles", "you", "said", *["filler"] * 12]
    docs = [
        [(rng.choice(vocabulary), rng.random() < 0.2) for _ in range(rng.randrange(30))]
        for _ in range(200)
    ]

    def compute_expected(words):
        contexts, counts = [], Counter()
        for i, (word, quoted) in enumerate(words):
            window = [neighbour for neighbour, _ in words[max(i - 4, 0) : i + 5]]
            cues = {
                "quoted": quoted,
                "addressed": "you" in window,
                "mentioned": "said" in window,
            }
            for term_index, (term, max_edits) in enumerate(terms.items()):
                if (edits := distance(word, term)) <= max_edits:
                    contexts.append(
                        next((name for name in cues if cues[name]), "plain")
                    )
                    counts[term_index, edits] += CONTEXT_WEIGHTS[contexts[-1]]
        baseline = math.sqrt(0.01 * len(words))
        evidence = sum(
            weights[key] * max(math.sqrt(n) - baseline, 0) for key, n in counts.items()
        )
        return contexts, 1 / (1 + math.exp(2 - evidence))

    texts = (
        " ".join(f'"{word}"' if quoted else word for word, quoted in doc)
        for doc in docs
    )
    scored = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, (contexts, score) in zip(scored, map(compute_expected, docs), strict=True):
        assert [hit.context for hit in row.hits] == contexts and math.isclose(
            row.score, score
        )


def test_training_learns_new_stems_and_suppresses_fuzzy_false_positives(spark):
    def make_text(doc_id):
        suffix = "".join(random.Random(doc_id).choices("aeiou", k=3))
        return f"{generate_text(30, doc_id)} crash " + f"blorg{suffix}" * (
            doc_id % 5 == 0
        )

    docs = documents(
        spark,
        [*((doc_id, make_text(doc_id)) for doc_id in range(300)), *EDGE_CASE_ROWS],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(None, 1), (1, None), (0, 1), (-1, 0), (-6, 0), (999, 1)]
    model = train_toxicity(
        docs, table(spark, labels, "doc_id bigint, toxic int"), max_examples=150
    )
    flagged = score_toxicity(docs, model).filter("score >= 0.5").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(0, 300, 5))


def test_training_without_examples_falls_back_to_seed_lexicon(spark):
    empty_docs = documents(spark, [])
    model = train_toxicity(empty_docs, table(spark, [], "doc_id bigint, toxic int"))
    assert model.terms == ToxicityModel.from_lexicon().terms
    assert score_toxicity(empty_docs, model).collect() == []


def test_held_out_accuracy(spark, small_dir):
    labels = read_corpus(spark, small_dir, "labels")
    scored = (
        toxicity_scores(spark, small_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in scored) >= 0.95 * len(scored)


def test_held_out_recall_and_precision_without_seed_terms(spark, medium_dir):
    # Learning the rarer insults requires several hundred toxic examples.
    docs = read_corpus(spark, medium_dir)
    labels = read_corpus(spark, medium_dir, "labels")
    model = train_toxicity(docs, labels.filter(~is_held_out()), seed_terms=())
    scored = score_toxicity(docs.join(labels.filter(is_held_out()), "doc_id"), model)
    confusion = Counter(
        map(tuple, scored.selectExpr("toxic", "int(score >= 0.5)").collect())
    )
    assert (
        confusion[1, 1]
        >= 0.9 * (confusion[1, 1] + max(confusion[1, 0], confusion[0, 1]))
        > 0
    )


def test_candidate_terms_have_no_count_or_length_limit(spark):
    # The toxic terms are synthetic.
    terms = {*generate_text(1_200, "terms").split(), "very" * 30}
    rows = [
        (
            " ".join([*terms, generate_text(5, n)]) if n < 5 else generate_text(9, n),
            n < 5,
        )
        for n in range(100)
    ]
    assert terms <= set(
        _select_candidate_terms(table(spark, rows, "text string, toxic boolean"), 0.05)
    )
    model = ToxicityModel.from_lexicon(["very" * 30])
    (scored,) = score_toxicity(
        documents(spark, [(1, "very" * 29 + "vary")]), model
    ).collect()
    assert [hit.edits for hit in scored.hits] == [1]
