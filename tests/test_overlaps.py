"""Test overlap operators on compact and crowded span groups against a brute-force reference."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, lit, struct

from spanloom.operators import overlaps
from spanloom.operators.groups import SpanGroups
from spanloom.operators.overlaps import relabel, shapes
from tests import brute_force
from tests.brute_force import SPAN_SCHEMA, Span
from tests.support import assert_same_rows, force_multiple_partitions, table

THEMES = ["kind", "calm", "so kind"]
WORDS = ["kind", "kind", "calm", "so", "Kind,", "a", "kind’s"]


class ChecksumModel:
    """Stub that predicts a theme from the text's CRC32, so many winning spans are relabelled."""

    labels = THEMES

    @staticmethod
    def label_of(text):
        return THEMES[zlib.crc32(text.encode()) % len(THEMES)]

    def predict(self, df, text):
        index = (crc32(text) % len(THEMES)).cast("int")
        return df.withColumn("label", get(lit(THEMES), index))


def random_spans(seed: int, num_groups: int = 40) -> list[Span]:
    """Generate dense groups with interleaved duplicates, ties, and reversed or extreme offsets."""
    rng = random.Random(seed)
    rows = []
    for key in range(num_groups):
        for _ in range(rng.randint(1, 8)):
            text = " ".join(rng.choices(WORDS, k=rng.choice([1, 1, 2, 2, 3, 4, 70])))
            start = rng.randint(120, 134)
            end = rng.choice([start + len(text)] * 8 + [start - 3, 2**31 - 1])
            themes = rng.sample(THEMES, rng.randint(1, 2))
            rows += [(key, theme, text, start, end) for theme in themes] * rng.choice(
                [1, 1, 2, 4]
            )
    rng.shuffle(rows)
    return [Span(span_id, *row) for span_id, row in enumerate(rows)]


def chain(length: int) -> list[Span]:
    """Build a chain in which each span overlaps only its neighbours and outranks the next."""
    return [
        Span(10_000 + n, -1, "kind", "so so", 5 * n, 5 * n + 5) for n in range(length)
    ]


SPANS = random_spans(seed=3) + chain(70)
OVERLAP_PAIRS = brute_force.duels(SPANS)


@pytest.fixture(params=["compact", "crowded"])
def groups(request, spark, monkeypatch):
    monkeypatch.setattr(shapes, "SHAPES_PER_SALT", 3)
    monkeypatch.setattr(relabel, "TREE_FAN_OUT", 3)
    spans_df = table(spark, SPANS, SPAN_SCHEMA)
    group_keys = ("comment_unique_key",)
    if request.param == "compact":
        return SpanGroups(group_keys, compact=spans_df)
    return SpanGroups(group_keys, compact=spans_df.limit(0), crowded=spans_df)


def test_finds_overlapping_pairs(groups):
    expected = [
        (a.span_id, b.span_id, a.key, a.theme == b.theme, math.sqrt(squared_cosine))
        for a, b in map(sorted, OVERLAP_PAIRS)
        for squared_cosine in [brute_force.squared_cosine(a.text, b.text)]
    ]
    assert_same_rows(overlaps.find_pairs(groups), expected)


def test_resolves_overlaps_within_themes(groups):
    resolved_df = overlaps.settle_overlaps(groups, col("span_id"))
    assert_same_rows(
        resolved_df.select("span_id", "theme", "relevant"),
        brute_force.resolve_overlaps(SPANS),
    )


@pytest.mark.parametrize(
    ("match", "within"), [("text", True), ("text", False), ("theme", False)]
)
def test_resolves_overlaps_across_themes(groups, match, within):
    expected = brute_force.resolve_overlaps(
        SPANS, within, ChecksumModel.label_of, match
    )
    assert sum(theme != span.theme for span, (_, theme, _) in zip(SPANS, expected)) > 10

    relabelling = overlaps.Relabelling(ChecksumModel(), match)
    resolved_df = overlaps.settle_overlaps(
        groups, struct("span_id"), within_themes=within, across_themes=relabelling
    )
    assert_same_rows(resolved_df.select("span_id", "theme", "relevant"), expected)


def test_relabels_alternating_duplicates_without_pairwise_join(spark):
    # Joining each duplicate to all those of the other theme would produce 400 million rows.
    label = ChecksumModel.label_of("so so")
    spans = [
        Span(n, 1, label if n % 2 else "other", "so so", 0, 5) for n in range(40_000)
    ]
    resolved_df = overlaps.settle_overlaps(
        SpanGroups.split(table(spark, spans, SPAN_SCHEMA)),
        col("span_id"),
        across_themes=overlaps.Relabelling(ChecksumModel(), "theme"),
    )
    summary_df = resolved_df.groupBy("theme", "relevant").agg(
        F.min("span_id"), F.count("*")
    )
    assert_same_rows(summary_df, [(label, 1, 0, 1), (label, 0, 1, 39_999)])


def test_counts_pairs_by_winner_and_loser_theme(groups):
    pairs_df = overlaps.tally_pairs(groups, col("span_id"))
    counts_df = pairs_df.groupBy(
        "comment_unique_key", "winner.theme", "loser.theme"
    ).sum("pairs")
    expected = Counter(
        (winner.key, winner.theme, loser.theme) for winner, loser in OVERLAP_PAIRS
    )
    assert_same_rows(counts_df, [(*key, count) for key, count in expected.items()])


def test_similarity_threshold_sweep_matches_brute_force(groups):
    expected = []
    for pct in (50, 70, 90):
        losers = [b for a, b in brute_force.duels(SPANS, pct) if a.theme == b.theme]
        for theme in THEMES:
            theme_losers = [loser for loser in losers if loser.theme == theme]
            expected.append((theme, pct, len(theme_losers), len(set(theme_losers))))
    assert_same_rows(
        overlaps.sweep_cutoffs(groups, col("span_id"), [50, 70, 90]), expected
    )


def test_clusters_match_connected_components(groups):
    cluster_by_span = {span: {span} for span in SPANS}
    for a, b in OVERLAP_PAIRS:
        merged = cluster_by_span[a] | cluster_by_span[b]
        cluster_by_span.update(dict.fromkeys(merged, merged))
    expected = [
        (span.span_id, min(ids), len(ids), len(set(themes)), min(starts), max(ends))
        for span, members in cluster_by_span.items()
        for ids, _, themes, _, starts, ends in [zip(*members)]
    ]
    actual_df = overlaps.cluster_spans(groups)
    assert_same_rows(
        actual_df.select("span_id", actual_df.colRegex("`cluster_.*`")), expected
    )


def test_traces_suppressed_spans_to_their_root(groups):
    sorted_pairs = sorted(OVERLAP_PAIRS, key=lambda pair: brute_force.strength(pair[0]))
    parent = {
        loser: winner for winner, loser in sorted_pairs if winner.theme == loser.theme
    }
    expected = []
    for span in parent:
        path = [parent[span]]
        while path[-1] in parent:
            path.append(parent[path[-1]])
        overlaps_root = brute_force.overlap(span, path[-1])
        expected.append(
            (span.span_id, path[0].span_id, path[-1].span_id, len(path), overlaps_root)
        )
    assert_same_rows(overlaps.trace_losers(groups), expected)


def test_greedy_selection_matches_brute_force(spark, groups):
    selected, expected = [], []
    for span in sorted(SPANS, key=brute_force.strength, reverse=True):
        blocker_id = next(
            (s.span_id for s in selected if brute_force.overlap(span, s)), None
        )
        selected += [span] * (blocker_id is None)
        expected.append((span.span_id, blocker_id is None, blocker_id))
    with force_multiple_partitions(spark):
        actual_df = overlaps.select_greedily(groups).select(
            "span_id", "kept", "blocked_by"
        )
        assert_same_rows(actual_df, expected)


def test_overlap_resolution_matches_worked_examples(spark):
    words = [f"w{n}" for n in range(13)]
    cases = {
        ("kind staff", "kind staff here"): (0, 1),
        ("kind", "kind staff"): (0, 1),
        ("kind", "very kind staff"): (1, 1),
        ("a", "a"): (1, 1),
        ("Kind, staff", "kind staff!"): (1, 0),
        ("so so kind", "so kind"): (1, 0),
        ("“kind”", "kind"): (1, 1),
        (" ".join(words[:10]), " ".join(words[3:])): (1, 1),
    }
    spans = [
        (2 * key + side, key, "theme", texts[side], 5 * side, 5 + 5 * side)
        for key, texts in enumerate(cases)
        for side in (0, 1)
    ]
    groups = SpanGroups.split(table(spark, spans, SPAN_SCHEMA))
    resolved_df = overlaps.settle_overlaps(groups, col("span_id")).select(
        "span_id", "relevant"
    )
    assert_same_rows(
        resolved_df, enumerate(flag for pair in cases.values() for flag in pair)
    )


def test_split_isolates_large_and_dense_groups(spark):
    duplicates = [Span(n, 1, "kind", "kind", 0, 4) for n in range(300)]
    long_spans = [Span(1000 + n, 2, "kind", "kind", 9 * n, 10**9) for n in range(30)]
    compact_spans = [
        Span(2000 + n, 3, "kind", "kind", 9 * n, 9 * n + 4) for n in range(400)
    ]
    crowded_spans = duplicates + long_spans + chain(401)
    spans_df = table(spark, crowded_spans + compact_spans, SPAN_SCHEMA)
    groups = SpanGroups.split(spans_df, max_spans=400)
    assert_same_rows(groups.compact.select(*spans_df.columns), compact_spans)
    assert_same_rows(groups.crowded.select(*spans_df.columns), crowded_spans)


def test_resolves_many_duplicates_without_pairwise_join(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "id AS span_id",
        "1L AS comment_unique_key",
        "if(id < 100000, 'calm', 'kind') AS theme",
        "'kind' AS theme_text",
        "0 AS theme_start_char",
        "4 AS theme_end_char",
    )
    assert ChecksumModel.label_of("kind") == "kind"
    relabelling = overlaps.Relabelling(ChecksumModel())
    resolved_df = overlaps.settle_overlaps(
        SpanGroups.split(duplicates_df), col("span_id"), across_themes=relabelling
    )
    assert_same_rows(
        resolved_df.groupBy("theme", "relevant").count(),
        [("kind", 0, 199_999), ("kind", 1, 1)],
    )


def test_rejects_unknown_match_mode():
    with pytest.raises(ValueError, match="match"):
        overlaps.Relabelling(ChecksumModel(), "label")
