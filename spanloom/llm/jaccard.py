"""Exact n-gram Jaccard similarity join using vertical partitioning (based on Rong et al., 2017).

The corpus shingles are ordered globally and range-partitioned into fragments. Each set is stored
as one segment per fragment. The overlap of a candidate pair is computed independently for each
fragment by joining the two segments, then summed per pair.

The result is the connected components of the similarity graph, so a pair is verified only if its
nodes are not yet known to be connected. Candidates are generated in rounds with an increasing
quota until none are deferred, so no edge that would change a component is missed.

Shingling: A-Z is lowercased and the text is split on ASCII whitespace. The set contains the
distinct n-grams of `width` words, or the whole sequence if it is shorter. Null texts and texts
without words have an empty set and match nothing. Shingles are compared by 57-bit hashes.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
)

from spanloom.llm.components import link_components
from spanloom.llm.corpus import (
    ID,
    TEXT,
    DistinctTexts,
    text_digest,
    stage_lookup_table,
    to_valid_text,
    unique_column_name,
)
from spanloom.llm.jaccard_candidates import (
    TILE_SETS,
    closest_pairs,
    leader_pairs,
    open_buckets,
    prefix_postings,
)
from spanloom.llm.jaccard_links import link_counts
from spanloom.llm.shingles import build_ordered_shingle_sets
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.skew import join_skewed

_FIRST_QUOTA, _QUOTA_GROWTH = 4, 16


def _split_into_segments(sets: DataFrame) -> DataFrame:
    """Split each set into segments at the fragment boundaries of the global order."""
    segments_expr = "transform(cuts, cut -> struct(cut.fragment, slice(shared, cut.first, cut.length)))"
    return sets.selectExpr(
        "node", "size", f"inline({segments_expr}) AS (fragment, segment)"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, segments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and return the pairs that meet `threshold`."""
    left, right = (
        segments.toDF(side, f"size_{side}", "fragment", f"of_{side}") for side in "ab"
    )
    segment_pairs = pairs.join(left, "a").join(right, ["b", "fragment"])
    overlaps = segment_pairs.groupBy("a", "b", expr("size_a + size_b AS sizes")).agg(
        F.sum(size(array_intersect("of_a", "of_b"))).alias("overlap")
    )
    is_match = f"overlap * {threshold.denominator} >= (sizes - overlap) * {threshold.numerator}"
    return overlaps.filter(is_match).select("a", "b")


def _find_components(sets: DataFrame, threshold: Fraction, tile_sets: int) -> DataFrame:
    """Return (`node`, `root`) for each set that matches at least one other set."""
    segments = _split_into_segments(sets)
    postings = prefix_postings(sets, threshold)
    set_stats = sets.selectExpr("node", "size", "size(shared) AS n_shared", "sketch")
    checked = stage(leader_pairs(postings), "leader-pairs")
    roots = link_components(_verify_candidate_pairs(checked, segments, threshold))
    for iteration in count():
        labelled = postings.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        members = open_buckets(labelled)
        if members is None:
            return roots
        members = stage(members.join(set_stats, "node"), "open-members")
        postings = members.select(postings.columns)

        quota = _FIRST_QUOTA * _QUOTA_GROWTH**iteration
        candidates = closest_pairs(members, threshold, quota, tile_sets)
        candidates = candidates.groupBy("a", "b").agg(F.max("more").alias("more"))
        candidates, n_truncated = stage_and_count(candidates, "closest-pairs", "more")
        pairs = candidates.select("a", "b")
        edges = _verify_candidate_pairs(
            pairs.join(checked, ["a", "b"], "left_anti"), segments, threshold
        )
        roots = link_components(edges.union(roots))
        checked = checked.union(pairs)
        if not n_truncated:
            return roots


def _assign_components(
    docs: DataFrame,
    id_expr: Column,
    text_col: str,
    width: int,
    min_similarity: float,
    tile_sets: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `id`, `digest`, shingle set `size`, and component `root`."""
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Expected a positive width and a threshold above 0 and at most 1"
        )
    corpus = DistinctTexts.of(docs, text_col, id_expr)
    sets = build_ordered_shingle_sets(corpus, width, threshold)
    sets = stage(sets.withColumn("node", monotonically_increasing_id()), "shingle-sets")
    candidate_sets = sets.filter("sketch != X''")
    roots = _find_components(candidate_sets, threshold, tile_sets)
    texts = sets.join(roots, "node", "left")
    columns = ["digest", "size", "nvl(root, node) AS root"]
    if count_links:
        copies = stage(
            corpus.members.groupBy("digest").agg(F.count("*").alias("copies")), "copies"
        )
        match_counts = link_counts(
            candidate_sets.join(copies, "digest"), threshold, tile_sets
        )
        texts = texts.join(copies, "digest").join(match_counts, "node", "left")
        columns.append("if(size = 0, 0, copies - 1 + nvl(others, 0)) AS n_links")
    return corpus.members.join(texts.selectExpr(*columns), "digest")


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = ID,
    text_col: str = TEXT,
    tile_sets: int = TILE_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return `id_col`, `n_shingles`, `component_id` and `component_size` for every row.

    Two rows match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest non-null id in the connected component. Matching uses text only,
    so duplicate rows each produce an output row and a shared id does not connect rows. Other
    columns are ignored, and empty input produces empty output.

    `count_links` adds `n_links`, the number of other rows that a row matches, including exact
    duplicates. This distinguishes chains from cliques, but requires comparing all distinct texts
    in a group.
    """
    members = _assign_components(
        docs, col(id_col), text_col, width, threshold, tile_sets, count_links
    )
    members = stage(members.drop("digest"), "jaccard-members")
    components = members.groupBy("root").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    )
    return join_skewed(members, components, "root").select(
        col("id").alias(id_col),
        expr("size AS n_shingles"),
        expr("if(size = 0, id, first) AS component_id"),
        expr("if(size = 0, 1, n) AS component_size"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Deduplicate to one row per component, choosing a row with the smallest id (nulls last).

    All columns are preserved. Rows without words match nothing, so they are always kept.
    """
    id_expr = struct(isnull(id_col).alias("missing"), col(id_col).alias("id"))
    members = _assign_components(
        docs, id_expr, text_col, width, threshold, TILE_SETS
    ).filter("size > 0")
    members = stage(members, "jaccard-members")
    components = members.groupBy("root").agg(
        expr("min(struct(id, digest)) first"), expr("count(*) n")
    )
    canonical = stage_lookup_table(
        components.filter("n > 1").select("root", "first.*"), "jaccard-winners"
    )
    duplicate_digests = (
        members.join(canonical, "root", "left_semi").select("digest").distinct()
    )
    duplicate_digests = stage_lookup_table(duplicate_digests, "jaccard-contested")

    digest_key = unique_column_name(docs, "digest")
    id_key = unique_column_name(docs, "identity")
    keyed_docs = docs.withColumns(
        {digest_key: text_digest(to_valid_text(text_col)), id_key: id_expr}
    )
    unique_docs = keyed_docs.join(
        duplicate_digests.toDF(digest_key), digest_key, "left_anti"
    )
    canonical_docs = keyed_docs.join(
        canonical.drop("root").toDF(id_key, digest_key),
        [id_key, digest_key],
        "left_semi",
    )
    deduplicated = unique_docs.unionByName(canonical_docs.dropDuplicates([digest_key]))
    return deduplicated.drop(digest_key, id_key)
