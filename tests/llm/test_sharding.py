import itertools
import random
import zlib
from collections import Counter, defaultdict

from spanloom.llm import sharding
from spanloom.llm.sharding import assign_shards, shard_documents
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, table


def check_shard_sizes(manifest):
    """Assert that slots are contiguous within each shard and return the shard sizes."""
    shards = defaultdict(list)
    for row in manifest:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row.size for row in shards[shard]) for shard in range(len(shards))]


def test_colocates_duplicates_and_assigns_edge_case_rows(spark):
    texts = [generate_text(5 + n % 40, n) for n in range(400)] + [
        generate_text(20, n % 12) for n in range(60)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    manifest = shard_documents(documents(spark, rows), 4).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in manifest],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded],
    )
    loads = check_shard_sizes(manifest)
    assert len(loads) == 4 and max(loads) - min(loads) < 2 * sum(loads) / len(rows)
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {d for _, d in encoded}
    )


def test_splits_oversized_group_across_shards(spark):
    texts = [generate_text(10, n if n % 3 else "hot") for n in range(900)]
    manifest = shard_documents(documents(spark, enumerate(texts)), 8).collect()
    loads = check_shard_sizes(manifest)
    assert max(loads) < 1.03 * min(loads)
    hot_key_counts = Counter(row.shard for row in manifest if row.doc_id % 3 == 0)
    assert max(hot_key_counts.values()) * (len(texts[0]) + 1) > 0.9 * max(loads)


def test_assigns_oversized_document_without_splitting(spark):
    texts = [
        generate_text(50_000, "long"),
        *(generate_text(20, seed) for seed in range(200)),
    ]
    manifest = shard_documents(documents(spark, enumerate(texts)), 4).collect()
    assert_same_rows(
        [row[:2] for row in manifest], [(n, len(t) + 1) for n, t in enumerate(texts)]
    )
    for shard in {row.shard for row in manifest}:
        slots = sorted(row.slot for row in manifest if row.shard == shard)
        assert 0 <= shard < 4 and slots == list(range(len(slots)))


def test_swaps_documents_between_full_shards_to_reduce_edge_cut(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(4)
    ]
    dangling_edges = [(None, 1), (1, 9999)]
    docs = documents(spark, [(n, f"{n:05}") for n in range(400)])
    manifest = shard_documents(
        docs, 4, table(spark, edges + dangling_edges, "a bigint, b bigint")
    )
    manifest = manifest.collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in manifest}
    assert max(check_shard_sizes(manifest)) <= 1.01 * 600
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges) < 0.25 * len(
        edges
    )


def test_colocates_small_groups_and_balances_shards_without_singletons(spark):
    texts = [
        generate_text(10 + group % 30, group)
        for group in range(300)
        for _ in range(2 + group % 29)
    ]
    random.Random(0).shuffle(texts)
    manifest = shard_documents(documents(spark, enumerate(texts)), 8).collect()
    loads = check_shard_sizes(manifest)
    assert all(abs(8 * load / sum(loads) - 1) < 0.02 for load in loads)
    assert len({(row.text_crc32, row.shard) for row in manifest}) <= 300 + 7


def test_finds_minimum_bisection_of_small_graph(spark):
    edges = [(a, b) for a, b in itertools.combinations(range(8), 2) if a % 2 == b % 2]
    edges.append((6, 7))
    nodes_df = table(
        spark, [(node, 1) for node in range(8)], "node bigint, size bigint"
    )
    first_shard_df = assign_shards(
        nodes_df, table(spark, edges, "a bigint, b bigint"), 2
    ).filter("shard = 0")

    def count_cut_edges(partition):
        return sum((a in partition) != (b in partition) for a, b in edges)

    partition = {row.node for row in first_shard_df.collect()}
    assert len(partition) == 4 and count_cut_edges(partition) == min(
        map(count_cut_edges, itertools.combinations(range(8), 4))
    )


def test_balances_1000_shards_and_colocates_duplicates(spark):
    docs = documents(spark, [(n, f"{n % 3_000:05}") for n in range(6_000)])
    manifest = shard_documents(docs, 1_000).collect()
    assert check_shard_sizes(manifest) == [36] * 1_000
    assert len({(row.text_crc32, row.shard) for row in manifest}) == 3_000


def test_selects_feasible_move_after_full_page_of_rejected_moves(spark):
    page_size = sharding._MOVE_CLASSES
    moves_df = spark.range(page_size + 1).selectExpr(
        "id AS move_class",
        "0 AS shard",
        f"if(id < {page_size}, 1, 2) AS target",
        "1 size",
        "1 gain",
    )
    load_bounds = sharding._ShardLoadBounds(lower=0, upper=page_size, filler=0)
    actual = sharding._select_feasible_moves_paged(
        moves_df, [page_size + 1, page_size, 0], load_bounds
    )
    assert actual == ([page_size], [page_size, page_size, 1])


def test_empty_corpus_returns_empty_manifest(spark):
    assert shard_documents(documents(spark, [])).collect() == []
