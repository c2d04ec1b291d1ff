"""Compare approximate and exact results on data whose cardinality exceeds sketch capacity."""

import pytest

from spanloom.plans.definitions import expand_includes
from spanloom.plans.reports.sketches import (
    approx_frequent_phrases,
    approx_score_quantiles,
    approx_theme_reach,
)
from tests.awkward import build_model_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables


def write_spans(spark, data_dir, copies=1):
    spans = spark.range(0, 150_000 * copies, numPartitions=5).selectExpr(
        "id % 150000 AS n", "id"
    )
    spans.selectExpr(
        "id AS span_id",
        "n div 2 AS comment_unique_key",
        "nullif(if(n % 3 = 0, 1, pmod(xxhash64(n), 20)), 0) AS up_id",
        "if(n % 5 = 0, 'Speed', 'Warmth') AS theme",
        "if(n % 7 = 0, '', if(n % 2 = 0, 'A', 'a') || floor(pow(3e6, n / 150000))) AS theme_text",
        "float(if(n % 3 = 1, 0.75, 0.5 + pmod(xxhash64(n, 1), 100000) / 200000)) AS score",
    ).write.parquet(f"{data_dir}/span_candidates.parquet")
    return write_tables(data_dir, **build_model_tables())


@pytest.fixture(scope="module")
def spans_dir(spark, tmp_path_factory):
    return write_spans(spark, tmp_path_factory.mktemp("spans"))


def test_approx_reach_is_within_tolerance_and_ignores_duplicates(
    spark, spans_dir, tmp_path
):
    sql = """SELECT up_id, theme, count(*), count(DISTINCT comment_unique_key)
             FROM span_candidates WHERE up_id IS NOT NULL GROUP BY CUBE (up_id, theme)"""
    exact = {row[:2]: row[2:] for row in collect_sorted_rows(run_sql(spans_dir, sql))}
    reach_df = approx_theme_reach(spark, spans_dir, str(tmp_path))
    assert reach_df.count() == len(exact)
    for level, up_id, theme, hits, comments in reach_df.collect():
        assert level == (
            "_".join(["org"] * bool(up_id) + ["theme"] * bool(theme)) or "all"
        )
        assert (hits, comments) == (
            exact[up_id, theme][0],
            pytest.approx(exact[up_id, theme][1], 0.04),
        )

    size_df = spark.read.parquet(f"{tmp_path}/reach_sketches").selectExpr(
        "max(length(sketch))"
    )
    assert size_df.first()[0] < 70_000
    doubled_df = approx_theme_reach(
        spark, write_spans(spark, tmp_path / "doubled", copies=2)
    )
    assert_same_rows(doubled_df.drop("hits"), reach_df.drop("hits"))


def test_quantile_rank_error_is_within_half_a_percent(spark, spans_dir):
    scores = run_sql(
        spans_dir, "SELECT theme, score::DOUBLE AS score FROM span_candidates"
    ).to_pandas()
    quantiles = approx_score_quantiles(spark, spans_dir).collect()
    assert len(quantiles) == 14
    for theme, pct, span_count, score in quantiles:
        theme_scores = scores.score[scores.theme == theme]
        assert span_count == len(theme_scores) and (theme_scores == score).any()
        assert (
            (theme_scores < score).mean() - 0.005
            <= pct / 100
            <= (theme_scores <= score).mean() + 0.005
        )


@pytest.mark.parametrize("folder", ["spans_dir", "awkward_dir"])
def test_includes_all_frequent_phrases_and_excludes_rare_ones(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = "SELECT {{lowered(theme_text)}}, count(*) FROM span_candidates GROUP BY 1"
    exact = dict(collect_sorted_rows(run_sql(data_dir, expand_includes(sql))))
    total = sum(exact.values())
    estimates = approx_frequent_phrases(spark, data_dir).collect()
    assert {row.phrase for row in estimates} >= {
        p for p, n in exact.items() if n >= total / 1000
    }
    for phrase, span_count, total_spans in estimates:
        assert total_spans == total
        assert abs(span_count - exact[phrase]) <= total / 2000 <= exact[phrase]
