"""Test streaming jobs by processing all available input, then restarting with new files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spanloom.operators.scoring import ScoringSteps
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.session import overridden
from spanloom.sources.tables import SCHEMAS
from spanloom.streaming.arrivals import read_file_stream
from spanloom.streaming.spans import CommentScoring, DailyMetrics, OverlapResolution
from spanloom.streaming.warehouse import CommentExport, FactDeduplication
from tests.support import arrow_table, assert_same_rows, at

NOW = at("2024-06-01T12:00")
LONG_AGO = at("2020-01-01T00:30")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that adds a file to a table's landing directory and returns its stream."""

    def add_file(table_name, *rows):
        landing_dir = tmp_path / table_name
        landing_dir.mkdir(exist_ok=True)
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(
            arrow_table(rows, SCHEMAS[table_name]),
            landing_dir / f"{file_index}.parquet",
        )
        return read_file_stream(spark, str(landing_dir), table_name)

    return add_file


def remove_last_commit(job):
    """Delete the latest checkpoint commit to simulate a failure just before the batch commits."""
    commits_dir = Path(job.root, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    for checksum in commits_dir.glob(f".{last_batch_id}.*"):
        checksum.unlink()


def make_candidate(span_id, text, start, score=1.0, scored_at=NOW, theme="Warmth"):
    return (
        span_id,
        1,
        None,
        theme,
        text,
        start,
        start + len(text),
        0,
        1,
        score,
        scored_at,
    )


def test_deduplicates_facts_regardless_of_lateness(spark, land, tmp_path):
    job = FactDeduplication(spark, f"{tmp_path}/job")
    first_fact = (1, 5, None, NOW)
    late_fact = (1, 6, LONG_AGO, LONG_AGO)
    job.start(land("comment_facts", first_fact, first_fact)).awaitTermination()
    job.start(
        land("comment_facts", (1, 5, NOW, LONG_AGO), late_fact)
    ).awaitTermination()
    assert_same_rows(job.result(), [first_fact, late_fact])


def test_drops_duplicates_within_watermark(spark, land, tmp_path):
    job = FactDeduplication(spark, f"{tmp_path}/job")
    first_fact = (1, 5, None, NOW)
    for row in (first_fact, (1, 5, None, at("2024-06-02"))):
        job.start(land("comment_facts", row), horizon="7 days").awaitTermination()
    assert_same_rows(job.result(), [first_fact])


def test_joins_texts_and_facts_in_either_arrival_order(spark, land, tmp_path):
    job = CommentExport(spark, f"{tmp_path}/job")
    job.start(
        land("cleaned_comments", (1, "text first"), (3, None), (4, "no fact")),
        land("comment_facts", (2, 5, None, NOW), (3, 5, NOW, NOW)),
    ).awaitTermination()
    job.start(
        land("cleaned_comments", (2, ""), (1, "text first")),
        land(
            "comment_facts",
            (1, 5, NOW, LONG_AGO),
            (1, 5, at("2024-06-01"), NOW),
            (2, 5, None, NOW),
        ),
    ).awaitTermination()
    assert_same_rows(job.result(), [(1, 5, NOW.date(), "text first"), (2, 5, None, "")])


def test_export_replay_is_idempotent_and_tracks_unmatched_facts(spark, land, tmp_path):
    job = CommentExport(spark, f"{tmp_path}/job")
    facts = [(key, 5, None, NOW) for key in (1, 2, 3)]
    job.start(
        land("cleaned_comments", (1, "a")), land("comment_facts", *facts)
    ).awaitTermination()
    remove_last_commit(job)
    job.start(
        land("cleaned_comments", (2, "b")), land("comment_facts", *facts)
    ).awaitTermination()
    assert_same_rows(job.result(), [(1, 5, None, "a"), (2, 5, None, "b")])
    assert_same_rows(job.waiting(), [(3, 5, None)])


def test_skewed_join_key_is_split_across_tasks(spark, tmp_path):
    batch_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "if(id < 100, id % 50, 7L) AS comment_unique_key",
        "if(id < 50, null, id) AS up_id",
        "date(null) AS posted_date",
        "if(id < 50, 'text', null) AS cleaned_comment",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    job = CommentExport(spark, f"{tmp_path}/job")
    with overridden(spark, skew_join_conf):
        job.write_batch(batch_df, 0)
    hot_key_counts = (
        job.result()
        .filter("comment_unique_key = 7")
        .groupBy("_metadata.file_name")
        .count()
    )
    rows_per_task = [row_count for _, row_count in hot_key_counts.collect()]
    assert sum(rows_per_task) == 39_901 and max(rows_per_task) <= 20_000
    assert job.result().count() == 39_950


def test_comments_are_scored_once_even_if_a_batch_is_replayed(
    spark, land, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir)
    models = warehouse.annotator(), ScoringSteps(
        warehouse.exclusions, classifier=warehouse.classifier()
    )
    job = CommentScoring(spark, f"{tmp_path}/job")
    job.start(
        land("cleaned_comments", (1, "rude"), (1, "rude"), (2, None)), *models
    ).awaitTermination()
    remove_last_commit(job)
    job.start(
        land("cleaned_comments", (1, "rude"), (3, "slow?"), (4, "Fine")), *models
    ).awaitTermination()
    assert_same_rows(
        job.result().selectExpr(
            "comment_unique_key", "theme_text", "relevant", "recommend IS NULL"
        ),
        [(1, "rude", 1, False), (3, "slow?", 1, False), (3, "slow?", 0, True)],
    )


def test_late_spans_update_relevance_and_are_compared_with_suppressed_spans(
    spark, land, awkward_dir, tmp_path
):
    themes = Warehouse(spark, awkward_dir).themes
    job = OverlapResolution(spark, f"{tmp_path}/job")

    def resolve_batch(*spans):
        job.start(land("span_candidates", *spans), themes).awaitTermination()
        return dict(job.result().select("span_id", "relevant").collect())

    assert resolve_batch(
        make_candidate(2, "so so", 5), make_candidate(9, "so so so", 5, 0.1)
    ) == {2: 1}
    assert resolve_batch(make_candidate(1, "so so", 0, scored_at=LONG_AGO)) == {
        1: 1,
        2: 0,
    }
    remove_last_commit(job)
    late_spans = make_candidate(3, "so so", 10), make_candidate(
        4, "so so so", 0, theme="Speed"
    )
    assert resolve_batch(*late_spans) == {1: 1, 2: 0, 3: 0, 4: 1}


def test_resolves_overlaps_for_comment_with_many_spans(
    spark, land, awkward_dir, tmp_path
):
    job = OverlapResolution(spark, f"{tmp_path}/job")
    stream = land(
        "span_candidates",
        *(make_candidate(span_id, "so kind", 0) for span_id in range(400)),
    )
    job.start(stream, Warehouse(spark, awkward_dir).themes).awaitTermination()
    relevance_df = job.result().select("span_id", "relevant")
    assert_same_rows(
        relevance_df, [(span_id, int(span_id == 0)) for span_id in range(400)]
    )


def test_late_rows_are_aggregated_by_event_date(spark, land, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir)
    settings = warehouse.themes, warehouse.exclusions
    job = DailyMetrics(spark, f"{tmp_path}/job")
    job.start(
        land("span_candidates", make_candidate(1, "kind", 0)), *settings
    ).awaitTermination()
    assert_same_rows(job.result(), [(NOW.date(), "Warmth", 1, 1, 1.0)])

    remove_last_commit(job)
    new_spans = make_candidate(2, "kind", 0, 0.5), make_candidate(
        3, "Fine", 0, scored_at=LONG_AGO
    )
    job.start(land("span_candidates", *new_spans), *settings).awaitTermination()
    assert_same_rows(
        job.result(),
        [(NOW.date(), "Warmth", 2, 2, 0.75), (LONG_AGO.date(), "Warmth", 1, 0, None)],
    )


def test_micro_batch_is_scored_with_aqe_enabled(spark, land, awkward_dir, tmp_path):
    annotator = Warehouse(spark, awkward_dir).annotator()
    aqe_settings = []

    class SpyAnnotator:
        def annotate(self, df, text, keep):
            aqe_settings.append(df.sparkSession.conf.get("spark.sql.adaptive.enabled"))
            return annotator.annotate(df, text, keep)

    job = CommentScoring(spark, f"{tmp_path}/job")
    job.start(
        land("cleaned_comments", (1, "rude")), SpyAnnotator(), ScoringSteps()
    ).awaitTermination()
    assert aqe_settings == ["true"] and job.result().count() == 1
