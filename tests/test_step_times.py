import json

from spanloom.operators.scoring import ScoringSteps, score_comments
from spanloom.plans.definitions import expand_includes, load_definition
from spanloom.plans.spans.post_processing import post_process_spans
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.timing import StepTimer
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, table


def test_timed_post_processing_preserves_output_and_reports_step_counts(
    spark, tiny_dir, tmp_path
):
    def count_spans(name):
        sql = expand_includes(
            f"SELECT count(*), sum(relevant)::BIGINT FROM {{{{{name}}}}}"
        )
        return collect_sorted_rows(run_sql(tiny_dir, sql))[0]

    scored_df = post_process_spans(spark, tiny_dir, str(tmp_path), time_steps=True)
    assert_same_rows(
        scored_df, run_sql(tiny_dir, load_definition("post_process_spans"))
    )
    report = json.loads((tmp_path / "report.json").read_text())
    counts = {
        step["step"]: (step["spans"], step["relevant_spans"])
        for step in report["steps"]
    }
    assert counts["filtering"] > counts["cleaning"] > counts["overlaps within themes"]
    assert counts["overlaps within themes"] == count_spans(
        "post_process_without_models"
    )
    assert (
        counts["overlaps across themes"]
        == counts["classification"]
        == count_spans("post_process_spans")
    )
    assert 0 < sum(step["seconds"] for step in report["steps"]) < report["seconds"]


def test_disabled_steps_are_not_timed(spark, awkward_dir):
    comments = table(spark, [(1, "Rude."), (2, "the")], "cleaned_comments")
    timer = StepTimer()
    score_comments(
        comments, Warehouse(spark, awkward_dir).annotator(), ScoringSteps(clock=timer)
    )
    steps = ["annotation", "cleaning", "overlaps within themes"]
    assert [(timing["step"], timing["spans"]) for timing in timer.laps] == [
        (step, 1) for step in steps
    ]
