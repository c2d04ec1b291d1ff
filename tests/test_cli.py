import json

import pytest

from spanloom.cli import main


def test_score_command_reads_and_writes_csv(spark, awkward_dir, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("comment_id,body\n1,Rude.\n2,fine\n3,NA\n")
    (tmp_path / "models.json").write_text(
        '{"Manners": "built-in", "Speed": "built-in"}'
    )
    (tmp_path / "exclusions.txt").write_text("Fine\n")
    main(
        ["score", "--file", f"{tmp_path}/in.csv", "--output", f"{tmp_path}/out.csv"]
        + ["--text-col", "body", "--na-as-null", "--word-models", awkward_dir]
        + [
            "--models",
            f"{tmp_path}/models.json",
            "--exclusions",
            f"{tmp_path}/exclusions.txt",
        ]
    )
    assert "Wrote 2 rows" in capsys.readouterr().out
    scored = spark.read.csv(f"{tmp_path}/out.csv", header=True).select(
        "theme_text", "relevant"
    )
    assert sorted(scored.collect()) == [("Rude", "0"), ("Rude", "1")]


def test_dump_command_reports_counts_and_step_timings(
    spark, awkward_dir, tmp_path, capsys, caplog
):
    # The truncated record is synthetic.
    (tmp_path / "_dump").write_text('cleaned_comment\nRude.\n"cut')
    (tmp_path / "models.json").write_text('{"Manners": "built-in"}')
    main(
        [
            "dump",
            "--file",
            f"{tmp_path}/_dump",
            "--output-dir",
            f"{tmp_path}/out",
            "--time-steps",
        ]
        + ["--schema", "cleaned_comment string", "--models", f"{tmp_path}/models.json"]
        + ["--word-models", awkward_dir, "--skip-models"]
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["records_scored"], report["records_set_aside"]) == (1, 1)
    assert "cleaning: 2 spans in" in caplog.text


def test_run_command_succeeds_without_comments(spark, awkward_dir, tmp_path, capsys):
    main(
        ["run", "--data-dir", awkward_dir, "--lake", str(tmp_path), "--up-id", "12345"]
    )
    summary = json.loads(capsys.readouterr().out)
    assert (summary["up_id"], summary["input_files"], summary["rows_written"]) == (
        12345,
        0,
        0,
    )


def test_run_command_accepts_custom_query_and_themes(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "models.json").write_text('{"Manners": "built-in"}')
    (tmp_path / "source.sql").write_text(
        "SELECT * FROM cleaned_comments WHERE comment_unique_key = :up_id LIMIT :cap"
    )
    main(
        ["run", "--data-dir", awkward_dir, "--lake", f"{tmp_path}/lake", "--up-id", "3"]
        + [
            "--source-sql",
            f"{tmp_path}/source.sql",
            "--models",
            f"{tmp_path}/models.json",
        ]
        + ["--word-models", awkward_dir, "--skip-models"]
    )
    scored = spark.read.parquet(json.loads(capsys.readouterr().out)["scored_folder"])
    assert sorted(
        scored.select("theme_text", "score", "relevant", "recommend").collect()
    ) == [
        ("Rude", 1.0, 0, None),
        ("Rude\xa0and", 0.5, 1, None),
        ("very", 0.875, 1, None),
    ]


def test_plan_command_writes_report_and_rejects_output_dir(
    spark, awkward_dir, tmp_path
):
    args = ["plan", "source_quality_report", "--data-dir", awkward_dir]
    main([*args, "--result", f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").count() == 10
    with pytest.raises(SystemExit, match="keeps no files"):
        main([*args, "--output-dir", str(tmp_path)])
