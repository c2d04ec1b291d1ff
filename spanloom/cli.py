"""The command line: serve one run request, score files, or run a ready-made plan."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spanloom.columns import TEXT
from spanloom.models import neural
from spanloom.models.interfaces import Annotator
from spanloom.models.word_spans import WordAnnotator
from spanloom.operators.overlaps import Relabelling
from spanloom.operators.scoring import ScoringSteps
from spanloom.operators.selection import EXPORT_CAP
from spanloom.plans.catalog import all_plans
from spanloom.plans.runs.dumps import score_csv_dump
from spanloom.plans.runs.files import score_files
from spanloom.plans.runs.score_once import serve_request_once
from spanloom.plans.runs.scoring import serve_request
from spanloom.plans.runs.shards import attempt_shards
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.claims import LEASE_SECONDS
from spanloom.runtime.filesystem import read_text
from spanloom.runtime.session import get_session
from spanloom.runtime.timing import StepTimer
from spanloom.sources.files import write_file
from spanloom.sources.settings import is_available, read_exclusions, read_themes
from spanloom.sources.source_queries import sql_source
from spanloom.sources.tables import register_views
from spanloom.sources.uploads import NA_VALUES
from spanloom.training.learnt_models import LearntModels


def _build_trained_steps(spark: SparkSession, args: argparse.Namespace) -> ScoringSteps:
    steps = ScoringSteps()
    if is_available(spark, "classification", args.classifier):
        steps = replace(
            steps, classifier=neural.spacy_classifier(spark, args.classifier)
        )
    if is_available(
        spark, "overlaps across themes", args.neighbours, args.label_encoder
    ):
        model = neural.estimator_predictor(
            spark, args.neighbours, args.label_encoder, args.encoder
        )
        steps = replace(steps, relabelling=Relabelling(model))
    return steps


def _load_models(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Annotator | None, ScoringSteps | None]:
    if args.learnt_models:
        models = LearntModels.load(spark, args.learnt_models)
        annotator = models.annotator
        steps = (
            ScoringSteps()
            if args.skip_models
            else ScoringSteps(classifier=models.classifier)
        )
    elif not args.models:
        return None, None
    elif args.word_models:
        warehouse = Warehouse(spark, args.word_models)
        themes = read_themes(spark, args.models, args.thresholds)
        annotator = WordAnnotator(warehouse.model_words, themes)
        steps = ScoringSteps() if args.skip_models else warehouse.model_steps()
    else:
        themes = read_themes(spark, args.models, args.thresholds)
        annotator = neural.spacy_annotator(themes, args.load_mode)
        steps = (
            ScoringSteps() if args.skip_models else _build_trained_steps(spark, args)
        )
    timer = StepTimer() if args.time_steps else None
    exclusions = read_exclusions(spark, args.exclusions)
    return annotator, replace(steps, exclusions=exclusions, clock=timer)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict()))


def _run_request(spark: SparkSession, args: argparse.Namespace) -> None:
    annotator, steps = _load_models(spark, args)
    source = None
    if args.source_sql:
        register_views(spark, args.data_dir)
        source = sql_source(read_text(spark, args.source_sql))
    request_fields = ("up_id", "run_date", "run_id", "email", "score_once")
    request = {name: getattr(args, name) for name in request_fields}
    options = {
        "source": source,
        "annotator": annotator,
        "steps": steps,
        "cap": args.cap,
    }
    summary = serve_request(spark, args.data_dir, args.lake, **request, **options)
    print(json.dumps(summary.asDict(), default=str, indent=2))


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    annotator, steps = _load_models(spark, args)
    request = (args.data_dir, args.lake, args.up_id, args.run_date, args.run_id)
    options = {"annotator": annotator, "steps": steps, "email": args.email}
    _print_rows(serve_request_once(spark, *request, **options))


def _score_shards(spark: SparkSession, args: argparse.Namespace) -> None:
    job_args = (args.folder, args.lake, args.run_id, *_load_models(spark, args))
    options = {
        name: getattr(args, name) for name in ("schema", "text_col", "lease_seconds")
    }
    outcomes_df = attempt_shards(spark, *job_args, **options)
    _print_rows(outcomes_df.sort("shard"))
    if failed_count := outcomes_df.filter("outcome = 'failed'").count():
        raise SystemExit(
            f"{failed_count} files failed; mend them and run the same command again"
        )


def _score_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    job_args = (args.file, args.schema, args.output_dir, *_load_models(spark, args))
    score_csv_dump(spark, *job_args, text_col=args.text_col)
    print(read_text(spark, f"{args.output_dir}/report.json"))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    _, rows_written = score_files(
        spark,
        args.output,
        *_load_models(spark, args),
        input_file=args.file,
        input_folder=args.folder,
        schema=args.schema,
        text_col=args.text_col,
        na_values=NA_VALUES if args.na_as_null else (),
        recursive=args.recursive,
        row_major=args.load_mode == "all",
        replace=args.replace,
        per_file_report=args.per_file_report,
        set_aside=args.set_aside,
    )
    print(f"Wrote {rows_written} rows to {args.output}")


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = all_plans()[args.name]
    plan_params = inspect.signature(plan).parameters.keys() & {
        "output_dir",
        "check_date",
    }
    if args.output_dir and "output_dir" not in plan_params:
        raise SystemExit(
            f"{args.name} keeps no files of its own; use --result to save its rows"
        )
    result_df = plan(
        spark, args.data_dir, **{name: getattr(args, name) for name in plan_params}
    )
    if args.result:
        print(f"Wrote {write_file(result_df, args.result)} rows to {args.result}")
    else:
        result_df.show()


def _add_model_options(parser: argparse.ArgumentParser, required: bool) -> None:
    description = (
        None
        if required
        else "Without the first two, the tables' models and settings are used."
    )
    group = parser.add_argument_group("models", description)
    model_source = group.add_mutually_exclusive_group(required=required)
    model_source.add_argument("--models", help="JSON object from theme to model")
    model_source.add_argument(
        "--learnt-models", help="the models that train_and_score_comments saved"
    )
    group.add_argument(
        "--time-steps", action="store_true", help="log rows and seconds per step"
    )
    group.add_argument("--thresholds", help="JSON object from theme to threshold")
    group.add_argument("--exclusions", help="text file of span texts to ignore")
    group.add_argument(
        "--load-mode", choices=["sequential", "all"], default="sequential"
    )
    group.add_argument(
        "--word-models", help="use the built-in models from this folder's tables"
    )
    group.add_argument(
        "--classifier", help="spaCy text categoriser, as folder or archive"
    )
    group.add_argument("--neighbours", help="saved scikit-learn neighbour model")
    group.add_argument("--label-encoder", help="its saved label encoder")
    group.add_argument("--encoder", default=neural.DEFAULT_SENTENCE_ENCODER)
    group.add_argument(
        "--skip-models", action="store_true", help="no classifier, no neighbours"
    )


def _add_request_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder with the tables, or catalog:<db>"
    )
    parser.add_argument(
        "--lake", required=True, help="root of the raw and scored folders"
    )
    parser.add_argument("--up-id", required=True, help="the organisation")
    parser.add_argument("--run-date", help="yyyy-mm-dd; today by default")
    parser.add_argument("--run-id", help="generated by default")
    parser.add_argument("--email", help="the requester's address, for the run's record")
    _add_model_options(parser, required=False)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_run_request)
    _add_request_options(parser)
    parser.add_argument(
        "--score-once", action="store_true", help="skip comments scored before"
    )
    parser.add_argument(
        "--cap", type=int, default=EXPORT_CAP, help="most comments to export"
    )
    parser.add_argument(
        "--source-sql", help="file with a query using :up_id, :run_date and :cap"
    )


def _add_catch_up_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_run_catch_up)
    _add_request_options(parser)


def _add_shards_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_score_shards)
    parser.add_argument(
        "--folder", required=True, help="Parquet and CSV files, at any depth"
    )
    parser.add_argument("--lake", required=True, help="root of the scored folders")
    parser.add_argument(
        "--run-id", required=True, help="give it again to retry the run"
    )
    parser.add_argument(
        "--lease-seconds",
        type=float,
        default=LEASE_SECONDS,
        help="when a silent attempt is dead",
    )
    parser.add_argument("--text-col", default=TEXT)
    parser.add_argument("--schema", help="column types, as in 'id bigint, text string'")
    _add_model_options(parser, required=True)


def _add_dump_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_score_dump)
    parser.add_argument(
        "--file", required=True, help="one CSV file of any name and size"
    )
    parser.add_argument(
        "--schema", required=True, help="its columns, as in 'id int, text string'"
    )
    parser.add_argument("--output-dir", required=True)
    parser.add_argument("--text-col", default=TEXT)
    _add_model_options(parser, required=True)


def _add_score_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_score)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--file", help="one Parquet or CSV file")
    source.add_argument("--folder", help="a folder of Parquet and CSV files")
    parser.add_argument(
        "--output", required=True, help="folder to write; CSV if it ends in .csv"
    )
    parser.add_argument(
        "--replace", action="store_true", help="write over earlier output"
    )
    parser.add_argument(
        "--per-file-report", help="folder for the row counts of each input file"
    )
    parser.add_argument(
        "--set-aside", help="folder for faulty CSV records; default beside output"
    )
    parser.add_argument("--text-col", default=TEXT)
    parser.add_argument("--schema", help="column types, as in 'id bigint, text string'")
    parser.add_argument("--recursive", action="store_true", help="read subfolders too")
    parser.add_argument(
        "--na-as-null", action="store_true", help="read 'NA' and its like as null"
    )
    _add_model_options(parser, required=True)


def _add_plan_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_run_plan)
    parser.add_argument(
        "name", choices=list(all_plans()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with the tables, or catalog:<db>"
    )
    parser.add_argument("--output-dir", help="where a job keeps the files it writes")
    parser.add_argument(
        "--check-date", type=date.fromisoformat, help="scoring day; default today"
    )
    parser.add_argument(
        "--result", help="write the returned rows here instead of showing some"
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spanloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    _add_run_options(
        commands.add_parser("run", help="export and score one organisation's comments")
    )
    _add_score_options(
        commands.add_parser("score", help="score a file or a folder of comments")
    )
    _add_catch_up_options(
        commands.add_parser(
            "catch-up", help="score an organisation's unscored comments"
        )
    )
    _add_shards_options(
        commands.add_parser("shards", help="score each file of a folder on its own")
    )
    _add_dump_options(
        commands.add_parser("dump", help="score a CSV dump and account for each record")
    )
    _add_plan_options(
        commands.add_parser("plan", help="run a ready-made job or report")
    )
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("spanloom").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or get_session(), args)
