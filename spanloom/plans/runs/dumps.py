"""Score a large, possibly malformed CSV dump and produce a per-record audit."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.types import StructType

from spanloom.columns import ROW_ID, TEXT, quoted
from spanloom.functions.text import text_or_empty
from spanloom.models.interfaces import Annotator
from spanloom.operators.scoring import ScoringSteps, score_rows
from spanloom.runtime.scratch import transient_scratch
from spanloom.sources.csv_records import BAD_VALUE, IS_USABLE, PROBLEM, CsvOptions
from spanloom.sources.files import publish, read_csv_records, write_file
from spanloom.sources.reports import write_report
from spanloom.sources.uploads import NA_VALUES

DUMP_OPTIONS = CsvOptions(NA_VALUES, pad_short=False)

_AUDIT_COLUMNS = ("record_no", "problem", "rows_written", "relevant_rows")


def _build_record_audit(
    records: DataFrame, spans: DataFrame, output_dir: str
) -> DataFrame:
    span_counts = spans.groupBy("record_no").agg(
        count("*").alias("rows_written"), F.sum("relevant").alias("relevant_rows")
    )
    data_cols = [
        quoted(name) for name in records.drop(ROW_ID, PROBLEM, *_AUDIT_COLUMNS).columns
    ]
    observation = Observation()
    audit = (
        records.select("record_no", PROBLEM, *data_cols)
        .join(span_counts, "record_no", "left")
        .observe(
            observation,
            expr("count(*) AS records_read"),
            expr(f"count_if({IS_USABLE}) AS records_scored"),
            expr(f"count_if(NOT {IS_USABLE}) AS records_set_aside"),
            expr(f"count_if({PROBLEM} = '{BAD_VALUE}') AS records_with_bad_values"),
        )
        .withColumnRenamed(PROBLEM, "problem")
        .withColumns(
            {name: expr(f"nvl({name}, 0)") for name in span_counts.columns[1:]}
        )
    )
    audit = publish(audit, f"{output_dir}/records")
    write_report(records.sparkSession, output_dir, **observation.get)
    return audit


def score_csv_dump(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    output_dir: str,
    annotator: Annotator,
    steps: ScoringSteps,
    *,
    text_col: str = TEXT,
    options: CsvOptions = DUMP_OPTIONS,
) -> DataFrame:
    """Score a single CSV file of any name and size, parsed with the given `schema`.

    Returns one row per record: a 1-based `record_no`, its `problem` if any (see `parse_csv`), its
    fields, and its `rows_written` and `relevant_rows` counts. Bad values are replaced with null
    and the record is still scored. Records with any other problem have null fields and no spans.
    In scored records, null text is replaced with an empty string.

    Writes to `output_dir`: `records` (the returned rows), `scored_spans` (with the input fields
    and `record_no`), `faulty_records` (raw text of malformed records) and `report.json` (totals).
    """
    with transient_scratch(spark):
        parsed = read_csv_records(spark, path, schema, options)
        text = when(expr(IS_USABLE), text_or_empty(col(quoted(text_col))))
        records = parsed.records.withColumns(
            {text_col: text, "record_no": col(f"{ROW_ID}.row")}
        )
        write_file(
            parsed.faults.withColumn("file", lit(path)), f"{output_dir}/faulty_records"
        )

        usable = (
            records.filter(IS_USABLE).drop(PROBLEM).withColumn(ROW_ID, col("record_no"))
        )
        spans = score_rows(usable, annotator, steps, text_col=text_col)
        return _build_record_audit(
            records, publish(spans, f"{output_dir}/scored_spans"), output_dir
        )
