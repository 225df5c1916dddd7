"""The health report and the header check before a stream."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import jobs
from contrail.plans import report
from contrail.streaming import bronze


def test_every_section_reports_and_the_verdict_is_the_worst_line(spark, tables):
    lines = report.build_report(jobs.report_inputs(spark, tables)).orderBy("seq").collect()
    assert {r.section for r in lines} == set(report.SECTIONS)
    assert [r.detail for r in lines if r.metric == "SECTION FAILED"] == []
    worst = max(r.severity_rank for r in lines if r.section != report.SECTIONS[0])
    assert lines[0].severity_rank == worst and [r.seq for r in lines] == list(range(len(lines)))


def test_coverage_reads_each_flight_once(spark):
    read = spark.sparkContext.accumulator(0)

    def passed(month):
        read.add(1)
        return month

    bronze = spark.range(40).select(F.lit("2025").alias("ingest_year"),
                                    F.udf(passed)(F.when(F.col("id") < 30, "01").otherwise("03")).alias("ingest_month"))
    landed = spark.sql("SELECT explode(array(date'2025-01-01', date'2025-03-01', date'2025-04-01')) AS month")
    inputs = report.ReportInputs(spark, bronze=bronze, silver=None, rules=[], landed_months=landed, ingestion_events=None,
                                 refresh_events=None, gold={}, as_of=date(2025, 12, 1))
    lines = {metric: (value, detail) for _, metric, value, detail in report.coverage_lines(inputs)}
    assert lines["Missing in between"] == ("1", "2025-02") and lines["Landed but not in Bronze"] == ("1", "2025-04")
    assert lines["Newest month"][0] == "2025-03" and lines["Months in Bronze"] == ("2", "since 2025-01")
    assert read.value == 40


def test_a_missing_layer_fails_its_sections_alone(spark, rules):
    inputs = report.ReportInputs(spark, bronze=None, silver=None, rules=rules, landed_months=None, ingestion_events=None,
                                 refresh_events=None, gold={}, as_of=date(2025, 12, 1))
    built = report.build_report(inputs)
    assert {r.section for r in built.collect()} == set(report.SECTIONS)
    assert report.run_verdict(built).first().verdict != "OK"


def test_header_check_reads_headers_of_any_length(spark, tmp_path):
    # Made-up files: long column names, so that the header exceeds one read.
    names = [f"{'n' * 900}{i}" for i in range(200)]
    files = {"same": names, "swapped": [names[1], names[0], *names[2:]], "renamed": [*names[:-1], "other"]}
    for name, header in files.items():
        (tmp_path / f"{name}.csv").write_text(",".join(f'"{h}"' for h in header) + "\r\n" + "1," * 199 + "1\n")
    (tmp_path / "headeronly.csv").write_text(",".join(names))
    paths = [(f"file:{tmp_path}/{name}.csv",) for name in [*files, "headeronly", "absent"]]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    found = {r.path.rsplit("/", 1)[1]: r.changes for r in
             bronze.check_headers(spark.createDataFrame(paths, "path string"), schema).collect()}
    assert found == {"same.csv": [], "headeronly.csv": [], "swapped.csv": ["columns reordered"],
                     "renamed.csv": [f"removed column {names[-1]}", "added column other"],
                     "absent.csv": ["unreadable header"]}
