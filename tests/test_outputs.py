"""Tables and fitted state that callers name can be read again; inputs can come from CSV."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabsmith.jobs import epidemic, loans, passengers
from tabsmith.jobs.intake import import_sources
from tabsmith.plans import epidemic as epidemic_plan
from tabsmith.plans.loans import LoanRiskModel, score_loan_requests
from tabsmith.plans.passengers import SurvivalModel, score_survival_requests
from tabsmith.sources.readers import SchemaMismatch, import_csv, read_table


def test_saved_survival_model_scores_as_fitted(spark, small_dir, tmp_path):
    path = str(tmp_path / "model")
    fitted = passengers.fit_survival_model(spark, small_dir, path).fitted
    requests = passengers._requests(spark, small_dir)
    got = score_survival_requests(requests, SurvivalModel.load(spark, path))
    want = score_survival_requests(requests, fitted)
    assert got.count() > 0 and got.exceptAll(want).isEmpty()


def test_saved_loan_model_scores_as_fitted(spark, small_dir, tmp_path):
    path = str(tmp_path / "model")
    fitted = loans.fit_loan_model(spark, small_dir, path).fitted
    requests = loans._requests(spark, small_dir)
    got = score_loan_requests(requests, LoanRiskModel.load(spark, path))
    assert got.count() > 0 and got.exceptAll(score_loan_requests(requests, fitted)).isEmpty()


@pytest.mark.parametrize("job", [loans.ingest_applicants, passengers.ingest_passengers])
def test_quality_report_holds_the_rows_with_issues(spark, odd_dir, tmp_path, job):
    path = str(tmp_path / "intake")
    flagged = job(spark, odd_dir, path).where(F.size("issues") > 0)
    report = spark.read.parquet(f"{path}/quality_report").select(flagged.columns)
    assert report.count() == flagged.count() > 0
    assert report.exceptAll(flagged).isEmpty()


@pytest.mark.parametrize("job", [loans.validate_loan_requests, passengers.validate_survival_requests])
def test_quarantine_holds_the_invalid_requests(spark, small_dir, tmp_path, job):
    path = str(tmp_path / "requests")
    invalid = {r.request_id for r in job(spark, small_dir, path).where("not valid").collect()}
    held = [r.request_id for r in spark.read.parquet(f"{path}/quarantine").collect()]
    assert invalid and sorted(held) == sorted(invalid)


def test_regions_are_numbered_across_ranges(spark):
    names = [f"Region {k:04d}" for k in range(3000)]  # made up for the test
    cases = spark.createDataFrame([(n,) for n in names[::-1] * 2] + [(None,)], "State string")
    got = epidemic_plan.region_list(cases.repartition(5)).orderBy("position").collect()
    assert [(r.State, r.position) for r in got] == [(n, k + 1) for k, n in enumerate(names)]
    assert [r.State for r in got if r.is_default] == names[:1]
    assert epidemic_plan.region_list(cases.where("false")).isEmpty()


def test_ranking_regions_needs_no_window(spark, small_dir):
    plan = epidemic.region_list(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_jobs_start_from_csv_with_source_headings(spark, tmp_path):
    # Rows made up for the test.
    source, tables = tmp_path / "covid.csv", str(tmp_path / "tables")
    source.write_text("Sno,Date,Time,State/UnionTerritory,ConfirmedIndianNational,Cured,Deaths,Confirmed\n"
                      "1,2020-01-30,6:00 PM,Kerala,1,0,-,3\n"
                      "2,2020-01-31,6:00 PM,\"Telengana\",-,2,1,9\n")
    import_csv(spark, str(source), tables, "case_reports")
    rows = epidemic.clean_case_feed(spark, tables).orderBy("Date").collect()
    assert [(str(r.Date), r.State, r.Cured, r.Deaths, r.Confirmed) for r in rows] == [
        ("2020-01-30", "Kerala", 0, 0, 3), ("2020-01-31", "Telangana", 2, 1, 9)]

    doses = tmp_path / "doses.csv"
    doses.write_text("Updated On,State,Sites,Total Doses Administered,First Dose Administered,"
                     "Second Dose Administered,Total Individuals Vaccinated\n"
                     "16/01/2021,Kerala,5,48.0,40,8,\n")
    import_csv(spark, str(doses), tables, "vaccination_reports")
    row = epidemic.clean_vaccination_feed(spark, tables).first()
    assert (str(row.Date), row.Total_Doses_Administered, row.Total_Individuals_Vaccinated) == ("2021-01-16", 48, 0)

    with pytest.raises(SchemaMismatch, match="Updated_On"):
        import_csv(spark, str(source), tables, "vaccination_reports")


def passenger_file(folder, *names, age="3", ending="\n"):
    """A passenger file made up for the test, one row per name."""
    lines = ["PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"]
    lines += [f'{k},0,1,"{n}",male,{age},0,0,NA,1.5,-,""' for k, n in enumerate(names)]
    folder.mkdir()
    (folder / "rows.csv").write_bytes((ending.join(lines) + ending).encode())
    return str(folder)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_imported_text_is_unchanged(spark, tmp_path, ending):
    # Names made up for the test.
    names = ["two\nlines", "two\r\nlines", "return\rhere", " outer spaces ", "back\\slash\\", "é, ß", "NA", "-", "#", "'",
             'doubled ""quotes""', '""', "\\", "tab\there", "ends with break\n"]
    totals = import_sources(spark, {"passengers": passenger_file(tmp_path / "csv", *names, ending=ending)},
                            str(tmp_path / "out"))
    rows = read_table(spark, str(tmp_path / "out"), "passengers").orderBy("PassengerId").collect()
    names = [n.replace('""', '"') for n in names]
    assert [r.Name for r in rows] == names
    assert {(r.Ticket, r.Cabin, r.Embarked, r.Age) for r in rows} == {("NA", "-", None, 3.0)}
    got = {r.column_name: (r.table_name, r.rows, r.nulls, r.total) for r in totals.collect()}
    n = len(names)
    assert len(got) == 12
    assert got["Name"] == ("passengers", n, 0, sum(map(len, names)))
    assert got["Embarked"] == ("passengers", n, n, 0.0)
    assert got["Fare"] == ("passengers", n, 0, 1.5 * n)


@pytest.mark.parametrize("age", ["old", "-", "1d", "1,5", "0x1", "NA"])
def test_a_cell_of_another_type_fails_the_import(spark, tmp_path, age):
    source = passenger_file(tmp_path / "csv", "A", age=f'"{age}"')
    with pytest.raises(PySparkException):
        import_csv(spark, source, str(tmp_path / "out"), "passengers")


def test_import_of_a_file_without_rows(spark, tmp_path):
    totals = import_sources(spark, {"passengers": passenger_file(tmp_path / "csv")}, str(tmp_path / "out"))
    assert {(r.rows, r.nulls, r.total) for r in totals.collect()} == {(0, 0, 0.0)}
