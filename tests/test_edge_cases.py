"""Hand-built rows with the awkward values each operator must handle."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.functions.codes import bin_right_closed
from tabsmith.functions.counts import count_from_text
from tabsmith.functions.dates import parse_date_lenient, parse_date_strict
from tabsmith.functions.text import extract_title, group_title
from tabsmith.operators.columns import align_columns, exclude_values
from tabsmith.operators.impute import exact_group_medians, mode_value
from tabsmith.operators.latest import latest_non_null
from tabsmith.operators.split import class_quotas, stratified_split
from tabsmith.plans import epidemic, loans, passengers
from tabsmith.sources.readers import read_csv, read_csv_nulls, request_table
from tabsmith.sources.schemas import LOAN_REQUESTS


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_csv_doubled_quotes(spark, tmp_path):
    path = tmp_path / "p.csv"
    path.write_text('Name,Age\n"Aa, Mr. B (Cc"")""",3\n')
    assert read_csv(spark, str(path)).first()["Name"] == 'Aa, Mr. B (Cc")"'


def test_csv_null_tokens(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text('x\n-\n""\nNA\n-5\n')
    schema = T.StructType([T.StructField("x", T.LongType())])
    got = [r.x for r in read_csv_nulls(spark, str(path), schema, tokens=("", "-", "NA")).collect()]
    assert got == [None, None, None, -5]


def test_exact_medians_with_nulls(spark):
    rows = [("a", 1, 1.0), ("a", 1, 2.0), ("a", 1, None), ("b", 1, None), (None, 1, 5.0),
            ("c", 2, 3.0), ("c", 2, 3.0), ("c", 2, 10.0)]
    df = spark.createDataFrame(rows, "Sex string, Pclass long, Age double")
    got = {(r.Sex, r.Pclass): r.median for r in exact_group_medians(df, "Age", ["Sex", "Pclass"]).collect()}
    assert got == {("a", 1): 1.5, ("c", 2): 3.0}


def test_age_fill_keeps_known_ages(spark):
    rows = [("male", 1, 1.0), ("male", 1, 2.0), ("male", 1, None), ("x", 1, None), (None, 1, 5.0)]
    df = spark.createDataFrame(rows, "Sex string, Pclass long, Age double").withColumns(
        {"SibSp": F.lit(0).cast("long"), "Parch": F.lit(0).cast("long"),
         "Name": F.lit("A, Mr. B"), "Embarked": F.lit("S"), "Fare": F.lit(1.0)})
    state = passengers.fit_survival_state(df)
    ages = [r._age for r in passengers.with_base_columns(df, state).collect()]
    assert ages == [1.0, 2.0, 1.5, None, 5.0]


def test_mode_prefers_smallest_on_tie(spark):
    assert mode_value(one_col(spark, ["S", "C", "S", "C", None]), "v").first()["mode"] == "C"
    assert mode_value(one_col(spark, [None, None]), "v").first()["mode"] is None


def test_count_text(spark):
    got = [r[0] for r in one_col(spark, ["12.7", "-12.7", "1,000", None, "-", "12#", "7"])
           .select(count_from_text(F.col("v"))).collect()]
    assert got == [12, -12, 0, 0, 0, 0, 7]


def test_titles(spark):
    names = ["A, Mr. B", "Mr. Test", "A, the Countess. of B", None, "B, Josè. C", "C, Dona. D"]
    got = [(r[0], r[1]) for r in one_col(spark, names).select(
        extract_title(F.col("v")), group_title(extract_title(F.col("v")))).collect()]
    assert got == [("Mr", "Mr"), (None, None), ("Countess", "Rare"), (None, None),
                   (None, None), ("Dona", "Dona")]


def test_title_groups(spark):
    got = [r[0] for r in one_col(spark, ["Mlle", "Mme", "Ms", "Dona", "Dr"]).select(
        group_title(F.col("v"))).collect()]
    assert got == ["Rare", "Mrs", "Miss", "Dona", "Rare"]


def test_sex_codes(spark):
    got = [r[0] for r in one_col(spark, ["male", "female", "Male", None]).select(
        passengers.sex_code(F.col("v"))).collect()]
    assert got == [0, 1, -1, -1]


def test_risk_zones_are_right_closed(spark):
    got = [r[0] for r in one_col(spark, [0.0, 0.10, 0.1001, 0.15, 1.0, 1.1, None], "double").select(
        bin_right_closed(F.col("v"), loans.RISK_EDGES, loans.ZONES)).collect()]
    assert got == ["stable zone", "stable zone", "risk zone", "risk zone", "high risk zone",
                   None, None]


def test_target_encoding_fallbacks(spark):
    rows = [(1, "A", "c", 1), (2, "A", "c", 0), (3, "A", "c", 0), (4, "A", "c", 0),
            (5, "B", "c", 1)]
    train = spark.createDataFrame(rows, "Id long, STATE string, CITY string, Risk_Flag long")
    maps = loans.fit_risk_maps(train)
    with_miss = train.unionByName(spark.createDataFrame([(6, "Z", "c", 0)], train.schema))
    t = {r.Id: r.state_score for r in loans.target_encode(with_miss, maps, "training").collect()}
    # The unmatched row takes the mean over the five matched rows, its own row excluded.
    assert t[6] == pytest.approx((4 * 0.25 + 1.0) / 5)
    s = {r.Id: r.state_score for r in loans.target_encode(with_miss, maps, "scoring").collect()}
    assert s[6] == pytest.approx(0.625)
    empty = maps.where(F.lit(False))
    e = {r.Id: r.state_score for r in loans.target_encode(with_miss, empty, "scoring").collect()}
    assert e[6] == pytest.approx(0.125)


def test_dates(spark):
    got = [r[0] for r in one_col(spark, ["02/03/2021", "31/02/2021", "5/3/21", "2021-03-02",
                                         "2-3-2021", "unknown", "", "00/00/0000", "1/1/202"])
           .select(parse_date_lenient(F.col("v"))).collect()]
    assert got == [dt.date(2021, 3, 2), None, dt.date(2021, 3, 5), dt.date(2021, 3, 2),
                   dt.date(2021, 3, 2), None, None, None, None]


def test_strict_date_fails_loudly(spark):
    ok = one_col(spark, ["02-03-2021", None]).select(parse_date_strict(F.col("v"))).collect()
    assert [r[0] for r in ok] == [dt.date(2021, 3, 2), None]
    with pytest.raises(Exception, match="malformed"):
        one_col(spark, ["2021-03-02"]).select(parse_date_strict(F.col("v"))).collect()


def test_exclusion_keeps_nulls(spark):
    df = exclude_values(one_col(spark, ["Kerala", "Unassigned", None]), "v", ["Unassigned"])
    assert sorted(df.collect(), key=lambda r: r.v or "") == [(None,), ("Kerala",)]


def test_latest_value_skips_trailing_nulls(spark):
    rows = [("k", dt.date(2021, 1, 1), 10), ("k", dt.date(2021, 1, 2), None)]
    df = spark.createDataFrame(rows, "State string, Date date, n long")
    got = latest_non_null(df, "State", "Date", {"n": ("d", "v")}).first()
    assert (got.d, got.v) == (dt.date(2021, 1, 1), 10)


def test_split_quotas_and_sizes(spark):
    assert class_quotas({0: 7, 1: 4}, 0.2) == {0: 5, 1: 3}
    rows = [(i, 0) for i in range(7)] + [(100 + i, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "id long, y long")
    counts = {(r.y, r.split): r["count"] for r in
              stratified_split(df, "y", "id").groupBy("y", "split").count().collect()}
    assert counts == {(0, "train"): 5, (0, "test"): 2, (1, "train"): 3, (1, "test"): 1}


def test_split_ignores_partitioning_and_repeats(spark):
    rows = [(i % 40, (i % 40) % 3 == 0) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, y boolean").withColumn("y", F.col("y").cast("long"))
    a = sorted(stratified_split(df, "y", "id").collect())
    b = sorted(stratified_split(df.repartition(7), "y", "id").collect())
    assert a == b and len(a) == 200


def test_align_columns_fills_missing(spark):
    df = spark.createDataFrame([(1, None)], "a long, b long")
    out = align_columns(df, ["b", "c", "a"])
    assert out.columns == ["b", "c", "a"] and out.first() == (None, 0, 1)


def test_empty_feed_summary_says_na(spark):
    schema = "Date date, State string, Cured long, Deaths long, Confirmed long"
    cases = spark.createDataFrame([], schema)
    vacc = spark.createDataFrame([], "Date date, State string, Total_Doses_Administered long")
    row = epidemic.national_summary(cases, vacc).first()
    assert row.cases_date is None and row.confirmed_text == "N/A" and row.doses_text == "N/A"


def test_request_table_blank_fields_are_null(spark):
    # A made-up form submission with a blank profession.
    row = {"request_id": 1, "Income": 300000, "Age": 30, "Experience": 3, "Profession": "",
           "Married_Single": "single", "CITY": "X", "STATE": "Y"}
    df = request_table(spark, [row], LOAN_REQUESTS)
    assert df.first()["Profession"] is None


def test_many_tasks_share_a_csv_file_unless_cells_hold_line_breaks(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("x", T.StringType())])
    values = ['a "b", c', "d,", " e ", "é", 'f"']  # made up
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, extra, shared in (("plain", "g", True), ("broken", 'g\n"h",\n', True)):
            want = [(i, values[i % 5]) for i in range(5000)] + [(5000, extra)]
            cells = [f'"{i}","{x.replace(chr(34), chr(34) * 2)}"' for i, x in want]
            (tmp_path / name).write_text("\n".join(["n,x", *cells]) + "\n", encoding="utf-8")
            table = read_csv_nulls(spark, str(tmp_path / name), schema)
            assert sorted(map(tuple, table.collect())) == want
            assert (table.rdd.getNumPartitions() > 1) == shared
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("block", ["700", "9000"])
def test_records_with_line_breaks_are_found_from_any_part_of_a_file(spark, tmp_path, block):
    # Cells made up for the test, some with stray quotes: one task reads them as many do.
    cells = ['"a\nb"', "plain", '"x,""y""\n1,""z"""', '"\n\n"', '5" pipe', '"open "a" b"', '""', '"\n,\n""\n"', '"r\r\ns"', "",
             '"' + "long\n" * 200 + '"', "it's", '"\n""""\n"', '"q"  ', '"""\n"', '","', '"\n"']
    pick = random.Random(5)
    for name, ending in (("a", "\n"), ("b", "\r\n"), ("c", "\n\n")):
        rows = [f'{i},{pick.choice(cells)},{pick.choice(cells)},"z"' for i in range(150)]
        (tmp_path / name).write_bytes((ending.join(['n,"x\n1",y,"z"', *rows]) + ending).encode())
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("n", "x_1", "y", "z")])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    want = (spark.read.option("lineSep", "\n").options(header=True, escape='"', multiLine=True, mode="FAILFAST")
            .schema(schema).csv(str(tmp_path)).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = read_csv_nulls(spark, str(tmp_path), schema).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(want) == 450
    assert sorted(map(str, got)) == sorted(map(str, want))
