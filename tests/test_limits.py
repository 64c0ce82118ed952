"""Inputs that are empty, have very many levels, or cannot be fitted."""

import datetime
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabsmith.functions.counts import count_from_text
from tabsmith.operators.encode import dummies_long, fit_levels
from tabsmith.operators.impute import exact_group_medians
from tabsmith.operators.logistic import NotConverged, fit_logistic
from tabsmith.operators.split import stratified_split
from tabsmith.plans import passengers as plan
from tabsmith.plans.epidemic import clean_case_feed, write_feed
from tabsmith.session import fresh_path


def test_more_than_a_thousand_levels(spark):
    df = spark.range(1100).select("id", F.format_string("L%04d", "id").alias("level_text"))
    levels = fit_levels(df, "level_text")
    assert len(levels) == 1100
    long = dummies_long(df, ["id"], F.col("level_text"), levels)
    assert long.count() == 1100 * 1099
    assert long.agg(F.sum("flag")).first()[0] == 1099


def test_split_of_no_rows_and_of_many_classes(spark):
    df = spark.range(6000).select("id", (F.col("id") % 1200).alias("label"))
    none = stratified_split(df.limit(0), "label", "id")
    assert none.count() == 0 and none.columns == ["id", "label", "split"]
    assert stratified_split(df, "label", "id").groupBy("split").count().orderBy("split").collect() == [("test", 1200), ("train", 4800)]


def test_a_fit_that_cannot_converge_is_an_error(spark):
    df = spark.range(200).select((F.col("id") % 7).alias("x"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    with pytest.raises(NotConverged):
        fit_logistic(df, ["x"], "y", max_iter=1)
    assert fit_logistic(df, ["x"], "y").features == ("x",)


def test_count_text_with_a_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",), ("12.5",), ("\n12",)], "v string")
    assert [r[0] for r in df.select(count_from_text(F.col("v"))).collect()] == [0, 12, 12, 0]


@pytest.mark.parametrize("dates", [[], ["unknown"], ["01/02/2021", "unknown"]])
def test_feeds_without_valid_dates_keep_their_schema(spark, dates):
    raw = spark.createDataFrame([(k, d, "8:00", "Kerala", "1", "2", 3) for k, d in enumerate(dates)],
                                "Sno long, Date string, Time string, State_UnionTerritory string, Cured string, "
                                "Deaths string, Confirmed long")
    clean = clean_case_feed(raw)
    back = write_feed(clean, fresh_path(spark, "tables", "feed"), partition_by_date=True)
    assert back.dtypes == clean.dtypes
    assert {r["Date"] for r in back.collect()} == {datetime.date(2021, 2, 1) if d[0] == "0" else None for d in dates}


def test_split_divides_the_copies_of_one_id(spark):
    rows = [(7, 1, "seven")] * 90 + [(k, 1, str(k)) for k in range(100, 110)] + [(None, 0, "none")] * 5
    got = stratified_split(spark.createDataFrame(rows, "id long, label int, text string"), "label", "id")
    assert {(r["label"], r["split"]): r["count"] for r in got.groupBy("label", "split").count().collect()} == {
        (0, "train"): 4, (0, "test"): 1, (1, "train"): 80, (1, "test"): 20}
    assert Counter(map(tuple, got.drop("split").collect())) == Counter(rows)


@pytest.mark.parametrize("tasks", [1, 7])
def test_medians_of_many_groups_and_of_one_with_many_values(spark, tasks):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        # One group holds 20,000 distinct values, so several tasks share it.
        hot = spark.range(20_000).select(F.lit("hot").alias("g"), (F.col("id") * 7919 % 20_000).cast("double").alias("v"))
        small = spark.range(300_000).select(F.format_string("g%06d", F.col("id") % 120_000).alias("g"),
                                            (F.col("id") % 97).cast("double").alias("v"))
        rows = hot.unionAll(small)
        got = {r["g"]: (r["n"], r["median"]) for r in exact_group_medians(rows, "v", ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    values = {}
    for k in range(300_000):
        values.setdefault(f"g{k % 120_000:06d}", []).append(k % 97)
    assert got.pop("hot") == (20_000, 9_999.5)
    assert got == {g: (len(v), statistics.median(v)) for g, v in values.items()}


def passengers_with_titles(spark, n):
    """Passengers made up for the test, each with a title and a port of their own."""
    letters = F.translate(F.format_string("%05d", "id"), "0123456789", "abcdefghij")
    return spark.range(n).select(
        F.col("id").alias("PassengerId"), (F.col("id") % 2).alias("Survived"), (F.col("id") % 3).alias("Pclass"),
        F.concat(F.lit("A, T"), letters, F.lit(". B")).alias("Name"), F.lit("male").alias("Sex"),
        F.lit(None).cast("double").alias("Age"), F.lit(0).cast("long").alias("SibSp"), F.lit(0).cast("long").alias("Parch"),
        F.lit(7.5).alias("Fare"), F.concat(F.lit("P"), letters).alias("Embarked"))


def test_passenger_features_of_more_than_a_thousand_titles_and_ports(spark):
    df = passengers_with_titles(spark, 1100)
    rows = plan.passenger_features(df, plan.fit_survival_state(df)).collect()
    assert len(rows) == 1100
    for r in rows:
        text = "".join("abcdefghij"[int(d)] for d in f"{r.PassengerId:05d}")
        set_ = {name for name, flag in r.dummies.items() if flag}
        assert len(r.dummies) == 2 * 1099
        assert set_ == ({f"Embarked_P{text}", f"Title_T{text}"} if r.PassengerId else set())


def test_plan_of_passenger_features_does_not_grow_with_levels(spark):
    def size(n):
        df = passengers_with_titles(spark, n)
        return len(plan.passenger_features(df, plan.fit_survival_state(df))._jdf.queryExecution().optimizedPlan().toString())

    assert abs(size(500) - size(5)) < 200


def test_no_passengers_give_no_features(spark):
    df = passengers_with_titles(spark, 3).where("false")
    state = plan.fit_survival_state(df)
    assert plan.passenger_features(df, state).isEmpty() and plan.fitted_items(state).isEmpty()
