"""Epidemic feeds: cleaning daily regional reports and the reports built on them.

Three raw feeds (cases, testing, vaccination) arrive as cumulative daily counts per
region, with day-first dates in several layouts, misspelt region names, a national
roll-up row and counts written as text. The cleaners turn each into typed rows with a
``DateType`` column, canonical region names and integer counts; every report below
reads cleaned rows.

Design notes for scale:

* cleaning is a single projection and filter (one map-only stage, whole-stage codegen);
* per-region "latest" reports aggregate with a map-side partial step (see
  :mod:`tabsmith.operators.latest`), so a region with a large share of rows is
  pre-reduced where it is read;
* per-day reports first reduce to one row per (region, day), which is bounded by
  regions x days, before any window runs;
* the one-row national figures are computed by reducing to one row per date and then
  picking the latest date, so no full-table join or sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.counts import count_from_text, truncate_count
from tabsmith.functions.dates import parse_date_lenient, parse_date_strict
from tabsmith.functions.formatting import format_count
from tabsmith.functions.regions import (
    DROPPED_REGIONS,
    NATIONAL_ROLLUP,
    canonical_region,
    is_dropped_region,
)
from tabsmith.operators.columns import exclude_values
from tabsmith.operators.latest import latest_non_null, latest_row_per_key
from tabsmith.operators.lookups import attach_scalar
from tabsmith.session import materialize

VACCINATION_COUNTS = ("Total_Doses_Administered", "First_Dose_Administered",
                      "Second_Dose_Administered", "Total_Individuals_Vaccinated")
TESTING_COUNTS = ("TotalSamples", "Negative", "Positive")

# Rows of one day that a single task writes; a larger day is divided.
ROWS_PER_TASK = 2_000_000


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def clean_case_feed(raw: DataFrame, fill_missing: bool = True) -> DataFrame:
    """Typed case rows: Date, State, Cured, Deaths, Confirmed.

    Dates that do not parse become null and the row is kept; Time and Sno are dropped;
    regions are canonicalised and the unassigned bucket and national roll-up removed
    (null regions stay). A null count, or count text that is not a decimal number, counts as 0;
    without ``fill_missing`` it stays null, as a count that is not known.
    """
    fill = 0 if fill_missing else None
    confirmed = F.col("Confirmed")
    out = raw.select(
        parse_date_lenient(F.col("Date")).alias("Date"),
        canonical_region(F.col("State_UnionTerritory")).alias("State"),
        count_from_text(F.col("Cured"), fill).alias("Cured"),
        count_from_text(F.col("Deaths"), fill).alias("Deaths"),
        (F.coalesce(confirmed, F.lit(0).cast("bigint")) if fill_missing else confirmed).alias("Confirmed"),
    )
    return exclude_values(out, "State", DROPPED_REGIONS)


def clean_testing_feed(raw: DataFrame, fill_missing: bool = True) -> DataFrame:
    """Typed testing rows: Date, State, TotalSamples, Negative, Positive.

    The date layout is strict (dd-mm-yyyy): malformed text fails the job, rows with no
    date are removed. With ``fill_missing`` null counts become 0; without it they stay
    null so that "latest known value" reports can skip them.
    """
    fill = 0 if fill_missing else None
    out = raw.select(
        parse_date_strict(F.col("Date"), what="testing report date").alias("Date"),
        canonical_region(F.col("State")).alias("State"),
        *[truncate_count(F.col(c), fill).alias(c) for c in TESTING_COUNTS],
    ).where(F.col("Date").isNotNull())
    return exclude_values(out, "State", DROPPED_REGIONS)


def clean_vaccination_feed(raw: DataFrame, fill_missing: bool = True,
                           keep_rollup: bool = False) -> DataFrame:
    """Typed vaccination rows: Date (from Updated_On), State and the four dose counts.

    Rows whose date does not parse are removed. ``keep_rollup`` keeps the unassigned
    and national roll-up rows (under their canonical names) for reconciliation.
    """
    fill = 0 if fill_missing else None
    out = raw.select(
        parse_date_lenient(F.col("Updated_On")).alias("Date"),
        canonical_region(F.col("State")).alias("State"),
        *[truncate_count(F.col(c), fill).alias(c) for c in VACCINATION_COUNTS],
    ).where(F.col("Date").isNotNull())
    return out if keep_rollup else exclude_values(out, "State", DROPPED_REGIONS)


def spread_days(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt over tasks by Date: a day is one task's, or several tasks' if it has very many rows.

    The number of tasks is set here, because adaptive execution would join the days of a small
    feed in a single task, which then writes every day's file one after the other.
    """
    spark = df.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    days = df.groupBy(F.col("Date").alias("_day")).agg(
        F.ceil(F.count(F.lit(1)) / rows_per_task).alias("_shares"))
    # One row per calendar day.
    placed = df.withColumn("_row", F.monotonically_increasing_id()).join(
        F.broadcast(days), F.col("Date").eqNullSafe(F.col("_day")))
    return placed.repartition(tasks, F.col("Date"), F.col("_row") % F.col("_shares")).select(*df.columns)


def write_feed(df: DataFrame, path: str, partition_by_date: bool = False) -> DataFrame:
    """Write a cleaned feed as Parquet and return it read back, with the schema it had.

    Partitioning by Date lets date filters prune whole folders; a day of usual size is one file.
    """
    if partition_by_date:
        spread_days(df).write.mode("errorifexists").partitionBy("Date").parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------------------
# Lookups and audits over the raw feeds
# ---------------------------------------------------------------------------

def region_name_table(cases: DataFrame, testing: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Every distinct raw region value of the three feeds with its canonical name."""
    raw = (cases.select(F.col("State_UnionTerritory").alias("raw")).distinct()
           .unionByName(testing.select(F.col("State").alias("raw")).distinct())
           .unionByName(vaccination.select(F.col("State").alias("raw")).distinct())
           .distinct())
    canonical = canonical_region(F.col("raw"))
    return raw.select("raw", canonical.alias("canonical"),
                      is_dropped_region(canonical).alias("dropped"))


def _date_audit(feed: str, text: F.Column, parsed: F.Column, df: DataFrame) -> DataFrame:
    return df.select(text.alias("t"), parsed.alias("d")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("d").alias("parsed"),
        F.count(F.when(F.col("t").isNotNull() & F.col("d").isNull(), 1)).alias("unparsed"),
        F.count(F.when(F.col("t").isNull(), 1)).alias("missing"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    ).select(F.lit(feed).alias("feed"), "*")


def feed_date_audit(cases: DataFrame, testing: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Per feed: how many dates parse, fail or are missing, and the span of valid dates."""
    strict = F.when(F.col("Date").rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
                    F.try_to_date(F.col("Date"), "dd-MM-yyyy"))
    return (_date_audit("cases", F.col("Date"), parse_date_lenient(F.col("Date")), cases)
            .unionByName(_date_audit("testing", F.col("Date"), strict, testing))
            .unionByName(_date_audit("vaccination", F.col("Updated_On"),
                                     parse_date_lenient(F.col("Updated_On")), vaccination)))


def coerce_count_text(cases: DataFrame) -> DataFrame:
    """Raw Cured and Deaths text beside their integer readings."""
    return cases.select("Sno", "Cured", "Deaths",
                        count_from_text(F.col("Cured")).alias("cured_n"),
                        count_from_text(F.col("Deaths")).alias("deaths_n"))


# ---------------------------------------------------------------------------
# Reports over cleaned feeds
# ---------------------------------------------------------------------------

def _latest_day_totals(clean: DataFrame, value: str, prefix: str) -> DataFrame:
    """One row: the latest non-null Date and the sum of ``value`` over rows on it.

    Reduces to one row per date first (bounded by the number of days), then picks the
    latest, so the full table is scanned once and never joined or sorted.
    """
    per_day = (clean.where(F.col("Date").isNotNull())
               .groupBy("Date").agg(F.sum(value).alias("total")))
    return per_day.agg(F.max("Date").alias(f"{prefix}_date"),
                       F.max_by("total", "Date").alias(f"{prefix}_total"))


def national_summary(cases: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Confirmed and deaths on the case feed's latest date; doses on the vaccination
    feed's latest date; each with comma-grouped display text ('N/A' when absent)."""
    c = (cases.where(F.col("Date").isNotNull()).groupBy("Date")
         .agg(F.sum("Confirmed").alias("confirmed"), F.sum("Deaths").alias("deaths"))
         .agg(F.max("Date").alias("cases_date"),
              F.max_by(F.struct("confirmed", "deaths"), "Date").alias("_c")))
    v = _latest_day_totals(vaccination, "Total_Doses_Administered", "vaccination")
    return c.crossJoin(v).select(
        "cases_date",
        F.col("_c.confirmed").alias("total_confirmed"),
        F.col("_c.deaths").alias("total_deaths"),
        "vaccination_date",
        F.col("vaccination_total").alias("total_doses"),
        format_count(F.col("_c.confirmed")).alias("confirmed_text"),
        format_count(F.col("_c.deaths")).alias("deaths_text"),
        format_count(F.col("vaccination_total")).alias("doses_text"),
    )


def region_case_series(cases: DataFrame, state: str | None = None,
                       ordered: bool = True) -> DataFrame:
    """Confirmed, cured, deaths and active cases by date for every region (or one).

    Active is not clamped at zero. With ``ordered`` the rows come sorted by region and
    date, null dates last (a range-partitioned sort, so a large region is split by date).
    """
    rows = cases.where(F.col("State").isNotNull())
    if state is not None:
        rows = rows.where(F.col("State") == F.lit(state))
    out = rows.select(
        "State", "Date", "Confirmed", "Cured", "Deaths",
        (F.col("Confirmed") - F.col("Cured") - F.col("Deaths")).alias("Active"))
    if ordered:
        out = out.orderBy(F.col("State").asc(), F.col("Date").asc_nulls_last())
    return out


def default_region(cases: DataFrame, preferred: str = "Kerala") -> DataFrame:
    """One row with the region shown first: ``preferred`` when present, else the first by name."""
    order = F.struct(F.col("State") != F.lit(preferred), F.col("State").alias("State"))
    return cases.where(F.col("State").isNotNull()).agg(F.min(order)["State"].alias("default_region"))


def region_list(cases: DataFrame, preferred: str = "Kerala") -> DataFrame:
    """Distinct regions in code-point order with their 1-based position; the
    ``preferred`` region is the default when present, else the first.

    Regions are sorted by range over many tasks. A position is a region's place in its own
    range plus the sizes of the ranges before it; the sorted table is written first, so
    that a retried task cannot draw other ranges.
    """
    ids = F.monotonically_increasing_id()  # range number in the upper bits, place in the lower 33
    regions = materialize(
        cases.where(F.col("State").isNotNull()).select("State").distinct()
        .repartitionByRange("State").sortWithinPartitions("State").withColumn("_id", ids), "regions")
    ranged = regions.select("State", F.shiftright("_id", 33).alias("_range"),
                            F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
    # One entry per range, so at most as many as there are shuffle partitions.
    sizes = ranged.groupBy("_range").count().agg(
        F.collect_list(F.struct("_range", "count")).alias("_sizes"))
    before = F.aggregate(
        "_sizes", F.lit(0).cast("bigint"),
        lambda total, r: total + F.when(r["_range"] < F.col("_range"), r["count"]).otherwise(0))
    placed = attach_scalar(attach_scalar(ranged, sizes), default_region(regions, preferred))
    return placed.select("State", (before + F.col("_place") + 1).cast("int").alias("position"),
                         (F.col("State") == F.col("default_region")).alias("is_default"))


def latest_testing_per_region(testing_unfilled: DataFrame) -> DataFrame:
    """Each region's latest known TotalSamples and its date (largest value on ties)."""
    return latest_non_null(testing_unfilled, "State", "Date",
                           {"TotalSamples": ("samples_date", "latest_samples")})


def latest_vaccination_per_region(vaccination_unfilled: DataFrame) -> DataFrame:
    """Per region, latest known doses and individuals, each from its own latest date."""
    return latest_non_null(vaccination_unfilled, "State", "Date", {
        "Total_Doses_Administered": ("doses_date", "latest_doses"),
        "Total_Individuals_Vaccinated": ("individuals_date", "latest_individuals"),
    })


def testing_vaccination_summary(testing_unfilled: DataFrame,
                                vaccination_unfilled: DataFrame) -> DataFrame:
    """Latest samples, doses and individuals per region side by side; gaps as 0; most
    tested first."""
    t = latest_testing_per_region(testing_unfilled).select(
        "State", F.col("latest_samples").alias("Latest Total Samples Tested"))
    v = latest_vaccination_per_region(vaccination_unfilled).select(
        "State", F.col("latest_doses").alias("Latest Total Doses Administered"),
        F.col("latest_individuals").alias("Latest Total Individuals Vaccinated"))
    joined = t.join(v, "State", "full").fillna(0)
    return joined.orderBy(F.col("Latest Total Samples Tested").desc_nulls_last(), "State")


def latest_day_reports(cases: DataFrame) -> DataFrame:
    """All cleaned rows dated on the single latest date of the whole feed."""
    latest = cases.agg(F.max("Date").alias("_latest"))
    # ``latest`` is a global aggregate: exactly one row, so broadcasting it is bounded.
    return (cases.join(F.broadcast(latest), F.col("Date") == F.col("_latest"))
            .select("State", "Date", "Confirmed", "Deaths"))


def daily_confirmed(cases: DataFrame) -> DataFrame:
    """One row per (State, Date) with the largest Confirmed reported that day."""
    return (cases.where(F.col("State").isNotNull() & F.col("Date").isNotNull())
            .groupBy("State", "Date").agg(F.max("Confirmed").alias("confirmed")))


def daily_new_cases(cases: DataFrame) -> DataFrame:
    """New confirmed cases per region and report date; null on a region's first date.

    The window runs over one row per (region, day), so its partitions are bounded by
    the number of days however many raw rows a region has.
    """
    daily = daily_confirmed(cases)
    w = Window.partitionBy("State").orderBy("Date")
    return daily.select("State", "Date", "confirmed",
                        (F.col("confirmed") - F.lag("confirmed").over(w)).alias("new_cases"))


def rolling_week_new_cases(cases: DataFrame, days: int = 7) -> DataFrame:
    """Average daily new cases over the last ``days`` days per region and date.

    The baseline is the region's confirmed count on its latest report at least ``days``
    days earlier (a range frame on the day number); null when there is none.
    """
    daily = daily_confirmed(cases)
    w = (Window.partitionBy("State").orderBy(F.unix_date("Date"))
         .rangeBetween(Window.unboundedPreceding, -days))
    baseline = F.last("confirmed").over(w)
    return daily.select("State", "Date",
                        ((F.col("confirmed") - baseline) / F.lit(float(days))).alias("avg_7d"))


def national_daily_totals(cases: DataFrame) -> DataFrame:
    """Per date: regions reporting and their summed confirmed, cured and deaths, one
    report per region (largest Confirmed, then Cured, then Deaths)."""
    best = latest_row_per_key(
        cases.where(F.col("Date").isNotNull()), ["State", "Date"],
        ["Confirmed", "Cured", "Deaths"])
    return best.groupBy("Date").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("Confirmed").alias("confirmed"),
        F.sum("Cured").alias("cured"),
        F.sum("Deaths").alias("deaths"))


def latest_region_counts(cases: DataFrame) -> DataFrame:
    """Per region, the report of its latest date (ties: largest Confirmed, Cured, Deaths)."""
    return latest_row_per_key(cases, ["State"], ["Date", "Confirmed", "Cured", "Deaths"])


def fatality_ratio_by_region(cases: DataFrame) -> DataFrame:
    """Deaths / Confirmed on each region's latest report; null when Confirmed is 0."""
    latest = latest_region_counts(cases)
    return latest.select(
        "State", "Date", "Confirmed", "Deaths",
        F.try_divide(F.col("Deaths").cast("double"), F.col("Confirmed").cast("double"))
        .alias("ratio"))


def rollup_reconciliation(vaccination_with_rollup: DataFrame) -> DataFrame:
    """Per date: the national roll-up's doses, the sum over regions, and the gap.

    Each (region, date) counts once with its largest value; the roll-up likewise.
    A date with no regional rows has a regional sum of 0.
    """
    per_region = (vaccination_with_rollup
                  .groupBy("Date", "State")
                  .agg(F.max("Total_Doses_Administered").alias("doses")))
    regional = F.col("State").isNotNull() & ~is_dropped_region(F.col("State"))
    out = per_region.groupBy("Date").agg(
        F.max(F.when(F.col("State") == F.lit(NATIONAL_ROLLUP), F.col("doses")))
        .alias("rollup_doses"),
        F.coalesce(F.sum(F.when(regional, F.col("doses"))), F.lit(0).cast("bigint"))
        .alias("regional_doses"))
    return out.select("Date", "rollup_doses", "regional_doses",
                      (F.col("rollup_doses") - F.col("regional_doses")).alias("difference"))


# Cumulative counts of the three feeds, by the feed that reports them.
CUMULATIVE_COUNTS = {
    "cases": ("Confirmed", "Cured", "Deaths"),
    "testing": ("TotalSamples",),
    "vaccination": ("Total_Doses_Administered", "Total_Individuals_Vaccinated"),
}


def daily_counts(cases: DataFrame, testing: DataFrame, vaccination: DataFrame) -> DataFrame:
    """One row per region and day that any feed reports, with the largest known value of every count.

    The feeds must come without filled gaps, so that a count nobody reported is null. Each is
    reduced where it is read; rows without a region or date are left out.
    """
    feeds = {"cases": cases, "testing": testing, "vaccination": vaccination}
    every = [c for columns in CUMULATIVE_COUNTS.values() for c in columns]
    parts = []
    for name, feed in feeds.items():
        known = feed.where(F.col("State").isNotNull() & F.col("Date").isNotNull())
        parts.append(known.select("State", "Date", *[
            (F.col(c) if c in CUMULATIVE_COUNTS[name] else F.lit(None)).cast("bigint").alias(c) for c in every]))
    rows = parts[0].unionAll(parts[1]).unionAll(parts[2])
    return rows.groupBy("State", "Date").agg(*[F.max(c).alias(c) for c in every])


def region_daily_panel(cases: DataFrame, testing: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Cases, tests and vaccinations per region and reported day, each with its last known count.

    A day without a report, or with a blank one, keeps the count known before; it is null until
    the first. The window runs over one row per region and day, so days bound what it holds.
    """
    so_far = Window.partitionBy("State").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    columns = {"confirmed": "Confirmed", "samples": "TotalSamples", "doses": "Total_Doses_Administered",
               "individuals": "Total_Individuals_Vaccinated"}
    return daily_counts(cases, testing, vaccination).select(
        "State", "Date", *[F.last(c, ignorenulls=True).over(so_far).alias(name) for name, c in columns.items()])


def falling_counts(cases: DataFrame, testing: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Days on which a cumulative count lies below what the region had reported before.

    One row per measure, region and day, until the count has recovered: its ``value``, the largest
    value of all earlier days, and how much is missing. Equal counts are no fall.
    """
    earlier = Window.partitionBy("State").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    every = [c for columns in CUMULATIVE_COUNTS.values() for c in columns]
    daily = daily_counts(cases, testing, vaccination).select("State", "Date", *[
        F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"), F.max(c).over(earlier).alias("earlier_max")).alias(c)
        for c in every])
    return (daily.select("State", "Date", F.inline(F.array(*every))).where("value < earlier_max")
            .select("measure", "State", "Date", "value", "earlier_max",
                    (F.col("earlier_max") - F.col("value")).alias("shortfall")))


def reporting_gaps(cases: DataFrame, testing: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a region sent no report, in each of the three feeds.

    Days count from the region's first report to the latest day of the whole feed; a run that
    reaches that day is ``ongoing``. A report with blank counts is a report. The window runs over
    one row per feed, region and day, and compares neighbours only, so missing days are never listed.
    """
    feeds = {"cases": cases, "testing": testing, "vaccination": vaccination}
    parts = [feed.where(F.col("State").isNotNull() & F.col("Date").isNotNull())
             .select(F.lit(name).alias("feed"), "State", "Date") for name, feed in feeds.items()]
    reported = parts[0].unionAll(parts[1]).unionAll(parts[2]).distinct()
    # At most one row per feed.
    latest = reported.groupBy("feed").agg(F.max("Date").alias("_latest"))
    following = F.lead("Date").over(Window.partitionBy("feed", "State").orderBy("Date"))
    runs = reported.withColumn("_next", following).join(F.broadcast(latest), "feed").select(
        "feed", "State", F.date_add("Date", 1).alias("first_missing"),
        F.coalesce(F.date_sub("_next", 1), "_latest").alias("last_missing"), F.col("_next").isNull().alias("ongoing"))
    days = F.datediff("last_missing", "first_missing") + 1
    return runs.where(days > 0).select("feed", "State", "first_missing", "last_missing",
                                       days.cast("bigint").alias("days"), "ongoing")


def weekly_new_cases(cases: DataFrame) -> DataFrame:
    """New cases per region and week, counted back in whole weeks from the region's latest report.

    Week 0 ends on ``last_date``. ``total`` is the largest count up to the end of the week, also when
    the week has no report; ``new`` is null in the week of the first report. One row per region and
    week; every window holds one region's days or weeks.
    """
    region = Window.partitionBy("State")
    dated = daily_confirmed(cases.where(F.col("Confirmed").isNotNull())).withColumn("last_date", F.max("Date").over(region))
    reported = (dated.groupBy("State", "last_date", F.floor(F.datediff("last_date", "Date") / 7).cast("int").alias("week"))
                .agg(F.max("confirmed").alias("total")))
    oldest_first = region.orderBy(F.col("week").desc())
    running = reported.withColumns({
        "total": F.max("total").over(oldest_first.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.lead("week", 1, -1).over(oldest_first)})
    # A week's total also holds for the weeks after it, until the next report.
    filled = running.select("State", "last_date", "total",
                            F.explode(F.sequence(F.col("_next") + 1, "week")).alias("week"))
    return filled.select("State", "last_date", "week", "total",
                         (F.col("total") - F.lag("total").over(oldest_first)).alias("new"))


def forecast_region_cases(cases: DataFrame, penalty: float = 0.5) -> DataFrame:
    """Each region's new cases of the coming week, predicted from its last two weeks.

    One linear model serves all regions. It is fitted by least squares, with ``penalty`` on the
    squared weights, on every week but each region's last, whose prediction then shows how well the
    model does. Its few sums are one aggregate row, so the fit needs no pass beyond that. Predictions
    are never negative; they are null where a region has too few weeks, or no week could be fitted.
    """
    back = Window.partitionBy("State").orderBy("week")
    weeks = weekly_new_cases(cases).withColumns({
        "x1": F.lead("new", 1).over(back), "x2": F.lead("new", 2).over(back)})
    n = F.count(F.lit(1))
    moments = weeks.where((F.col("week") > 0) & F.col("x2").isNotNull()).agg(
        (n * F.covar_pop("x1", "x1") + penalty).alias("s11"), (n * F.covar_pop("x2", "x2") + penalty).alias("s22"),
        (n * F.covar_pop("x1", "x2")).alias("s12"), (n * F.covar_pop("x1", "new")).alias("s1y"),
        (n * F.covar_pop("x2", "new")).alias("s2y"),
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("new").alias("my"))
    weights = moments.selectExpr(
        "(s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1",
        "(s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2", "m1", "m2", "my")

    def predicted(last: str, before: str):
        value = F.col("my") + F.col("b1") * (F.col(last) - F.col("m1")) + F.col("b2") * (F.col(before) - F.col("m2"))
        return F.when(value < 0, 0.0).otherwise(value)

    return attach_scalar(weeks.where("week = 0"), weights).select(
        "State", "last_date", F.col("total").alias("confirmed"), F.col("new").alias("last_week"),
        predicted("x1", "x2").alias("last_week_predicted"), predicted("new", "x1").alias("next_week_predicted"))
