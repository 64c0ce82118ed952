"""Loan default risk: applicant intake, target-encoded place risk, a logistic model,
and scoring of applicant requests.

Pipeline:

1. ``stratified_split`` of applicants 80/20 by ``Risk_Flag`` (seed 42).
2. ``fit_risk_maps`` on the training side: default rate per STATE and per CITY.
3. ``applicant_features``: household codes, profession groups (one-hot against the
   Analyst_Consulting baseline) and place risk placed into zones. Rows whose place is
   missing from a map take a fallback: in training, the row-weighted mean of matched
   scores; in scoring, the plain mean of the map's rates (0.125 for an empty map), so a
   scored row never depends on other rows.
4. ``train_loan_model``: logistic regression with the intercept penalised like a weight.
5. ``score_loan_requests``: validation, features from the request's own values, margin,
   probabilities and labels.

The fitted state (maps, fallbacks, feature order and coefficients) is small and is
saved and loaded as Parquet tables, so scoring jobs and streams reuse it unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.codes import bin_right_closed, flag, map_codes
from tabsmith.functions.formatting import format_percent, label_prediction
from tabsmith.operators.logistic import LogisticModel, fit_logistic, predict, sigmoid
from tabsmith.operators.lookups import checked_broadcast
from tabsmith.operators.published import load_published, publish
from tabsmith.operators.ranges import RANGE, range_totals, running_total, sort_into_ranges
from tabsmith.operators.validate import errors_column

# Occupation groups: each of the 51 known professions (exact text) and its group.
PROFESSION_GROUPS = {
    "Physician": "High_Income_Specialized", "Surgeon": "High_Income_Specialized",
    "Dentist": "High_Income_Specialized", "Chartered_Accountant": "High_Income_Specialized",
    "Lawyer": "High_Income_Specialized", "Magistrate": "High_Income_Specialized",
    "Architect": "High_Income_Specialized", "Financial_Analyst": "High_Income_Specialized",
    "Software_Developer": "STEM_Technical", "Mechanical_engineer": "STEM_Technical",
    "Chemical_engineer": "STEM_Technical", "Civil_engineer": "STEM_Technical",
    "Industrial_Engineer": "STEM_Technical", "Design_Engineer": "STEM_Technical",
    "Computer_hardware_engineer": "STEM_Technical", "Biomedical_Engineer": "STEM_Technical",
    "Petroleum_Engineer": "STEM_Technical", "Engineer": "STEM_Technical",
    "Scientist": "STEM_Technical", "Technology_specialist": "STEM_Technical",
    "Economist": "STEM_Technical",
    "Civil_servant": "Government_Civil", "Police_officer": "Government_Civil",
    "Firefighter": "Government_Civil", "Army_officer": "Government_Civil",
    "Official": "Government_Civil", "Librarian": "Government_Civil",
    "Technician": "Service_Mid_Range", "Secretary": "Service_Mid_Range",
    "Drafter": "Service_Mid_Range", "Computer_operator": "Service_Mid_Range",
    "Hotel_Manager": "Service_Mid_Range", "Surveyor": "Service_Mid_Range",
    "Geologist": "Service_Mid_Range", "Microbiologist": "Service_Mid_Range",
    "Analyst": "Analyst_Consulting", "Statistician": "Analyst_Consulting",
    "Consultant": "Analyst_Consulting", "Psychologist": "Analyst_Consulting",
    "Artist": "Creative_Hospitality", "Designer": "Creative_Hospitality",
    "Graphic_Designer": "Creative_Hospitality", "Web_designer": "Creative_Hospitality",
    "Fashion_Designer": "Creative_Hospitality", "Chef": "Creative_Hospitality",
    "Comedian": "Creative_Hospitality", "Technical_writer": "Creative_Hospitality",
    "Flight_attendant": "Aviation_Operations", "Air_traffic_controller": "Aviation_Operations",
    "Aviator": "Aviation_Operations", "Politician": "Aviation_Operations",
}
BASELINE_GROUP = "Analyst_Consulting"
OTHER_GROUPS = tuple(sorted(set(PROFESSION_GROUPS.values()) - {BASELINE_GROUP}))

# Place-risk zones: right-closed bins, the lowest including 0.
RISK_EDGES = (0.0, 0.10, 0.15, 1.0)
ZONES = ("stable zone", "risk zone", "high risk zone")
EMPTY_MAP_PRIOR = 0.125

MARRIED_CODES = {"married": 1}
CAR_CODES = {"yes": 1}
HOUSE_CODES = {"rented": 1, "owned": 2}

FEATURES = ("Income", "Age", "Experience", "Married", "Car", "CURRENT_JOB_YRS",
            "CURRENT_HOUSE_YRS", "House_owned", "House_rented", *OTHER_GROUPS,
            "state_risk", "state_high_risk", "city_risk", "city_high_risk")

HIGH_RISK_LABEL = "HIGH RISK (Predicted Default)"
LOW_RISK_LABEL = "LOW RISK (Predicted Safe)"

# Form domains of an applicant (inclusive bounds; exact text for categories).
NUMERIC_RULES = {
    "Income": (100_000, None), "Age": (18, 85), "Experience": (0, 60),
    "CURRENT_JOB_YRS": (0, 15), "CURRENT_HOUSE_YRS": (0, 20),
}
CATEGORY_RULES = {
    "Married_Single": ("single", "married"),
    "House_Ownership": ("rented", "owned", "norent_noown"),
    "Car_Ownership": ("no", "yes"),
    "Profession": tuple(PROFESSION_GROUPS),
}

# Columns that applicants and requests share, compared as numbers or as text.
COMPARED_NUMBERS = ("Income", "Age", "Experience", "CURRENT_JOB_YRS", "CURRENT_HOUSE_YRS")
COMPARED_TEXT = ("Married_Single", "House_Ownership", "Car_Ownership", "Profession", "CITY", "STATE")


# ---------------------------------------------------------------------------
# Intake and simple encodings
# ---------------------------------------------------------------------------

def applicant_issues(df: DataFrame) -> Column:
    """Sorted names of columns whose value is off its known list or range."""
    checks = {name: ~F.coalesce(F.col(name).isin(*values), F.lit(False))
              for name, values in CATEGORY_RULES.items()}
    checks["STATE"] = F.col("STATE").isNull()
    checks["CITY"] = F.col("CITY").isNull()
    checks["Risk_Flag"] = ~F.coalesce(F.col("Risk_Flag").isin(0, 1), F.lit(False))
    return errors_column(checks)


def ingest_applicants(raw: DataFrame) -> DataFrame:
    """All rows and columns unchanged, plus ``issues``."""
    return raw.withColumn("issues", applicant_issues(raw))


def profession_group(profession: Column) -> Column:
    """The occupation group of a profession; unknown text and null give the baseline."""
    return map_codes(profession, PROFESSION_GROUPS, BASELINE_GROUP)


def group_flags(group: Column) -> Column:
    """map<group, 0/1> over the six non-baseline groups."""
    return F.create_map(*[x for g in OTHER_GROUPS for x in (F.lit(g), flag(group == F.lit(g)))])


def household_codes(df: DataFrame) -> DataFrame:
    house = map_codes(F.col("House_Ownership"), HOUSE_CODES, 0)
    return df.select(
        "Id",
        map_codes(F.col("Married_Single"), MARRIED_CODES, 0).alias("married"),
        map_codes(F.col("Car_Ownership"), CAR_CODES, 0).alias("car"),
        house.alias("house_code"),
        (house == 2).cast("int").alias("House_Ownership_owned"),
        (house == 1).cast("int").alias("House_Ownership_rented"))


def profession_dummies(df: DataFrame) -> DataFrame:
    """Long form: one row per applicant and non-baseline group, flag 0/1."""
    group = profession_group(F.col("Profession"))
    pairs = F.array(*[F.struct(F.lit(f"Profession_{g}").alias("column"),
                               flag(group == F.lit(g)).alias("flag")) for g in OTHER_GROUPS])
    return df.select("Id", F.inline(pairs))


def risk_zone(score: Column) -> Column:
    return bin_right_closed(score, RISK_EDGES, ZONES)


# ---------------------------------------------------------------------------
# Fitted place risk
# ---------------------------------------------------------------------------

def fit_risk_maps(train: DataFrame) -> DataFrame:
    """(level, key, n, default_rate) for level STATE and CITY; null keys ignored.

    Two partial aggregates: a place holding a large share of rows is pre-reduced on
    the map side.
    """
    def level(col: str) -> DataFrame:
        return (train.where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("key"))
                .agg(F.count(F.lit(1)).alias("n"), F.avg("Risk_Flag").alias("default_rate"))
                .select(F.lit(col).alias("level"), "key", "n", "default_rate"))
    return level("STATE").unionByName(level("CITY"))


def _map(maps: DataFrame, level: str, alias: str) -> DataFrame:
    return maps.where(F.col("level") == level).select(
        F.col("key").alias(f"_{alias}_key"), F.col("default_rate").alias(f"_{alias}_rate"))


def key_means(maps: DataFrame) -> DataFrame:
    """One row: the plain mean of rates over each map's keys (scoring fallback)."""
    return maps.agg(
        F.coalesce(F.avg(F.when(F.col("level") == "STATE", F.col("default_rate"))),
                   F.lit(EMPTY_MAP_PRIOR)).alias("_state_fallback"),
        F.coalesce(F.avg(F.when(F.col("level") == "CITY", F.col("default_rate"))),
                   F.lit(EMPTY_MAP_PRIOR)).alias("_city_fallback"))


def attach_rates(df: DataFrame, maps: DataFrame, map_rows: int | None = None) -> DataFrame:
    """Left-join the STATE and CITY rates (``_state_rate``, ``_city_rate``; null on a miss)."""
    state = checked_broadcast(_map(maps, "STATE", "state"), map_rows)
    city = checked_broadcast(_map(maps, "CITY", "city"), map_rows)
    return (df.join(state, F.col("STATE") == F.col("_state_key"), "left")
            .join(city, F.col("CITY") == F.col("_city_key"), "left")
            .drop("_state_key", "_city_key"))


def target_encode(df: DataFrame, maps: DataFrame, mode: str,
                  map_rows: int | None = None) -> DataFrame:
    """``df`` plus ``state_score`` and ``city_score``.

    ``mode='training'``: a miss takes the mean score of the matched rows of ``df``
    (row-weighted). ``mode='scoring'``: a miss takes the mean rate over the map's keys,
    so each row's score depends only on that row and the fitted maps.
    """
    rated = attach_rates(df, maps, map_rows)
    if mode == "training":
        fallback = rated.agg(F.avg("_state_rate").alias("_state_fallback"),
                             F.avg("_city_rate").alias("_city_fallback"))
    elif mode == "scoring":
        fallback = key_means(maps)
    else:
        raise ValueError("mode is 'training' or 'scoring'")
    # ``fallback`` is a global aggregate: one row.
    out = rated.crossJoin(F.broadcast(fallback))
    return out.withColumns({
        "state_score": F.coalesce("_state_rate", "_state_fallback"),
        "city_score": F.coalesce("_city_rate", "_city_fallback"),
    }).drop("_state_rate", "_city_rate", "_state_fallback", "_city_fallback")


# ---------------------------------------------------------------------------
# Features, model and scoring
# ---------------------------------------------------------------------------

def encode_applicants(scored: DataFrame, keep: list[str]) -> DataFrame:
    """Feature columns from rows that already carry ``state_score`` and ``city_score``."""
    house = map_codes(F.col("House_Ownership"), HOUSE_CODES, 0)
    state_zone, city_zone = risk_zone(F.col("state_score")), risk_zone(F.col("city_score"))
    return scored.select(
        *keep, "Income", "Age", "Experience",
        map_codes(F.col("Married_Single"), MARRIED_CODES, 0).alias("Married"),
        map_codes(F.col("Car_Ownership"), CAR_CODES, 0).alias("Car"),
        "CURRENT_JOB_YRS", "CURRENT_HOUSE_YRS",
        (house == 2).cast("int").alias("House_owned"),
        (house == 1).cast("int").alias("House_rented"),
        group_flags(profession_group(F.col("Profession"))).alias("prof_groups"),
        flag(state_zone == ZONES[1]).alias("state_risk"),
        flag(state_zone == ZONES[2]).alias("state_high_risk"),
        flag(city_zone == ZONES[1]).alias("city_risk"),
        flag(city_zone == ZONES[2]).alias("city_high_risk"))


def applicant_features(df: DataFrame, maps: DataFrame, mode: str,
                       keep: list[str] | None = None, map_rows: int | None = None) -> DataFrame:
    keep = keep if keep is not None else ["Id", "Risk_Flag"]
    return encode_applicants(target_encode(df, maps, mode, map_rows), keep)


def expand_features(features: DataFrame, keep: list[str]) -> DataFrame:
    """Flat model inputs in ``FEATURES`` order, with the group map expanded."""
    cols = [F.col("prof_groups")[g].alias(g) if g in OTHER_GROUPS else F.col(g) for g in FEATURES]
    return features.select(*keep, *cols)


def train_loan_model(train_features: DataFrame, C: float = 1.0) -> LogisticModel:
    flat = expand_features(train_features, ["Id", "Risk_Flag"])
    return fit_logistic(flat, FEATURES, "Risk_Flag", C=C, penalize_intercept=True)


@dataclass
class LoanRiskModel:
    """Everything scoring needs: the maps and the fitted weights."""

    maps: DataFrame
    model: LogisticModel
    map_rows: int

    def save(self, path: str) -> None:
        spark = self.maps.sparkSession
        publish(spark, path, {"maps": self.maps, "coefficients": self.model.to_frame(spark).coalesce(1)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LoanRiskModel":
        """The model saved at ``path``; incomplete state is an error."""
        parts = load_published(spark, path, ["maps", "coefficients"])
        model = LogisticModel.from_rows(parts["coefficients"].collect())
        return cls(parts["maps"], model, parts["maps"].count())

    def margin(self) -> Column:
        return self.model.margin(self._grouped())

    def contributions(self) -> Column:
        return self.model.contributions(self._grouped())

    @staticmethod
    def _grouped() -> dict[str, Column]:
        return {g: F.col("prof_groups")[g] for g in OTHER_GROUPS}


def request_errors() -> Column:
    """Sorted failing fields of a request already joined to its rates (``attach_rates``).

    STATE and CITY must be keys of their fitted maps; other fields follow the form.
    """
    checks = {}
    for name, (lo, hi) in NUMERIC_RULES.items():
        ok = F.col(name).isNotNull()
        if lo is not None:
            ok = ok & (F.col(name) >= lo)
        if hi is not None:
            ok = ok & (F.col(name) <= hi)
        checks[name] = ~F.coalesce(ok, F.lit(False))
    for name, values in CATEGORY_RULES.items():
        checks[name] = ~F.coalesce(F.col(name).isin(*values), F.lit(False))
    checks["STATE"] = F.col("_state_rate").isNull()
    checks["CITY"] = F.col("_city_rate").isNull()
    return errors_column(checks)


def validate_loan_requests(requests: DataFrame, maps: DataFrame,
                           map_rows: int | None = None) -> DataFrame:
    """Requests with ``errors`` (sorted failing fields) and ``valid``."""
    rated = attach_rates(requests, maps, map_rows)
    return rated.withColumn("errors", request_errors()).withColumn(
        "valid", F.size("errors") == 0).drop("_state_rate", "_city_rate")


def score_features(features: DataFrame, fitted: LoanRiskModel, keep: list[str]) -> DataFrame:
    staged = features.select(*keep, fitted.margin().alias("_margin")).withColumn(
        "_p", sigmoid(F.col("_margin")))
    p = F.col("_p")
    pred = predict(F.col("_margin"))
    return staged.select(
        *keep, p.alias("p_default"), (F.lit(1.0) - p).alias("p_safe"),
        pred.alias("prediction"),
        label_prediction(pred, HIGH_RISK_LABEL, LOW_RISK_LABEL).alias("label"),
        format_percent(p).alias("default_text"),
        format_percent(F.lit(1.0) - p).alias("safe_text"))


def request_features(requests: DataFrame, fitted: LoanRiskModel, keep: list[str]) -> DataFrame:
    """Features of the valid rows of already-deduplicated ``requests``.

    A valid request has both places in the maps, so the rates joined for validation are
    its scores and no fallback is needed: one pass of two broadcast lookups, then a
    projection.
    """
    rated = attach_rates(requests, fitted.maps, fitted.map_rows)
    valid = rated.where(F.size(request_errors()) == 0).withColumnsRenamed(
        {"_state_rate": "state_score", "_city_rate": "city_score"})
    return encode_applicants(valid, keep)


def score_loan_requests(requests: DataFrame, fitted: LoanRiskModel,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores for the valid rows of already-deduplicated ``requests``."""
    columns = ["request_id", *keep]
    return score_features(request_features(requests, fitted, columns), fitted, columns)


def decide_loan_requests(requests: DataFrame, fitted: LoanRiskModel) -> DataFrame:
    """Every request with ``valid`` and, if it is, its default probability, prediction and label."""
    rated = attach_rates(requests, fitted.maps, fitted.map_rows)
    checked = rated.withColumn("valid", F.size(request_errors()) == 0).withColumnsRenamed(
        {"_state_rate": "state_score", "_city_rate": "city_score"})
    columns = ["request_id", "valid"]
    scores = score_features(encode_applicants(checked, columns), fitted, columns)
    return scores.select(*columns, *[F.when(F.col("valid"), F.col(c)).alias(name) for c, name in
                                     (("p_default", "probability"), ("prediction", "prediction"), ("label", "label"))])


def explain_loan_requests(requests: DataFrame, fitted: LoanRiskModel) -> DataFrame:
    """How much each feature raised or lowered the default risk of every valid request.

    One row per request and feature. The contributions of a request sum to its margin minus the
    mean margin of the training applicants, so above 0 means riskier than the average of them.
    """
    features = request_features(requests, fitted, ["request_id"])
    return features.select("request_id", F.inline(fitted.contributions()))


def request_drift(applicants: DataFrame, requests: DataFrame) -> DataFrame:
    """How far requests have moved away from past applicants: ``feature``, ``distance``, ``unseen_share``.

    The distance of a number is the largest gap between the two cumulative shares; that of a text
    is half the sum of the gaps between its values' shares, null being a value of its own. It is 0
    for equal distributions. The unseen share is that of requests outside the applicants' range,
    or with a text that no applicant has. Both are null when either side has no rows.

    Both sides are reduced to one row per feature and value first. Running totals are then taken by
    ranges of values, so a feature with very many values is shared by many tasks.
    """
    def values(df: DataFrame, side: str) -> DataFrame:
        def cell(c: str) -> Column:
            number, text = (F.col(c), F.lit(None)) if c in COMPARED_NUMBERS else (F.lit(None), F.col(c))
            return F.struct(F.lit(c).alias("feature"), number.cast("bigint").alias("number"), text.cast("string").alias("text"))

        cells = [cell(c) for c in (*COMPARED_NUMBERS, *COMPARED_TEXT)]
        counts = df.select(F.inline(F.array(*cells))).groupBy("feature", "number", "text").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("feature", "number", "text", *[
            (F.col("n") if s == side else F.lit(0).cast("bigint")).alias(s) for s in ("past", "new")])

    both = values(applicants, "past").unionAll(values(requests, "new"))
    both = both.groupBy("feature", "number", "text").agg(F.sum("past").alias("past"), F.sum("new").alias("new"))
    ranged = sort_into_ranges(both, ["feature", "number", "text"], "feature-values")
    # A row per feature, and one per feature and range.
    spans = ranged.where("past > 0").groupBy("feature").agg(F.min("number").alias("least"), F.max("number").alias("most"))
    totals = range_totals(ranged, ["feature"], ["past", "new"])
    rows = (ranged.join(F.broadcast(totals), ["feature", RANGE]).join(F.broadcast(spans), "feature", "left")
            .withColumns({f"{s}_so_far": running_total(s, ["feature"], ["number", "text"]) for s in ("past", "new")}))

    def gap(past: str, new: str) -> Column:
        return F.abs(F.try_divide(F.col(past), F.col("past_total")) - F.try_divide(F.col(new), F.col("new_total")))

    numeric = F.col("feature").isin(*COMPARED_NUMBERS)
    unseen = F.when(numeric, ~F.col("number").between(F.col("least"), F.col("most"))).otherwise(F.col("past") == 0)
    compared = rows.groupBy("feature").agg(
        F.when(F.first(numeric), F.max(gap("past_so_far", "new_so_far"))).otherwise(F.sum(gap("past", "new")) / 2).alias("distance"),
        F.when(F.first("past_total") > 0, F.try_divide(
            F.coalesce(F.sum(F.when(unseen, F.col("new"))), F.lit(0)), F.first("new_total"))).alias("unseen_share"))
    features = applicants.sparkSession.range(1).select(F.explode(F.lit([*COMPARED_NUMBERS, *COMPARED_TEXT])).alias("feature"))
    return features.join(compared, "feature", "left")
