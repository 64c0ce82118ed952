"""Passenger survival: manifest intake, feature engineering, a logistic model and
scoring of passenger requests.

Features (in model order): Pclass, Sex (male 0, female 1, else -1), Age (missing ages
take the exact median of their Sex and Pclass group), SibSp, Parch, Fare, the
``Embarked_*`` dummies (missing ports take the most frequent port), FamilySize,
IsAlone, the ``Title_*`` dummies (titles from names, rare ones grouped) and
FarePerPerson. Dummies cover the fitted levels except the smallest.

Everything learned from data (group medians, the port mode, the two level lists) is a
:class:`SurvivalState`: two stored tables fitted once. Rows look their median up in one of them,
so there may be any number of groups, and a request is scored with the state fitted on the
manifest, never refitted on the requests themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.codes import map_codes
from tabsmith.functions.formatting import format_percent, label_prediction
from tabsmith.functions.text import extract_title, group_title
from tabsmith.operators.encode import but_first, dummy_pairs
from tabsmith.operators.impute import exact_group_medians
from tabsmith.operators.logistic import LogisticModel, fit_logistic, predict, sigmoid
from tabsmith.operators.lookups import attach_scalar, checked_broadcast
from tabsmith.operators.published import load_published, publish
from tabsmith.operators.validate import choice_failure, errors_column, range_failure
from tabsmith.session import materialize

SEX_CODES = {"male": 0, "female": 1}
PORTS = ("C", "Q", "S")
SURVIVED_LABEL = "Survived"
DIED_LABEL = "Did Not Survive"

PASSENGER_COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp",
                     "Parch", "Ticket", "Fare", "Cabin", "Embarked"]


# ---------------------------------------------------------------------------
# Intake
# ---------------------------------------------------------------------------

def passenger_issues() -> Column:
    """Sorted names of the columns that break their field domain."""
    return errors_column({
        "Age": range_failure("Age", 0, 100, low_open=True, nullable=True),
        "Embarked": choice_failure("Embarked", PORTS),
        "Fare": range_failure("Fare", 0, 600, nullable=True),
        "Name": F.col("Name").isNull(),
        "Parch": range_failure("Parch", 0, 10),
        "Pclass": choice_failure("Pclass", (1, 2, 3)),
        "Sex": choice_failure("Sex", tuple(SEX_CODES)),
        "SibSp": range_failure("SibSp", 0, 10),
    })


def dedupe_passengers(raw: DataFrame) -> DataFrame:
    """One row per PassengerId (rows sharing an id are copies) plus ``copies``.

    A grouping with map-side partial aggregation: copies of a heavily repeated id are
    counted where they are read and never gathered into one task.
    """
    others = [c for c in PASSENGER_COLUMNS if c != "PassengerId"]
    return raw.groupBy("PassengerId").agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select(*PASSENGER_COLUMNS, "copies")


def ingest_passengers(raw: DataFrame) -> DataFrame:
    return dedupe_passengers(raw).drop("copies").withColumn("issues", passenger_issues())


# ---------------------------------------------------------------------------
# Column-level features
# ---------------------------------------------------------------------------

def sex_code(sex: Column) -> Column:
    return map_codes(sex, SEX_CODES, -1)


def title_columns(df: DataFrame) -> DataFrame:
    raw = extract_title(F.col("Name"))
    return df.withColumn("raw_title", raw).withColumn("title", group_title(F.col("raw_title")))


def family_size(sibsp: Column, parch: Column) -> Column:
    return sibsp + parch + 1


def family_columns(size: Column, fare: Column) -> dict[str, Column]:
    return {"FamilySize": size,
            "IsAlone": F.when(size == 1, 1).otherwise(0).cast("int"),
            "FarePerPerson": F.try_divide(fare.cast("double"), size.cast("double"))}


# ---------------------------------------------------------------------------
# Fitted state
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class SurvivalState:
    """Values fitted on the manifest that feature building reuses.

    ``medians`` has a row per (Sex, Pclass) group, ``levels`` a single one: ``port_mode`` and the
    sorted ``ports`` and ``titles``. The level lists are read only to fit or apply a model, which
    has a coefficient for each.
    """

    medians: DataFrame
    levels: DataFrame

    @cached_property
    def median_groups(self) -> int:
        return self.medians.count()

    @cached_property
    def port_mode(self) -> str | None:
        return self.levels.select("port_mode").first()[0]

    @cached_property
    def ports(self) -> tuple[str, ...]:
        return tuple(self.levels.select("ports").first()[0])

    @cached_property
    def titles(self) -> tuple[str, ...]:
        return tuple(self.levels.select("titles").first()[0])

    def dummy_pairs(self, port: Column, title: Column) -> list[tuple[str, Column]]:
        return dummy_pairs(port, self.ports, "Embarked_") + dummy_pairs(title, self.titles, "Title_")

    def feature_names(self) -> tuple[str, ...]:
        return ("Pclass", "Sex", "Age", "SibSp", "Parch", "Fare",
                *[f"Embarked_{p}" for p in self.ports[1:]],
                "FamilySize", "IsAlone",
                *[f"Title_{t}" for t in self.titles[1:]],
                "FarePerPerson")


def age_medians(df: DataFrame) -> DataFrame:
    return exact_group_medians(df, "Age", ["Sex", "Pclass"])


def fit_levels_and_mode(df: DataFrame) -> DataFrame:
    """One row: the most frequent port (smallest on a tie) and the sorted ports and titles.

    All three come from one count per port and title. Missing ports take the mode, so the filled
    column has no other levels than the known ports.
    """
    title = group_title(extract_title(F.col("Name")))
    per_port = (df.groupBy("Embarked", title.alias("title")).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("Embarked").agg(F.sum("n").alias("n"), F.collect_set("title").alias("titles")))
    return per_port.agg(
        F.min_by("Embarked", F.when(F.col("Embarked").isNotNull(), F.struct(-F.col("n"), "Embarked"))).alias("port_mode"),
        F.array_sort(F.collect_set("Embarked")).alias("ports"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("titles")))).alias("titles"))


def fit_survival_state(df: DataFrame) -> SurvivalState:
    """Fit medians, port mode and level lists over ``df`` (repeated rows count)."""
    return SurvivalState(materialize(age_medians(df).select("Sex", "Pclass", "median"), "age_medians"),
                         materialize(fit_levels_and_mode(df), "survival_levels"))


def with_base_columns(df: DataFrame, state: SurvivalState) -> DataFrame:
    """Add the values several features share: filled age, family size, title, port.

    Computing them in their own projection keeps each regular expression and lookup
    evaluated once per row, however many dummies read it.
    """
    medians = checked_broadcast(state.medians.select(
        F.col("Sex").alias("_sex"), F.col("Pclass").alias("_pclass"), F.col("median").alias("_median")), state.median_groups)
    group = (F.col("Sex") == F.col("_sex")) & (F.col("Pclass") == F.col("_pclass"))
    return df.join(medians, group, "left").withColumns({
        "_age": F.coalesce(F.col("Age"), F.col("_median")),
        "_size": family_size(F.col("SibSp"), F.col("Parch")),
        "_title": group_title(extract_title(F.col("Name"))),
        "_port": F.coalesce(F.col("Embarked"), F.lit(state.port_mode).cast("string")),
    }).drop("_sex", "_pclass", "_median")


def plain_features() -> dict[str, Column]:
    """The features other than dummies, of a row prepared by :func:`with_base_columns`."""
    return {"Pclass": F.col("Pclass"), "Sex": sex_code(F.col("Sex")), "Age": F.col("_age"),
            "SibSp": F.col("SibSp"), "Parch": F.col("Parch"), "Fare": F.col("Fare"),
            **family_columns(F.col("_size"), F.col("Fare"))}


def feature_columns(state: SurvivalState) -> dict[str, Column]:
    """Every model feature as a Column of a row prepared by :func:`with_base_columns`."""
    return plain_features() | dict(state.dummy_pairs(F.col("_port"), F.col("_title")))


def passenger_features(df: DataFrame, state: SurvivalState) -> DataFrame:
    """One row per input row: the numeric features with the dummies as a map.

    The dummies' names are an array that is compared with the row's own port and title, so the
    plan is the same for any number of levels.
    """
    names = state.levels.select(F.concat(
        F.transform(but_first(F.col("ports")), lambda p: F.concat(F.lit("Embarked_"), p)),
        F.transform(but_first(F.col("titles")), lambda t: F.concat(F.lit("Title_"), t))).alias("_names"))
    rows = attach_scalar(with_base_columns(df, state), names).withColumns({
        "_port": F.concat(F.lit("Embarked_"), F.col("_port")), "_title": F.concat(F.lit("Title_"), F.col("_title"))})
    flags = F.transform("_names", lambda n: F.coalesce(
        (n == F.col("_port")) | (n == F.col("_title")), F.lit(False)).cast("int"))
    return rows.select("PassengerId", "Survived", *[c.alias(n) for n, c in plain_features().items()],
                       F.map_from_arrays("_names", flags).alias("dummies"))


def input_columns(state: SurvivalState) -> list[str]:
    """Positional column names of the flat model inputs.

    Level names may differ only in case ('S' and 's' are distinct ports), which Spark's
    case-insensitive column resolution would confuse, so flat inputs are numbered and
    the feature names live in the fitted model.
    """
    return [f"_x{i}" for i in range(len(state.feature_names()))]


def model_inputs(df: DataFrame, state: SurvivalState, keep: list[str]) -> DataFrame:
    """``keep`` plus every feature as its own column (see :func:`input_columns`)."""
    cols = feature_columns(state)
    return with_base_columns(df, state).select(
        *keep, *[cols[n].alias(x) for n, x in zip(state.feature_names(), input_columns(state))])


def complete_rows(state: SurvivalState) -> Column:
    """True when no flat model input is null."""
    cond = F.lit(True)
    for x in input_columns(state):
        cond = cond & F.col(x).isNotNull()
    return cond


@dataclass(frozen=True)
class SurvivalModel:
    state: SurvivalState
    model: LogisticModel

    def save(self, spark: SparkSession, path: str) -> None:
        publish(spark, path, {"coefficients": self.model.to_frame(spark).coalesce(1),
                              "medians": self.state.medians, "levels": self.state.levels})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SurvivalModel":
        """The model saved at ``path``; incomplete state is an error."""
        parts = load_published(spark, path, ["coefficients", "medians", "levels"])
        return cls(SurvivalState(parts["medians"], parts["levels"]),
                   LogisticModel.from_rows(parts["coefficients"].collect()))

    def margin_of(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` plus ``_margin`` for raw passenger or request rows."""
        flat = model_inputs(df, self.state, keep)
        names = dict(zip(self.state.feature_names(),
                         [F.col(x) for x in input_columns(self.state)]))
        return flat.select(*keep, self.model.margin(names).alias("_margin"))


def train_survival(flat_train: DataFrame, state: SurvivalState, C: float = 1.0) -> LogisticModel:
    """Fit on rows from :func:`model_inputs` with complete features."""
    fitted = fit_logistic(flat_train, input_columns(state), "Survived", C=C)
    return LogisticModel(state.feature_names(), fitted.coefficients, fitted.intercept, fitted.means)


def fitted_items(state: SurvivalState) -> DataFrame:
    """The fitted state as rows of (kind, name, value, dropped)."""
    def levels(column: str, name: str) -> DataFrame:
        return state.levels.select(F.posexplode(column).alias("place", "value")).select(
            F.lit("level").alias("kind"), F.lit(name).alias("name"), "value", (F.col("place") == 0).alias("dropped"))

    medians = state.medians.select(F.lit("median"), F.concat_ws("|", "Sex", "Pclass"), F.col("median").cast("string"), F.lit(False))
    mode = state.levels.where("port_mode is not null").select(F.lit("mode"), F.lit("Embarked"), "port_mode", F.lit(False))
    return levels("ports", "Embarked").unionAll(levels("titles", "Title")).unionAll(medians).unionAll(mode)


# ---------------------------------------------------------------------------
# Requests
# ---------------------------------------------------------------------------

def validate_survival_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``errors`` (sorted failing fields) and ``valid``."""
    errors = errors_column({
        "Age": range_failure("Age", 0, 100, low_open=True),
        "Embarked": choice_failure("Embarked", PORTS),
        "Fare": range_failure("Fare", 0, 600),
        "Parch": range_failure("Parch", 0, 10),
        "PassengerId": range_failure("PassengerId", 0),
        "Pclass": choice_failure("Pclass", (1, 2, 3)),
        "Sex": choice_failure("Sex", tuple(SEX_CODES)),
        "SibSp": range_failure("SibSp", 0, 10),
    })
    return requests.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def score_rows(df: DataFrame, fitted: SurvivalModel, keep: list[str]) -> DataFrame:
    """Probability, prediction, label and text for every row of ``df``."""
    margins = fitted.margin_of(df, keep)
    p = F.col("_p")
    pred = predict(F.col("_margin"))
    return margins.withColumn("_p", sigmoid(F.col("_margin"))).select(
        *keep, p.alias("probability"), pred.alias("prediction"),
                     label_prediction(pred, SURVIVED_LABEL, DIED_LABEL).alias("label"),
                     format_percent(p).alias("probability_text"))


def score_survival_requests(requests: DataFrame, fitted: SurvivalModel,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores of the valid rows of already-deduplicated requests."""
    valid = validate_survival_requests(requests).where("valid")
    return score_rows(valid, fitted, ["request_id", *keep])


def decide_survival_requests(requests: DataFrame, fitted: SurvivalModel) -> DataFrame:
    """Every request with ``valid`` and, if it is, its probability, prediction and label."""
    checked = validate_survival_requests(requests)
    scores = score_rows(checked, fitted, ["request_id", "valid"])
    return scores.select("request_id", "valid", *[F.when(F.col("valid"), F.col(c)).alias(c)
                                                  for c in ("probability", "prediction", "label")])
