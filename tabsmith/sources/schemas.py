"""Declared schemas of the seven raw inputs.

Column names follow the source files with spaces and slashes written as underscores.
Every column is nullable: the feeds are dirty and the checks downstream decide what a
missing value means.
"""

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()

PASSENGER_COLUMNS = (
    ("PassengerId", L), ("Survived", L), ("Pclass", L), ("Name", S), ("Sex", S),
    ("Age", D), ("SibSp", L), ("Parch", L), ("Ticket", S), ("Fare", D), ("Cabin", S),
    ("Embarked", S),
)

APPLICANT_COLUMNS = (
    ("Id", L), ("Income", L), ("Age", L), ("Experience", L), ("Married_Single", S),
    ("House_Ownership", S), ("Car_Ownership", S), ("Profession", S), ("CITY", S),
    ("STATE", S), ("CURRENT_JOB_YRS", L), ("CURRENT_HOUSE_YRS", L), ("Risk_Flag", L),
)

PASSENGERS = _struct(*PASSENGER_COLUMNS)
APPLICANTS = _struct(*APPLICANT_COLUMNS)

CASE_REPORTS = _struct(
    ("Sno", L), ("Date", S), ("Time", S), ("State_UnionTerritory", S), ("Cured", S),
    ("Deaths", S), ("Confirmed", L),
)

TESTING_REPORTS = _struct(
    ("Date", S), ("State", S), ("TotalSamples", D), ("Negative", D), ("Positive", D),
)

VACCINATION_REPORTS = _struct(
    ("Updated_On", S), ("State", S), ("Total_Doses_Administered", D),
    ("First_Dose_Administered", D), ("Second_Dose_Administered", D),
    ("Total_Individuals_Vaccinated", D),
)

SURVIVAL_REQUESTS = _struct(
    ("request_id", L), ("submitted_at", TS),
    *[c for c in PASSENGER_COLUMNS if c[0] != "Survived"],
)

LOAN_REQUESTS = _struct(
    ("request_id", L), ("submitted_at", TS),
    *[c for c in APPLICANT_COLUMNS if c[0] not in ("Id", "Risk_Flag")],
)

SCHEMAS: dict[str, T.StructType] = {
    "passengers": PASSENGERS,
    "applicants": APPLICANTS,
    "case_reports": CASE_REPORTS,
    "testing_reports": TESTING_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "survival_requests": SURVIVAL_REQUESTS,
    "loan_requests": LOAN_REQUESTS,
}
