"""Titles from passenger names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title is a run of ASCII letters right after a space and right before a dot.
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Titles grouped as 'Rare', then the two spellings folded into common titles.
RARE_TITLES = ("Don", "Rev", "Dr", "Major", "Lady", "Sir", "Mlle", "Col", "Capt",
               "Countess", "Jonkheer")
TITLE_FOLDS = {"Mme": "Mrs", "Ms": "Miss"}


def extract_title(name: Column) -> Column:
    """The first title in ``name``; null when there is none."""
    return F.nullif(F.regexp_extract(name, TITLE_PATTERN, 1), F.lit(""))


def group_title(title: Column) -> Column:
    """Rare titles become 'Rare' first; then Mme -> Mrs and Ms -> Miss."""
    expr = F.when(title.isin(*RARE_TITLES), F.lit("Rare"))
    for raw, folded in TITLE_FOLDS.items():
        expr = expr.when(title == raw, F.lit(folded))
    return expr.otherwise(title)
