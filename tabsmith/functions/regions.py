"""Canonical region names for the epidemic feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known misspelt, starred or split region names and their canonical names
# (whole-value, case-sensitive). The national roll-up and the unassigned bucket
# get names of their own so that they can be removed.
REGION_ALIASES = {
    "Telengana": "Telangana",
    "Himanchal Pradesh": "Himachal Pradesh",
    "Karanataka": "Karnataka",
    "Bihar****": "Bihar",
    "Madhya Pradesh***": "Madhya Pradesh",
    "Maharashtra***": "Maharashtra",
    "Cases being reassigned to states": "Unassigned",
    "Dadra and Nagar Haveli": "Dadra and Nagar Haveli and Daman and Diu",
    "Daman & Diu": "Dadra and Nagar Haveli and Daman and Diu",
    "A & N Islands": "Andaman and Nicobar Islands",
    "India": "All States/UTs",
}

# Canonical names that are not regions: the unassigned bucket and the national roll-up.
DROPPED_REGIONS = ("Unassigned", "All States/UTs")
NATIONAL_ROLLUP = "All States/UTs"


def replace_values(column: Column, mapping: dict[str, str]) -> Column:
    """Whole-value replacement; values not in ``mapping`` (null included) pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, column), column)


def canonical_region(column: Column) -> Column:
    return replace_values(column, REGION_ALIASES)


def is_dropped_region(canonical: Column) -> Column:
    """True for the unassigned bucket and the national roll-up; false for null."""
    return F.coalesce(canonical.isin(*DROPPED_REGIONS), F.lit(False))
