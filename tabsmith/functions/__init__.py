"""Column expressions. Every function maps Columns to a Column and stays JVM-side."""

from tabsmith.functions.codes import bin_right_closed, flag, map_codes
from tabsmith.functions.counts import count_from_text, truncate_count
from tabsmith.functions.dates import parse_date_lenient, parse_date_strict
from tabsmith.functions.regions import canonical_region, is_dropped_region, replace_values
from tabsmith.functions.text import extract_title, group_title

__all__ = [
    "bin_right_closed", "canonical_region", "count_from_text", "extract_title", "flag",
     "group_title", "is_dropped_region",
    "map_codes", "parse_date_lenient", "parse_date_strict", "replace_values", "truncate_count",
]
