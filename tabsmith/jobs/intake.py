"""Importing source files as typed tables, with control totals to compare with the source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.session import output_path
from tabsmith.sources.readers import import_csv


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and total of every column of ``table``, from one pass.

    The total is the sum of the known values; for text, of their lengths in characters.
    """
    figures = []
    for field in table.schema.fields:
        column = F.col(field.name)
        amount = F.char_length(column) if field.dataType == T.StringType() else column
        figures.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count(F.when(column.isNull(), 1)).alias("nulls"),
            F.coalesce(F.sum(amount.cast("double")), F.lit(0.0)).alias("total")))
    return table.agg(F.array(*figures).alias("figures")).select(
        F.lit(name).alias("table_name"), F.inline("figures"))


def import_sources(spark: SparkSession, files: Mapping[str, str], output: str | None = None) -> DataFrame:
    """Store CSV files as the typed tables that the other jobs read; returns their control totals.

    ``files`` maps an input's name (``passengers``, ``case_reports``, ...) to its CSV file or
    folder. The tables go to ``output``, which serves as ``data_dir`` for every other job.
    """
    folder = output_path(spark, output, "tables", "imported")
    totals = [control_totals(import_csv(spark, path, folder, name), name) for name, path in files.items()]
    return reduce(DataFrame.unionAll, totals)
