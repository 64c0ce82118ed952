"""Readers that enforce a declared schema.

Parquet carries its own types, so the declared schema is checked against the file
footer before any data is read: a column of another type, or a missing column, fails
the job at once with a message naming the column, rather than surfacing later as a
conversion error inside a task. Extra columns in the file are ignored (column pruning
keeps them out of the scan).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.sources.records import csv_records
from tabsmith.sources.schemas import SCHEMAS

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST"}

# Cells that mean "no value" in a source file; the daily report files also write a dash.
EMPTY_CELL = ("",)
REPORT_NULLS = ("", "-")
REPORT_TABLES = ("case_reports", "testing_reports", "vaccination_reports")

# The shape of a cell that holds a number; a cast alone would also take text such as ``1d``.
NUMBER_SHAPES = {
    T.LongType(): r"^\s*[+-]?[0-9]+\s*\z",
    T.DoubleType(): r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z",
}

# A line of whole cells, quoted or without quotes. Blank lines are left out, as readers differ on them.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WHOLE_LINE = rf"\A(?!\s+\z){_CELL}(?:,{_CELL})*+\z"


class SchemaMismatch(TypeError):
    """Raised when an input does not carry the declared column types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    present = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{source}: column {field.name!r} is missing")
        got = present[field.name]
        if got != field.dataType:
            raise SchemaMismatch(
                f"{source}: column {field.name!r} is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and return exactly the declared columns, in order."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known raw inputs from ``data_dir`` under its declared schema."""
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header row; doubled quotes inside quoted fields are unescaped.

    Quoted cells may hold line breaks, so a file can only be read from its beginning: each file
    is one task, and a large input should come as many files. With no schema, types are inferred
    (one extra pass over the data); with one, it is applied as declared. Load errors propagate.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def typed_cell(column: Column, dtype: T.DataType, name: str,
               tokens: Iterable[str] = EMPTY_CELL) -> Column:
    """A text cell as a value of ``dtype``: null for one of ``tokens``, which match the whole cell.

    Any other cell that is no value of the type fails the job; text stays as it is.
    """
    cell = F.when(~column.isin(list(tokens)), column)
    if dtype == T.StringType():
        return cell
    value = F.when(cell.rlike(NUMBER_SHAPES[dtype]), F.trim(cell).try_cast(dtype))
    bad = F.raise_error(F.concat(F.lit(f"column {name}: not a {dtype.simpleString()}: '"), cell, F.lit("'")))
    return F.when(cell.isNull(), F.lit(None).cast(dtype)).when(value.isNull(), bad).otherwise(value)


def read_csv_nulls(spark: SparkSession, path: str, schema: T.StructType,
                   tokens: Sequence[str] = EMPTY_CELL) -> DataFrame:
    """Read CSV under ``schema`` (text, bigint and double columns); cells equal to a token are null.

    Columns are found by their headings, in any order and with other columns between them;
    spaces, slashes and letter case do not matter (``State/UnionTerritory`` is
    ``State_UnionTerritory``). A declared column without a heading fails the read, and so does a
    cell that does not fit its column. All other text arrives unchanged. Spark's ``nullValue``
    option takes a single token, so every column is read as text and typed here.

    Many tasks share a file. The lines are looked through first: if each is a record, the files are read
    as they are; if a cell holds a line break or a line ends in a quote and CR LF, lines are joined to
    records first, which needs the shared folder.
    """
    # The first line of a longer record has an open quote, so without such lines there is no such record.
    lines = spark.read.option("lineSep", "\n").text(path)
    broken = not lines.where(~F.col("value").rlike(WHOLE_LINE)).isEmpty()
    # Left to find the line ending itself, the parser rewrites line breaks inside cells.
    options = {**CSV_OPTIONS, "lineSep": "\n", "multiLine": str(broken)}
    found = spark.read.options(**options).csv(path).columns
    headings = [_plain(h) for h in found]
    for field in schema.fields:
        if _plain(field.name) not in headings:
            raise SchemaMismatch(f"{path}: column {field.name!r} is missing")
    cells = T.StructType([T.StructField(h, T.StringType()) for h in headings])
    if broken:
        parsed = F.from_csv("record", cells.toDDL(), options)
        raw = csv_records(spark, path).select(parsed.alias("cells")).select("cells.*")
    else:
        raw = spark.read.options(**options).schema(cells).csv(path)
    if found[-1].endswith("\r"):  # lines end in CR LF, and the last cell of each took the CR
        raw = raw.withColumn(headings[-1], F.regexp_replace(headings[-1], r"\r\z", ""))
    return raw.select(*[typed_cell(F.col(_plain(f.name)), f.dataType, f.name, tokens).alias(f.name)
                        for f in schema.fields])


def _plain(heading: str) -> str:
    return re.sub(r"\W+", "_", heading.strip()).lower()


def import_csv(spark: SparkSession, path: str, data_dir: str, name: str) -> DataFrame:
    """Store the CSV at ``path`` as the known input ``name`` of ``data_dir``, where jobs read it.

    Fails if that table exists. Cells are read as by :func:`read_csv_nulls`: an empty cell is
    null, and in the three daily report files a dash is too.
    """
    tokens = REPORT_NULLS if name in REPORT_TABLES else EMPTY_CELL
    read_csv_nulls(spark, path, SCHEMAS[name], tokens).write.parquet(table_path(data_dir, name))
    return read_table(spark, data_dir, name)


def request_table(spark: SparkSession, rows: Sequence[dict], schema: T.StructType) -> DataFrame:
    """Scoring requests from form submissions: any number of rows under ``schema``.

    Empty text becomes null, as a blank form field means "not given".
    """
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType()
        else F.col(f.name) for f in schema.fields])
