"""Structured Streaming jobs over the raw inputs.

Every job reads its input as a file stream under the declared schema and keeps its
progress in a checkpoint, so a stopped job resumes where it left off, with no lost or
doubled rows:

* appends go to a file sink, whose commit log makes each micro-batch exactly-once;
* outputs written by ``foreachBatch`` land in ``<output>/batch=<id>`` and are written
  with ``overwrite``: a micro-batch replayed after a failure rewrites its own folder
  instead of adding to it;
* results that combine batches are reduced on read with idempotent or additive
  operations (latest per key by ``max``, hourly counts as sums of per-batch
  increments).

Resubmitted requests are dropped by ``dropDuplicates`` on the request id without a
watermark: a resubmission is recognised however late it comes, at the price of
keeping every seen id in the state store (use the RocksDB state store provider, see
:mod:`tabsmith.session`, when the id space is large; state is partitioned across
``spark.sql.shuffle.partitions`` tasks). Late requests are never dropped.

Each ``run_*`` function processes everything available (``availableNow`` trigger) and
returns; call it again with the same paths to pick up new files. The scoring streams
also have ``start_*`` forms that take any trigger and return the running query, for
continuous operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.plans import epidemic, loans, passengers
from tabsmith.sources.schemas import SCHEMAS


def stream_path(data_dir: str, name: str) -> str:
    """A glob matching ``<data_dir>/<name>.parquet``, whether a file or a folder of files.

    The file stream source needs a folder or a glob; a glob keeps the parent folder as
    its base so a single Parquet file can be streamed too.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of its files, in file order, under its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written under ``path`` by ``foreachBatch`` (``batch`` column included)."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def _batch_writer(targets: dict[str, Callable[[DataFrame], DataFrame]]):
    """A ``foreachBatch`` function writing one idempotent folder per target and batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, build in targets.items():
                build(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()
    return write


# ---------------------------------------------------------------------------
# Case feed
# ---------------------------------------------------------------------------

CLEAN_CASE_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()), T.StructField("State", T.StringType()),
    T.StructField("Cured", T.LongType()), T.StructField("Deaths", T.LongType()),
    T.StructField("Confirmed", T.LongType())])


def run_case_feed_ingest(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean case reports as they arrive and append them to the table at ``output``.

    Each row is cleaned on its own, so the final table equals the batch cleaner's
    result over all files, late rows included.
    """
    raw = read_stream(spark, data_dir, "case_reports", max_files_per_trigger)
    query = (epidemic.clean_case_feed(raw).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(output))
    _await(query)
    return spark.read.schema(CLEAN_CASE_SCHEMA).parquet(output)


LATEST_COUNTS_SCHEMA = T.StructType([
    T.StructField("State", T.StringType()), T.StructField("Date", T.DateType()),
    T.StructField("Confirmed", T.LongType()), T.StructField("Cured", T.LongType()),
    T.StructField("Deaths", T.LongType())])


def run_latest_region_counts(spark: SparkSession, data_dir: str, output: str,
                             checkpoint: str, max_files_per_trigger: int | None = None
                             ) -> DataFrame:
    """Keep each region's latest report (latest Date, then largest counts) as reports
    stream in; a late report replaces the kept one only if it is newer.

    The state is one struct per region. Each micro-batch writes the regions it
    changed; the current table is the maximum per region over those updates.
    """
    raw = read_stream(spark, data_dir, "case_reports", max_files_per_trigger)
    latest = epidemic.latest_region_counts(epidemic.clean_case_feed(raw))
    query = (latest.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_batch_writer({output: lambda b: b}))
             .trigger(availableNow=True).start())
    _await(query)
    updates = read_batches(spark, output, LATEST_COUNTS_SCHEMA)
    return epidemic.latest_region_counts(updates.drop("batch"))


# ---------------------------------------------------------------------------
# Requests
# ---------------------------------------------------------------------------

def request_stream(spark: SparkSession, data_dir: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests as a stream, one row per request_id however late a resubmission comes."""
    return read_stream(spark, data_dir, name, max_files_per_trigger).dropDuplicates(["request_id"])


REQUEST_KINDS = {"survival": "survival_requests", "loan": "loan_requests"}


def _both_requests(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None):
    streams = [read_stream(spark, data_dir, table, max_files_per_trigger)
               .select(F.lit(kind).alias("kind"), "request_id", "submitted_at")
               for kind, table in REQUEST_KINDS.items()]
    return streams[0].unionByName(streams[1]).dropDuplicates(["kind", "request_id"])


def run_request_dedupe(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per (kind, request_id) over both request streams, appended once."""
    query = (_both_requests(spark, data_dir, max_files_per_trigger).writeStream
             .format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(output))
    _await(query)
    schema = T.StructType([T.StructField("kind", T.StringType()),
                           T.StructField("request_id", T.LongType()),
                           T.StructField("submitted_at", T.TimestampType())])
    return spark.read.schema(schema).parquet(output)


def hour_start(ts: F.Column) -> F.Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


HOURLY_SCHEMA = T.StructType([T.StructField("kind", T.StringType()),
                              T.StructField("hour_start", T.TimestampType()),
                              T.StructField("requests", T.LongType())])


def run_request_volume(spark: SparkSession, data_dir: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct requests per kind and UTC hour, late arrivals counted in their own hour.

    Each micro-batch holds only first-seen requests; it writes how many it adds to each
    hour, and the table is the sum of those increments. Counts are exact at any point:
    an hour's count changes only when a request for it arrives.
    """
    increments = (lambda b: b.groupBy("kind", hour_start(F.col("submitted_at")).alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("requests")))
    query = (_both_requests(spark, data_dir, max_files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_batch_writer({output: increments}))
             .trigger(availableNow=True).start())
    _await(query)
    return (read_batches(spark, output, HOURLY_SCHEMA)
            .groupBy("kind", "hour_start").agg(F.sum("requests").alias("requests")))


SURVIVAL_SCORE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()), T.StructField("label", T.StringType()),
    T.StructField("probability_text", T.StringType())])

LOAN_SCORE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("p_default", T.DoubleType()),
    T.StructField("p_safe", T.DoubleType()), T.StructField("prediction", T.IntegerType()),
    T.StructField("label", T.StringType()), T.StructField("default_text", T.StringType()),
    T.StructField("safe_text", T.StringType())])


def start_survival_scoring(spark: SparkSession, data_dir: str,
                           fitted: passengers.SurvivalModel, output: str, quarantine: str,
                           checkpoint: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None):
    """Start scoring passenger requests as they arrive; returns the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "1 minute"}``); by default everything available is processed
    and the query stops. Valid requests are scored into ``output``; invalid ones go to
    ``quarantine`` with their errors. Scores use literal coefficients, so each
    micro-batch is map-only.
    """
    def scores(b):
        return passengers.score_survival_requests(b, fitted)

    def rejected(b):
        return passengers.validate_survival_requests(b).where(~F.col("valid")).select(
            "request_id", "submitted_at", "errors")

    return (request_stream(spark, data_dir, "survival_requests", max_files_per_trigger)
            .writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_batch_writer({output: scores, quarantine: rejected}))
            .trigger(**(trigger or {"availableNow": True})).start())


def run_survival_scoring(spark: SparkSession, data_dir: str, fitted: passengers.SurvivalModel,
                         output: str, quarantine: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every available passenger request, stop, and return all scores so far."""
    _await(start_survival_scoring(spark, data_dir, fitted, output, quarantine, checkpoint,
                                  max_files_per_trigger=max_files_per_trigger))
    return read_batches(spark, output, SURVIVAL_SCORE_SCHEMA).drop("batch")


def start_loan_scoring(spark: SparkSession, data_dir: str, fitted: loans.LoanRiskModel,
                       output: str, quarantine: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start scoring loan requests as they arrive; returns the running query.

    The maps are a static table joined into each micro-batch (broadcast after a size
    check); invalid requests go to ``quarantine`` with their errors. ``trigger`` as in
    :func:`start_survival_scoring`.
    """
    def scores(b):
        return loans.score_loan_requests(b, fitted)

    def rejected(b):
        return loans.validate_loan_requests(b, fitted.maps, fitted.map_rows).where(
            ~F.col("valid")).select("request_id", "submitted_at", "errors")

    return (request_stream(spark, data_dir, "loan_requests", max_files_per_trigger)
            .writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_batch_writer({output: scores, quarantine: rejected}))
            .trigger(**(trigger or {"availableNow": True})).start())


def run_loan_scoring(spark: SparkSession, data_dir: str, fitted: loans.LoanRiskModel,
                     output: str, quarantine: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every available loan request, stop, and return all scores so far."""
    _await(start_loan_scoring(spark, data_dir, fitted, output, quarantine, checkpoint,
                              max_files_per_trigger=max_files_per_trigger))
    return read_batches(spark, output, LOAN_SCORE_SCHEMA).drop("batch")
