"""Streams resume from their checkpoints and end with the batch result."""

import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabsmith.jobs import loans as loan_jobs
from tabsmith.plans import epidemic, loans
from tabsmith.sources.readers import read_table
from tabsmith.streaming import jobs as streams


def write_chunks(src_dir: str, name: str, dest: Path, parts: range, n_parts: int = 4) -> None:
    """Write slices of a table as separate files, as if they arrived one by one."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = dest / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    size = -(-table.num_rows // n_parts)
    for i in parts:
        pq.write_table(table.slice(i * size, size), folder / f"part-{i:03d}.parquet")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def run_dir():
    return Path(tempfile.mkdtemp(prefix="stream-"))


def test_case_feed_resumes_without_loss_or_doubles(spark, odd_dir, run_dir):
    feed, out, ck = run_dir / "feed", str(run_dir / "out"), str(run_dir / "ck")
    write_chunks(odd_dir, "case_reports", feed, range(0, 2))
    first = streams.run_case_feed_ingest(spark, str(feed), out, ck, max_files_per_trigger=1)
    assert first.count() > 0
    write_chunks(odd_dir, "case_reports", feed, range(2, 4))
    final = streams.run_case_feed_ingest(spark, str(feed), out, ck, max_files_per_trigger=1)
    expected = epidemic.clean_case_feed(read_table(spark, odd_dir, "case_reports"))
    assert rows(final) == rows(expected.select(*final.columns))
    again = streams.run_case_feed_ingest(spark, str(feed), out, ck)
    assert rows(again) == rows(final)


def test_latest_counts_take_late_newer_reports(spark, odd_dir, run_dir):
    feed, out, ck = run_dir / "feed", str(run_dir / "out"), str(run_dir / "ck")
    write_chunks(odd_dir, "case_reports", feed, [3, 1])
    streams.run_latest_region_counts(spark, str(feed), out, ck, max_files_per_trigger=1)
    write_chunks(odd_dir, "case_reports", feed, [0, 2])
    final = streams.run_latest_region_counts(spark, str(feed), out, ck, max_files_per_trigger=1)
    expected = epidemic.latest_region_counts(
        epidemic.clean_case_feed(read_table(spark, odd_dir, "case_reports")))
    assert rows(final) == rows(expected)


def test_request_volume_counts_late_and_repeated_requests_once(spark, odd_dir, run_dir):
    feed, out, ck = run_dir / "feed", str(run_dir / "out"), str(run_dir / "ck")
    for name in ("survival_requests", "loan_requests"):
        write_chunks(odd_dir, name, feed, range(0, 2))
    streams.run_request_volume(spark, str(feed), out, ck, max_files_per_trigger=1)
    for name in ("survival_requests", "loan_requests"):
        write_chunks(odd_dir, name, feed, range(2, 4))
        # A late resubmission of the whole first slice: made-up repeats for the test.
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        pq.write_table(table.slice(0, 50), feed / f"{name}.parquet" / "part-900.parquet")
    final = streams.run_request_volume(spark, str(feed), out, ck, max_files_per_trigger=1)
    expected = Counter()
    for kind, name in streams.REQUEST_KINDS.items():
        distinct = read_table(spark, odd_dir, name).dropDuplicates(["request_id"])
        for r in distinct.groupBy(streams.hour_start(F.col("submitted_at")).alias("h")).count().collect():
            expected[(kind, r.h, r["count"])] += 1
    assert rows(final.select("kind", "hour_start", "requests")) == expected


def test_loan_scores_stream_equals_batch(spark, odd_dir, run_dir):
    fitted = loan_jobs.fit_loan_model(spark, odd_dir).fitted
    feed = run_dir / "feed"
    out, quarantine, ck = str(run_dir / "out"), str(run_dir / "q"), str(run_dir / "ck")
    write_chunks(odd_dir, "loan_requests", feed, range(0, 2))
    streams.run_loan_scoring(spark, str(feed), fitted, out, quarantine, ck, max_files_per_trigger=1)
    write_chunks(odd_dir, "loan_requests", feed, range(2, 4))
    table = pq.read_table(f"{odd_dir}/loan_requests.parquet")
    pq.write_table(table.slice(0, 40), feed / "loan_requests.parquet" / "part-900.parquet")
    final = streams.run_loan_scoring(spark, str(feed), fitted, out, quarantine, ck,
                                     max_files_per_trigger=1)
    requests = read_table(spark, odd_dir, "loan_requests").dropDuplicates(["request_id"])
    expected = loans.score_loan_requests(requests, fitted)
    assert rows(final) == rows(expected.select(*final.columns))
    assert final.select("request_id").distinct().count() == final.count()
    invalid = loans.validate_loan_requests(requests, fitted.maps).where("NOT valid").count()
    assert spark.read.parquet(quarantine).count() == invalid


def test_continuous_scoring_matches_batch(spark, small_dir, run_dir):
    from tabsmith.jobs import passengers as passenger_jobs
    from tabsmith.plans import passengers

    fitted = passenger_jobs.fit_survival_model(spark, small_dir).fitted
    feed = run_dir / "feed"
    out, quarantine, ck = str(run_dir / "out"), str(run_dir / "q"), str(run_dir / "ck")
    write_chunks(small_dir, "survival_requests", feed, range(0, 4))
    query = streams.start_survival_scoring(spark, str(feed), fitted, out, quarantine, ck,
                                           trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.read_batches(spark, out, streams.SURVIVAL_SCORE_SCHEMA).drop("batch")
    requests = read_table(spark, small_dir, "survival_requests").dropDuplicates(["request_id"])
    assert rows(got) == rows(passengers.score_survival_requests(requests, fitted))
