"""Jobs fail loudly on inputs that break their declared contract."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabsmith.jobs import epidemic, loans
from tabsmith.sources.readers import SchemaMismatch


def test_wrong_column_type_fails_the_read(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/applicants.parquet")
    bad = table.set_column(table.schema.get_field_index("Income"), "Income",
                           pa.array([str(v) for v in table.column("Income").to_pylist()]))
    pq.write_table(bad, tmp_path / "applicants.parquet")
    with pytest.raises(SchemaMismatch, match="Income"):
        loans.ingest_applicants(spark, str(tmp_path))


def test_malformed_testing_date_fails_the_job(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/testing_reports.parquet")
    dates = table.column("Date").to_pylist()
    dates[0] = "2021/03/02"  # made-up malformed date for the test
    pq.write_table(table.set_column(0, "Date", pa.array(dates)), tmp_path / "testing_reports.parquet")
    with pytest.raises(Exception, match="malformed testing report date"):
        epidemic.clean_testing_feed(spark, str(tmp_path)).collect()
