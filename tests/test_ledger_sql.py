"""Ledger jobs against independently written SQL over the same tables."""

import pytest

from facturalake.jobs import ledger_jobs
from facturalake.jobs.ledger_sql import REFERENCE_SQL
from tests.helpers import rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    df = getattr(ledger_jobs, name)(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_duckdb(REFERENCE_SQL[name], folder, df.columns)
    assert got == want
