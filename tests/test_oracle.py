"""Every batch job against its reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from ledgerline.plans import batch, batch_sql, inputs, live, upkeep, upkeep_sql
from tests.frames import assert_same_rows

JSON_COLUMNS = ("source",)
TABLES = [
    inputs.MESSAGES,
    inputs.INDEX_DELIVERIES,
    inputs.STORED_TRANSACTIONS,
    inputs.PRIOR_SALES_PER_CATEGORY,
    inputs.PRIOR_SALES_PER_DAY,
    inputs.PRIOR_SALES_PER_MONTH,
]


def run_reference(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{inputs.table_path(data_dir, name)}')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(batch_sql.ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(batch, name)(spark, data_dir).toPandas()
    want = run_reference(data_dir, batch_sql.ORACLE_SQL[name])
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, list(got.columns), JSON_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(upkeep_sql.UPKEEP_SQL))
def test_upkeep_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(upkeep, name)(spark, data_dir).toPandas()
    want = run_reference(data_dir, upkeep_sql.UPKEEP_SQL[name])
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, list(got.columns), JSON_COLUMNS)


@pytest.mark.parametrize("name", sorted(batch_sql.STREAM_ORACLE_SQL))
def test_stream_job_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    job = getattr(live, name)
    kwargs = {"print_console": False} if name in ("live_sales_job", "stream_console_echo") else {}
    got = job(spark, data_dir, **kwargs).toPandas()
    want = run_reference(data_dir, batch_sql.STREAM_ORACLE_SQL[name])
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, list(got.columns), JSON_COLUMNS)
