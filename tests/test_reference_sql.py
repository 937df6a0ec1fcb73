"""Jobs return the rows of the SQL that stands beside them."""

import glob
import os

import duckdb
import pytest

from archspark.jobs import indexes, ledger, stations

CASES = [
    (indexes.find_files, indexes.FIND_FILES_SQL),
    (ledger.ledger_history, ledger.LEDGER_HISTORY_SQL),
    (ledger.coverage_updates, ledger.COVERAGE_UPDATES_SQL),
    (ledger.checksum_mismatch, ledger.CHECKSUM_MISMATCH_SQL),
    (ledger.joint_coverage, ledger.JOINT_COVERAGE_SQL),
    (stations.electrojet_index, stations.ELECTROJET_INDEX_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_job_equals_sql(spark, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    found = job(spark, root)
    wanted = con.execute(sql)
    assert found.columns == [c[0] for c in wanted.description]
    found = sorted(map(tuple, found.collect()), key=repr)
    assert found and found == sorted(wanted.fetchall(), key=repr)
