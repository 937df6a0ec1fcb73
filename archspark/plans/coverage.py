"""Keeps the coverage of datasets and years stored, and continues from it when the ledger moves on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from archspark.operators.common import latest_by
from archspark.operators.coverage import COVERAGE, coverage_changes
from archspark.session import materialize
from archspark.sinks.writers import read_snapshot, write_snapshot


def update_coverage(log: DataFrame, store: str) -> DataFrame:
    """What the log's versions after those in ``store`` changed, from :func:`coverage_changes`.

    The store gets a new snapshot: the coverage of every dataset and year, with the version that changed it last.
    A run that breaks off leaves the store as it was.
    """
    known = read_snapshot(log.sparkSession, store)
    changes = materialize(coverage_changes(log, known))
    every = changes if known is None else known.unionByName(changes)
    write_snapshot(latest_by(every, ["dataid", "year"], [every.version], ["version", *COVERAGE]), store)
    return changes
