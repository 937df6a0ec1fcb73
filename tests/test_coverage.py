"""Coverage per dataset and year follows the ledger's versions."""

import random
from datetime import datetime, timedelta

from archspark.operators.coverage import coverage_changes
from archspark.plans.coverage import update_coverage
from conftest import rows

LOG = "change_id long, version int, row_id long, removed boolean, filesize long, start timestamp_ntz, dataid string, year int, status int"
NOTHING = (0, 0, None, None)


def made_up_log(versions):
    """Rows that come, go, return, lose their size or start and change their dataset at random."""
    pick = random.Random(4)
    log = []
    for version in range(1, versions + 1):
        for row in range(40):
            if version == 1 or pick.random() < 0.1:
                for _ in range(pick.choice((1, 1, 2))):
                    start = None if pick.random() < 0.1 else datetime(2020, 1, 1) + timedelta(days=pick.randrange(30))
                    log.append((len(log), version, row, pick.random() < 0.3, pick.choice((None, 1, 5)), start,
                                pick.choice(("A", "B", None)), pick.choice((0, 2020, 2021)), pick.choice((0, 0, 0, 1))))
    return log


def expected(log, versions):
    """The same by going through the whole ledger at every version."""
    changes, before = [], {}
    for version in range(1, versions + 1):
        ledger = {row[2]: row for row in log if row[1] <= version}
        groups = {}
        for _, _, _, removed, size, start, dataid, year, status in ledger.values():
            if not removed and status == 0 and start and year > 0:
                groups.setdefault((dataid, year), []).append((size, start))
        now = {}
        for pair, files in groups.items():
            sizes, starts = [s for s, _ in files if s is not None], [t for _, t in files]
            now[pair] = (len(files), sum(sizes) if sizes else None, min(starts), max(starts))
        changes += [(version, *pair, *now.get(pair, NOTHING)) for pair in now.keys() | before.keys()
                    if now.get(pair, NOTHING) != before.get(pair, NOTHING)]
        before = now
    return sorted(changes, key=repr)


def test_changes_equal_a_full_count_at_every_version(spark):
    log = made_up_log(21)
    assert rows(coverage_changes(spark.createDataFrame(log, LOG))) == expected(log, 21)


def test_later_versions_continue_from_the_store(spark, tmp_path):
    log, found = made_up_log(9), []
    for newest in (4, 5, 5, 9):
        found += rows(update_coverage(spark.createDataFrame([r for r in log if r[1] <= newest], LOG), str(tmp_path)))
    assert sorted(found, key=repr) == expected(log, 9)


def test_empty_log(spark):
    assert rows(coverage_changes(spark.createDataFrame([], LOG))) == []
