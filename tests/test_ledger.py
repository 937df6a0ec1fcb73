"""Reconciliation table, the seven-step listing scenario and ledger bookkeeping."""

from datetime import datetime

from archspark.operators import ledger as led
from conftest import rows

LEDGER = "fullname string, filesize bigint, filename string, start timestamp_ntz, dataid string, " \
         "base string, year int, status int"


def entry(name, size, status, dataid="D"):
    return (name, size, name.rsplit("/", 1)[-1], datetime(2020, 1, 1), dataid, "b", 2020, status)


def test_reconcile_table(spark):
    prior = spark.createDataFrame([
        entry("p/held_same", 1, 0), entry("p/held_mod", 1, 0), entry("p/held_gone", 1, 0),
        entry("p/pending_gone", 1, 1), entry("p/pending_listed", 1, 1), entry("p/todel_listed", 1, -1),
        entry("p/deleted", 1, -2), entry("p/resized", 1, 0),
    ], LEDGER)
    incoming = spark.createDataFrame([
        entry("p/held_same", 1, 2, "NEW"), entry("p/held_mod", 1, 3, "NEW"),
        entry("p/pending_listed", 1, 2, "NEW"), entry("p/todel_listed", 1, 2, "NEW"),
        entry("p/deleted", 1, 2, "NEW"), entry("p/new", 1, 3, "NEW"), entry("p/new", 1, 2, "NEW"),
        entry("p/resized", 2, 2, "NEW"),
    ], LEDGER)
    got = rows(led.reconcile(prior, incoming), "fullname", "filesize", "status", "dataid")
    assert got == sorted([
        ("p/held_same", 1, 0, "D"), ("p/held_mod", 1, 1, "NEW"), ("p/held_gone", 1, -1, "D"),
        ("p/pending_listed", 1, 1, "NEW"), ("p/todel_listed", 1, 0, "D"),
        ("p/deleted", 1, -2, "D"), ("p/deleted", 1, 1, "NEW"), ("p/new", 1, 1, "NEW"),
        ("p/resized", 1, -1, "D"), ("p/resized", 2, 1, "NEW"),
    ], key=repr)


def test_reconcile_twice_changes_nothing(spark):
    prior = spark.createDataFrame([entry("p/a", 1, 0), entry("p/b", 2, -1), entry("p/c", 3, -2)], LEDGER)
    incoming = spark.createDataFrame([entry("p/a", 1, 2), entry("p/b", 2, 2)], LEDGER)
    once = led.reconcile(prior, incoming)
    twice = led.reconcile(once, incoming)
    assert rows(once) == rows(twice)


def test_seven_step_scenario(spark):
    """Successive listings of id ranges; pending rows are marked copied before each step."""
    steps = [((0, 100), (0, 0, 100)), ((170, 200), (100, 0, 30)), ((0, 100), (30, 100, 0)),
             ((0, 140), (30, 100, 40)), ((0, 200), (0, 170, 30)), ((170, 200), (170, 30, 0)),
             ((0, 100), (100, 100, 0))]
    ledger = spark.createDataFrame([], LEDGER)
    for (lo, hi), (to_delete, held, pending) in steps:
        copied = ledger.filter("status = 1").select("fullname")
        ledger = led.apply_results(ledger, copied=copied)
        incoming = spark.createDataFrame([entry(f"p/f{i}", 1, 2) for i in range(lo, hi)], LEDGER)
        # The test ledger is tiny; rebuilding it from rows keeps each step's plan short.
        nxt = led.reconcile(ledger, incoming).select(*[f.split()[0] for f in LEDGER.split(", ")])
        ledger = spark.createDataFrame(nxt.collect(), LEDGER)
        counts = {r.status: r.files for r in led.status_summary(ledger).collect()}
        assert (counts.get(-1, 0), counts.get(0, 0), counts.get(1, 0)) == (to_delete, held, pending)


def test_flag_modified_cuts_to_the_minute(spark):
    df = spark.createDataFrame([
        (1, datetime(2024, 9, 15, 0, 0, 59, 500000)), (2, datetime(2024, 9, 15, 0, 1)), (3, None)],
        "line_id bigint, mtime timestamp_ntz")
    got = rows(led.flag_modified(df, datetime(2024, 9, 15)), "line_id", "status")
    assert got == [(1, 2), (2, 3), (3, 2)]
    assert rows(led.flag_modified(df, None), "status") == [(2,), (2,), (2,)]


def test_apply_results_and_duplicates(spark):
    ledger = spark.createDataFrame([entry("p/a", 1, 1), entry("p/a", 1, -1), entry("p/b", 1, -1),
                                    entry("p/c", 1, 1), entry("p/c", 1, 1)], LEDGER)
    copied = spark.createDataFrame([("p/a",)], "fullname string")
    deleted = spark.createDataFrame([("p/b",)], "fullname string")
    got = rows(led.apply_results(ledger, copied=copied, deleted=deleted), "fullname", "status")
    assert got == sorted([("p/a", 0), ("p/a", -2), ("p/b", -2), ("p/c", 1), ("p/c", 1)], key=repr)
    dups = led.duplicate_entries(ledger)
    assert rows(dups, "fullname", "n") == [("p/a", 2), ("p/a", 2), ("p/c", 2), ("p/c", 2)]


def test_dirty_partitions(spark):
    ledger = spark.createDataFrame([entry("p/a", 1, 1), entry("p/b", 1, 0, "E"), entry("p/c", 1, -2, "F")],
                                   LEDGER)
    assert rows(led.dirty_partitions(ledger)) == [("D", 2020)]
    assert len(rows(led.dirty_partitions(ledger, statuses=(0,)))) == 3
