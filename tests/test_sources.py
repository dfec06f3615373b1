"""Raw CSV reads, file line counts, folder listings and the landing of monthly files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA
from cartwheel.session import new_run_dir
from cartwheel.sources import catalog, landing
from cartwheel.sources.layers import SERVING_CSV_OPTIONS, _hadoop_fs, write_marker
from cartwheel.sources.raw import file_line_counts, read_raw_csv

# Made-up raw events, including an empty brand, a NULL session and an unparsable time.
ROWS = [
    ("2019-10-01 00:00:01 UTC", "view", 1, 10, "a.b_c", "x", 1.5, 7, "s1"),
    ("2019-10-01 00:00:02 UTC", "cart", 2, 10, None, "", 0.0, 7, None),
    ("bad", "purchase", 3, 11, "a.b", None, None, 8, "s2"),
]


def _write_csv(spark, rows, path):
    spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.mode("overwrite").options(
        **SERVING_CSV_OPTIONS
    ).csv(path)


def _write_single_csv(spark, rows, scratch, target):
    """Write rows as one headered CSV file at `target` (through a scratch folder)."""
    _write_csv(spark, rows, scratch)
    fs, folder = _hadoop_fs(spark, scratch)
    part = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")][0]
    _, dst = _hadoop_fs(spark, target)
    fs.mkdirs(dst.getParent())
    fs.rename(part, dst)


def test_raw_csv_round_trip(spark):
    path = new_run_dir(spark, "raw_csv_test")
    _write_csv(spark, ROWS, f"{path}/dt_month=2019-10")
    got = read_raw_csv(spark, path)
    assert "dt_month" in got.columns
    back = sorted((tuple(r[c] for c in EVENT_COLUMNS) for r in got.collect()), key=repr)
    assert back == sorted(map(tuple, ROWS), key=repr)


def test_file_line_counts(spark):
    path = new_run_dir(spark, "line_count_test")
    _write_csv(spark, ROWS, f"{path}/a")
    _write_csv(spark, ROWS[:1], f"{path}/b")
    got = {r.file: r.lines for r in file_line_counts(spark, path + "/*/*.csv").collect()}
    assert sorted(v for k, v in got.items() if k is not None) == [2, 4]
    assert got[None] == 6


def test_landing_plan_and_idempotent_landing(spark):
    run = new_run_dir(spark, "landing_test")
    inbox_dir, raw_dir, manifest_dir = f"{run}/inbox", f"{run}/raw", f"{run}/manifest"
    known = {"2019-Oct.csv": "2019-10"}
    # Made-up incoming files: one monthly export and two files that are not data.
    _write_single_csv(spark, ROWS, f"{run}/export", f"{inbox_dir}/2019-Oct.csv")
    for name in ["notes.csv", "README.md"]:
        write_marker(spark, f"{inbox_dir}/{name}", {"file": name})
    listing = landing.list_files(spark, inbox_dir)
    assert sorted(r.file_name for r in listing.collect()) == ["2019-Oct.csv", "README.md", "notes.csv"]
    empty = spark.createDataFrame([], "dt_month string, file_name string, file_size bigint, landed_at timestamp")
    plan = landing.landing_plan(listing, empty, known)
    actions = {r.file_name: r.action for r in plan.collect()}
    assert actions == {"2019-Oct.csv": "land", "notes.csv": "skip_unknown"}
    assert landing.land_files(spark, plan, inbox_dir, raw_dir, manifest_dir) == 1
    again = landing.landing_plan(listing, landing.read_manifest(spark, manifest_dir), known)
    assert {r.action for r in again.collect()} == {"skip_landed", "skip_unknown"}
    assert landing.land_files(spark, again, inbox_dir, raw_dir, manifest_dir) == 0
    landed = read_raw_csv(spark, raw_dir)
    assert {r.dt_month for r in landed.select("dt_month").distinct().collect()} == {"2019-10"}
    assert landed.count() == len(ROWS)


def test_size_rule_for_landed_months(spark):
    inbox = spark.createDataFrame(
        [("2019-Oct.csv", 5000, dt.datetime(2020, 1, 1)), ("2019-Nov.csv", 9000, dt.datetime(2020, 1, 1))],
        "file_name string, file_size bigint, modified_at timestamp",
    )
    landed = spark.createDataFrame(
        [("2019-10", "data.csv", 4000, dt.datetime(2019, 11, 1)), ("2019-11", "data.csv", 7000, dt.datetime(2019, 12, 1))],
        "dt_month string, file_name string, file_size bigint, landed_at timestamp",
    )
    known = {"2019-Oct.csv": "2019-10", "2019-Nov.csv": "2019-11"}
    got = {r.file_name: r.action for r in landing.landing_plan(inbox, landed, known).collect()}
    assert got == {"2019-Oct.csv": "skip_landed", "2019-Nov.csv": "land"}


def test_catalog_tables_and_month_pruning(spark):
    run = new_run_dir(spark, "catalog_test")
    db = "cartwheel_catalog_test"
    catalog.create_layer_tables(spark, db, run, raw_format="csv")
    _write_csv(spark, ROWS, f"{run}/raw_events/dt_month=2019-10")
    _write_csv(spark, ROWS[:1], f"{run}/raw_events/dt_month=2019-11")
    parts = {r[0] for r in catalog.recover_partitions(spark, f"{db}.raw_events").collect()}
    assert parts == {"dt_month=2019-10", "dt_month=2019-11"}
    oct_rows = catalog.read_table(spark, f"{db}.raw_events", ["2019-10"])
    assert oct_rows.count() == 3
    plan = oct_rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2019-10" in plan
    assert spark.table(f"{db}.raw_events").where(F.col("dt_month") == "2019-11").count() == 1
