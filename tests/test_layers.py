"""Layers at fixed places, faithful file copies, and jobs over empty input; all data is made up."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import metrics, profiling
from cartwheel.plans import customer_jobs, funnel_jobs, metric_jobs, profile_jobs, storage_jobs
from cartwheel.plans import warehouse as wh
from cartwheel.schemas import RAW_LAYER_SCHEMA
from cartwheel.sources.landing import land_files
from cartwheel.sources.layers import export_csv, read_serving
from cartwheel.sources.raw import file_line_counts


def write_events(spark, folder, rows):
    spark.createDataFrame(rows, RAW_LAYER_SCHEMA).write.mode("overwrite").parquet(f"{folder}/shop_events.parquet")


def event(k, kind="view"):
    return (f"2023-10-0{k} 10:00:00 UTC", kind, k, k, "a.b", "brand", 5.0, k, f"s{k}", "2023-10")


def test_changed_input_replaces_the_mart(spark, tmp_path):
    folder = str(tmp_path)
    write_events(spark, folder, [event(1)])
    assert funnel_jobs.funnel_mart(spark, folder).where("dimension = 'global'").collect()[0].user_count == 1
    path = wh.layer_path(spark, folder, "marts/funnel_stats")
    write_events(spark, folder, [event(1), event(2)])
    assert funnel_jobs.funnel_mart(spark, folder).where("dimension = 'global'").collect()[0].user_count == 2
    assert spark.read.parquet(path).where("dimension = 'global'").collect()[0].user_count == 2


def test_half_written_layer_is_replaced(spark, tmp_path):
    folder = str(tmp_path)
    write_events(spark, folder, [event(k) for k in range(1, 6)])
    path = wh.layer_path(spark, folder, "detail")
    # What a run that was stopped may leave: some rows and no success marker.
    spark.createDataFrame([(1,)], "product_id long").write.parquet(f"{path}/dt=2023-10-01")
    os.remove(f"{path}/dt=2023-10-01/_SUCCESS")
    assert wh.detail(spark, folder).count() == 5


@pytest.mark.parametrize("job, rows", [
    (profile_jobs.eda_profile, 1), (profile_jobs.quality_audit, 1),
    (funnel_jobs.funnel_stats_mart, 0), (customer_jobs.retention_mart, 0),
    (profile_jobs.sample_rows, 0), (metric_jobs.ordered_funnel, 6), (storage_jobs.warehouse_detail_job, 0),
])
def test_jobs_take_empty_input(spark, tmp_path, job, rows):
    write_events(spark, str(tmp_path), [])
    assert job(spark, str(tmp_path)).count() == rows


def test_landing_keeps_every_value(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/2023-Oct.csv").write_text('a,b,c\n"x ""y"" z","",\n back\\slash ,1,"p,q"\n')
    plan = spark.createDataFrame([("2023-Oct.csv", "2023-10", "land", 1)], "file_name string, dt_month string, action string, file_size long")
    assert land_files(spark, plan, f"{tmp_path}/in", f"{tmp_path}/raw", f"{tmp_path}/manifest") == 1
    text = "".join(p.read_text() for p in (tmp_path / "raw/dt_month=2023-10").glob("part-*"))
    assert text == 'a,b,c\n"x ""y"" z","",\n back\\slash ,1,"p,q"\n'


def test_serving_files_tell_empty_from_null(spark, tmp_path):
    rows = spark.createDataFrame([("", 1), (None, 2), ("x", 3)], "brand string, n int")
    export_csv(rows, f"{tmp_path}/out")
    assert sorted(map(tuple, read_serving(spark, f"{tmp_path}/out", rows.schema).collect()), key=lambda r: r[1]) == [("", 1), (None, 2), ("x", 3)]


def test_files_of_one_name_are_counted_apart(spark, tmp_path):
    for month, lines in (("2023-10", 2), ("2023-11", 4)):
        (tmp_path / f"raw/month {month}").mkdir(parents=True)
        (tmp_path / f"raw/month {month}/data.csv").write_text("line\n" * lines)
    got = [r.lines for r in file_line_counts(spark, f"{tmp_path}/raw").collect()]
    assert sorted(got) == [2, 4, 6]


def test_sample_depends_on_rows_alone(spark):
    rows = spark.range(400).select((F.col("id") % 100).alias("a"), F.lit(None).cast("string").alias("b"))
    one, other = (sorted(map(tuple, profiling.sample_rows(r, 50, 7).collect())) for r in (rows, rows.repartition(7, "a")))
    assert one == other and len(one) == 50
    assert profiling.sample_rows(rows, 1000, 7).count() == 400


def test_busy_user_is_spread_in_the_ordered_funnel(spark):
    kinds = F.element_at(F.array(F.lit("view"), F.lit("cart"), F.lit("purchase")), (F.col("id") % 3 + 1).cast("int"))
    rows = spark.range(3000).select(
        F.when(F.col("id") < 1500, 0).otherwise(F.col("id")).alias("user_id"), F.lit("s").alias("user_session"),
        kinds.alias("event_type"), F.timestamp_seconds("id").alias("event_time"),
    )
    got = {(r.basis, r.stage): r.units for r in metrics.ordered_funnel(rows).collect()}
    assert got["user", "view"] == 501 and got["user", "cart"] == got["user", "purchase"] == 1 == got["session", "purchase"]


def test_ordered_funnel_follows_units_over_days(spark, tmp_path):
    """Against a plain walk through each user's events, with equal times and several days."""
    r = random.Random(5)
    start = dt.datetime(2023, 10, 1)
    rows = [(r.randrange(40), r.choice(["view", "cart", "purchase", "VIEW", None]), start + dt.timedelta(hours=9 * r.randrange(12))) for _ in range(160)]
    spark.createDataFrame(rows, "user_id long, event_type string, event_time timestamp").withColumn("user_session", F.col("user_id").cast("string")).write.parquet(f"{tmp_path}/rows")
    reached = {}
    order = ["view", "cart", "purchase"]
    for user, kind, _ in sorted((x for x in rows if x[1] in order), key=lambda x: (x[2], order.index(x[1]))):
        at = reached.get(user, 0)
        reached[user] = at + (at < 3 and kind == order[at])
    funnel = metrics.ordered_funnel(spark.read.parquet(f"{tmp_path}/rows"))
    assert funnel._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    got = {(x.basis, x.stage): x.units for x in funnel.collect()}
    assert got == {(basis, s): sum(v > k for v in reached.values()) for basis in ("user", "session") for k, s in enumerate(order)}


def test_sampling_shuffles_hashes_not_rows(spark, sf0001):
    plan = profiling.sample_rows(spark.read.parquet(f"{sf0001}/shop_events.parquet"), 10, 7)._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not any("event_time" in line.split("ENSURE")[0] for line in keys)


def test_second_export_skips_what_exists(spark, sf0001, tmp_path):
    first, second = (storage_jobs.export_serving_csv(spark, sf0001, target=f"{tmp_path}/out").collect() for _ in range(2))
    assert {r.status for r in first} == {"written"} and {r.status for r in second} == {"skipped_exists"}
