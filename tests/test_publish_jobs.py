"""Publishing jobs against reference SQL, and what they write."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import changes
from cartwheel.plans import metric_jobs, publish_jobs
from cartwheel.plans import warehouse as wh
from cartwheel.session import new_run_dir
from cartwheel.sources.layers import read_detail
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (publish_jobs.gated_detail_load, publish_jobs.GATED_DETAIL_LOAD_SQL),
    (publish_jobs.compare_detail_jobs, publish_jobs.COMPARE_DETAIL_JOBS_SQL),
    (publish_jobs.serving_changes, changes.SERVING_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), oracle_rows(source, sql))


def test_accepted_and_held_rows_are_the_detail(spark, sf001):
    target = new_run_dir(spark, "gated")
    held = publish_jobs.gated_detail_load(spark, sf001, target)
    accepted, d = read_detail(spark, f"{target}/detail"), wh.detail(spark, sf001)
    both = accepted.unionByName(held.drop("reasons"))
    assert both.exceptAll(d).isEmpty() and d.exceptAll(both).isEmpty()
    values = {r.check: r.value for r in metric_jobs.detail_quality_gates(spark, sf001).collect()}
    named = {r.reason: r["count"] for r in held.select(F.explode(F.split("reasons", ",")).alias("reason")).groupBy("reason").count().collect()}
    assert named and all(values[name] == n for name, n in named.items())


def test_compared_rows_meet_in_order_of_time(spark, sf001):
    d = wh.detail(spark, sf001)
    compared = changes.compare_details(d, d)
    assert compared._jdf.queryExecution().executedPlan().toString().count("rangepartitioning(event_time") == 1
    assert all(r.file_rows == r.warehouse_rows == r.matched_rows for r in compared.collect())


def test_changes_turn_the_earlier_mart_into_the_later_one(spark):
    schema = "id long, value double"
    before = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, float("nan"))], schema)
    after = spark.createDataFrame([(1, 1.0), (2, 2.0), (4, float("nan")), (5, None)], schema)
    got = changes.changed_rows(before, after, F.col("id")).collect()
    assert sorted((r.rowkey, r.change, r.row and tuple(r.row)) for r in got) == [(2, "changed", (2, 2.0)), (3, "gone", None), (5, "new", (5, None))]
