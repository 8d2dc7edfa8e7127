"""Check every job against its SQL or Python reference, on sample and edge-case data."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.by_hand import loads, reports, wire
from tests.support import assert_rows, run_sql, values
from tillhouse.feeds import FEEDS
from tillhouse.jobs import JOBS
from tillhouse.plans.runs import BACKFILL_RULES, DAILY_RULES, backfill_run, daily_run
from tillhouse.sinks.warehouse import Warehouse

JOBS_WITH_SQL = sorted(
    file.name.removesuffix(".sql")
    for file in files("tillhouse.reports.sql").iterdir()
    if file.name.endswith(".sql")
)
JOBS_WITH_REFERENCE = [name for name in JOBS if hasattr(reports, name)]
LOAD_JOBS = {
    f"load_{name}": feed for name, feed in FEEDS.items() if f"load_{name}" in JOBS
}
ORDERED_JOBS = {"product_count_by_category", "product_count_by_group"}
GENERATED_IDS = {
    "delivery_couriers": "id",
    "delivery_half_hour": "id",
    "delivery_loyalty": "id",
    "delivery_regions": "id",
    "employee_salaries": "id",
    "event_attributes": "attr_id",
    "order_cycle": "id",
}


@pytest.fixture(scope="module")
def started(request, spark):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    tests = request.session.items
    selected = [test.callspec.params for test in tests if "result" in test.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for params in selected:
            job, input_dir = params["job"], request.getfixturevalue(params["data_dir"])
            if (job, input_dir) not in futures:
                futures[job, input_dir] = pool.submit(JOBS[job], spark, input_dir)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, data_dir, job):
    return started[job, data_dir].result()


def assert_table(df, table_name, expected):
    assert expected
    id_column = GENERATED_IDS.get(table_name)
    assert_rows(df, expected, ignore=[id_column, "landed"])
    if id_column:
        assert len(set(values(df, id_column)) - {None}) == len(expected)


def expected_load_summary(data_dir, feed, run_kind):
    responses = [
        r for r in wire.landed(data_dir) if (r.feed, r.run_kind) == (feed, run_kind)
    ]
    return {
        "feed": feed,
        "responses": len(responses),
        "bad_responses": sum(bool(r.reason) for r in responses),
        "sites_fetched": len({r.site_id for r in responses if not r.reason}),
    }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_report_matches_sql_reference(result, data_dir, job):
    expected = run_sql(job, data_dir)
    assert expected
    assert_rows(result, expected, ordered=job in ORDERED_JOBS)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE)
def test_job_matches_python_reference(result, data_dir, job):
    assert_table(
        result, job.removeprefix("stream_"), list(getattr(reports, job)(data_dir))
    )


@pytest.mark.parametrize("job", ["stream_half_hour"])
def test_half_hour_stream_matches_batch_report(result, data_dir, job):
    assert_rows(result, run_sql("report_half_hour", data_dir))


@pytest.mark.parametrize(
    "job", [job for job, feed in LOAD_JOBS.items() if not feed.child_table]
)
def test_load(result, data_dir, job):
    name = LOAD_JOBS[job].name
    assert_table(result, name, loads.expected_after_load(data_dir, name))


@pytest.mark.parametrize(
    "job", [job for job, feed in LOAD_JOBS.items() if feed.child_table]
)
def test_load_with_child_table(result, data_dir, job):
    feed = LOAD_JOBS[job]
    children = loads.expected_after_load(data_dir, feed.child_table.name)
    children_by_key = wire.groups(children, *feed.key)
    childless_parents = [
        defaultdict(lambda: None, parent, attr_position=0, line_position=0)
        for key, (parent,) in wire.groups(
            loads.expected_after_load(data_dir, feed.name), *feed.key
        ).items()
        if key not in children_by_key
    ]
    assert children and childless_parents
    assert_rows(result, children + childless_parents, ignore=["attr_id"])


@pytest.mark.parametrize("job", [f"backfill_{feed.name}" for feed in BACKFILL_RULES])
def test_backfill(result, data_dir, job):
    name = job.removeprefix("backfill_")
    assert_table(result, name, loads.expected_after_backfill(data_dir, name))


def test_daily_run_and_backfill_are_idempotent_in_shared_warehouse(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    daily = {
        table: loads.expected_after_load(odd_dir, table.name)
        for feed in DAILY_RULES
        for table in feed.tables
    }
    backfill = {
        feed.table: loads.expected_after_backfill(odd_dir, feed.name)
        for feed in BACKFILL_RULES
    }
    assert (len(daily), len(backfill)) == (29, 10)

    for run, run_kind, tables in [
        (daily_run, "daily", daily),
        (backfill_run, "backfill", backfill),
    ]:
        summary = [
            expected_load_summary(odd_dir, table.group, run_kind)
            | {"table_name": table.name, "table_rows": len(rows)}
            for table, rows in tables.items()
        ]
        for _ in range(2):
            assert_rows(run(spark, odd_dir, str(tmp_path)), summary)
            for table, rows in tables.items():
                assert_table(warehouse.read(table), table.name, rows)
