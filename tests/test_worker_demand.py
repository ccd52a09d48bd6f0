import datetime as dt

import pytest

from martforge.plans.worker_demand import WORKER_DEMAND_SQL, worker_demand, worker_demand_of
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_matches_sql(spark, data_dir, folder):
    assert assert_same(worker_demand(spark, f"{data_dir}/{folder}"), WORKER_DEMAND_SQL, f"{data_dir}/{folder}") > 0


def test_touching_and_long_runs(spark):
    """Runs made up for the test: two that touch on the hour, one over three hours, one never started, one ending before it starts."""
    at = lambda h, m=0: dt.datetime(2024, 5, 1, h, m)
    rows = [
        (at(0, 30), at(0, 30), at(1)), (at(1), at(1), at(1, 15)), (at(4, 50), at(5, 10), at(8)),
        (at(9), None, None), (at(12), at(11), at(10)),
    ]
    found = worker_demand_of(spark.createDataFrame(rows, "queued_at timestamp, start_date timestamp, end_date timestamp")).collect()
    assert sorted((r["hour_start"].hour, *r[1:]) for r in found) == [
        (0, 1, 0, 1800.0), (1, 1, 0, 900.0), (4, 0, 1, 0.0), (5, 1, 1, 3000.0), (6, 1, 0, 3600.0), (7, 1, 0, 3600.0)]
