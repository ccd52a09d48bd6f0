import datetime as dt
from decimal import Decimal

import pytest

from martforge.plans import purchase_loads
from martforge.plans.purchase_loads import MEMBER_PURCHASE_LOADS_SQL, member_purchase_loads
from martforge.sources.tables import SCHEMAS
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_match_sql(spark, data_dir, folder):
    assert assert_same(member_purchase_loads(spark, f"{data_dir}/{folder}"), MEMBER_PURCHASE_LOADS_SQL, f"{data_dir}/{folder}") > 0


def test_loading_again_and_after_a_stop(spark, tmp_path, monkeypatch):
    """Purchases made up for the test; the second load stops before it is logged and runs again."""
    members = spark.createDataFrame([(1,)], "id long")
    batch = lambda month, *ids: spark.createDataFrame(
        [(i, "pen", Decimal(2), 1, 1, dt.datetime(2024, month, 5)) for i in ids], SCHEMAS["member_purchases"])
    store, january, february = str(tmp_path / "store"), dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    purchase_loads.load_month(spark, store, january, batch(1, 1, 2, 2), members)
    later = batch(2, 2, 3, 4)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            purchase_loads.load_month(spark, store, february, later, members)
    purchase_loads.load_month(spark, store, february, later, members)
    purchase_loads.load_month(spark, store, january, batch(1, 1, 2, 2), members)
    log = spark.read.parquet(f"{store}/log").orderBy("stored_total", "load_month").collect()
    assert [tuple(r) for r in log] == [(january, 3, 2, 1, 0, 2), (january, 3, 0, 3, 0, 4), (february, 3, 2, 1, 0, 4)]
    assert sorted(r["id"] for r in spark.read.parquet(f"{store}/purchases").collect()) == [1, 2, 3, 4]
