import pytest

from martforge.plans.product_channels import PRODUCT_CHANNEL_SALES_SQL, product_channel_sales
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_channels_match_sql(spark, data_dir, folder):
    assert assert_same(product_channel_sales(spark, f"{data_dir}/{folder}"), PRODUCT_CHANNEL_SALES_SQL, f"{data_dir}/{folder}") > 0
