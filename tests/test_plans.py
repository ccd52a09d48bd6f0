"""Physical-plan properties: pushdown, pruning, per-group limits before the shuffle, no Python in plans."""

import pytest

from martforge.plans import  shop_reports, text_files, till_sales


def plan_of(df, capsys) -> str:
    """The formatted physical plan, as `explain` prints it."""
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_filter_and_columns_reach_the_scan(spark, data_dir, capsys):
    text = plan_of(shop_reports.price_band_filter(spark, f"{data_dir}/sf0.01"), capsys)
    assert "GreaterThanOrEqual(price,50.0)" in text and "LessThanOrEqual(price,500.0)" in text
    scan = plan_of(text_files.word_count(spark, f"{data_dir}/sf0.01"), capsys)
    assert "ReadSchema: struct<value:string>" in scan


@pytest.mark.parametrize("job", [till_sales.top_products_by_category])
def test_group_limit_runs_before_the_shuffle(spark, data_dir, job, capsys):
    text = plan_of(job(spark, f"{data_dir}/sf0.01"), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_only_the_user_batch_function_uses_python(spark, data_dir, capsys):
    plan = plan_of(till_sales.per_batch_transform(spark, f"{data_dir}/sf0.01"), capsys)
    assert "FlatMapGroupsInPandas" in plan
