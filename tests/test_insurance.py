import numpy as np
import pytest

from martforge.plans import insurance as ins
from tests.oracle import assert_same

CASES = [
    (ins.insurance_cleaning_report, ins.INSURANCE_CLEANING_REPORT_SQL),
    (ins.insurance_cohort_report, ins.INSURANCE_COHORT_REPORT_SQL),
    (ins.smoker_premium_uplift, ins.SMOKER_PREMIUM_UPLIFT_SQL),
    (ins.regional_charge_spread, ins.REGIONAL_CHARGE_SPREAD_SQL),
    (ins.insurance_range_checks, ins.INSURANCE_RANGE_CHECKS_SQL),
    (ins.table_profile, ins.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, job, sql):
    src = f"{data_dir}/{folder}"
    assert_same(job(spark, src), sql, src)


def test_region_rows_ordered_by_mean(spark, data_dir):
    rows = ins.cohort_report_of(ins.clean_holders(spark.read.parquet(f"{data_dir}/sf0.01/policyholders.parquet"))).collect()
    dims = [r.dimension for r in rows]
    assert dims == sorted(dims, key=lambda d: d != "smoker")
    means = [r.charges_mean for r in rows if r.dimension == "region"]
    assert means == sorted(means, reverse=True)


def test_empty_and_missing_cohorts(spark):
    empty = spark.createDataFrame([], "age int, bmi double, children int, smoker string, region string, charges double")
    spread = ins.regional_spread_of(empty).first()
    assert all(v is None for v in spread)
    only_yes = spark.createDataFrame([(30, 20.0, 0, "yes", "north", 10.0)], empty.schema)
    up = ins.smoker_uplift_of(only_yes).first()
    assert (up.smoker_count, up.non_smoker_count, up.non_smoker_mean, up.premium_increase_pct) == (1, 0, None, None)
    report = ins.cleaning_report_of(empty).first()
    assert report.rows_before == 0 and report.retention_pct is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_charges_model_beats_linear_bound(spark, data_dir, folder):
    out = ins.charges_model(spark, f"{data_dir}/{folder}").toPandas()
    assert len(out) == ins.training_rows(spark.read.parquet(f"{data_dir}/{folder}/policyholders.parquet")).count()
    x = np.column_stack([
        np.ones(len(out)), out["age"], out["bmi"], out["children"], (out["smoker"] == "yes").astype(float),
        *[(out["region"] == r).astype(float) for r in ins.REGIONS[1:]],
    ])
    beta, *_ = np.linalg.lstsq(x, out["charges"].to_numpy(), rcond=None)
    base = np.sqrt(np.mean((x @ beta - out["charges"]) ** 2))
    ours = np.sqrt(np.mean((out["predicted_charges"] - out["charges"]) ** 2))
    assert ours <= 1.02 * base
