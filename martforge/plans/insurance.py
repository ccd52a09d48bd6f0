"""Insurance cohorts: profile and clean policyholder records, report charge statistics per smoker cohort
and region, the smoker premium and regional spread, plausibility checks, an executive summary and a
charges model."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import pct_change, pct_share
from martforge.operators.quality import incomplete, profile_table, rule_counts, row_count_gate
from martforge.sources.files import run_concurrently, write_csv, write_text_report
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder

log = logging.getLogger(__name__)

COLUMNS = ["age", "bmi", "children", "smoker", "region", "charges"]
REGIONS = ["northeast", "northwest", "southeast", "southwest"]  # the four regions a model accepts
HEAVY_ABOVE = 10000
EXACT = "decimal(30,10)"


def _holders(spark, source_dir):
    return read_table(spark, source_dir, "policyholders")


def clean_holders(holders: DataFrame) -> DataFrame:
    """Rows with no NULL and no NaN in any column; repeats and out-of-range values stay."""
    return holders.filter(~incomplete(holders, COLUMNS))


def _mean2(c: str) -> Column:
    """Mean rounded half up to 2 decimals, computed exactly on decimals."""
    return F.round(F.avg(F.col(c).cast(EXACT)), 2).cast("double")


def cohort_stats(clean: DataFrame, dimension: str, with_children: bool) -> DataFrame:
    """Charge, age and BMI statistics per value of one dimension, rounded half up to cents."""
    return clean.groupBy(F.col(dimension).alias("cohort")).agg(
        F.count(F.lit(1)).alias("charges_count"),
        _mean2("charges").alias("charges_mean"),
        F.round(F.stddev_samp("charges"), 2).alias("charges_std"),
        F.round(F.min("charges"), 2).alias("charges_min"),
        F.round(F.max("charges"), 2).alias("charges_max"),
        _mean2("age").alias("age_mean"),
        _mean2("bmi").alias("bmi_mean"),
        (_mean2("children") if with_children else F.lit(None).cast("double")).alias("children_mean"),
    ).select(F.lit(dimension).alias("dimension"), "*")


def cohort_report_of(clean: DataFrame) -> DataFrame:
    """Smoker cohorts (as stored), then regions by mean charge descending."""
    return order_report(cohort_stats(clean, "smoker", False).unionByName(cohort_stats(clean, "region", True)))


def order_report(report: DataFrame) -> DataFrame:
    """Smoker rows first, then region rows by mean charge, highest first."""
    is_region = F.col("dimension") == "region"
    return report.orderBy(is_region, F.when(is_region, -F.col("charges_mean")), "cohort")


def cleaning_report_of(holders: DataFrame) -> DataFrame:
    """Rows before and after dropping incomplete records, retention in percent, and means of the kept rows."""
    missing = incomplete(holders, COLUMNS)

    def kept(c: str):
        return F.avg(F.when(~missing, F.col(c)))

    return holders.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(missing).alias("incomplete_rows"),
        kept("age").alias("mean_age"),
        kept("bmi").alias("mean_bmi"),
        kept("charges").alias("mean_charges"),
    ).select(
        "rows_before", "incomplete_rows",
        (F.col("rows_before") - F.col("incomplete_rows")).alias("rows_kept"),
        F.col("incomplete_rows").alias("rows_removed"),
        pct_share(F.col("rows_before") - F.col("incomplete_rows"), F.col("rows_before")).cast("double").alias("retention_pct"),
        F.col("mean_age").cast("double").alias("mean_age"), "mean_bmi", "mean_charges",
    )


def smoker_uplift_of(clean: DataFrame) -> DataFrame:
    """Cohort sizes, rounded mean charges of smokers ('yes') and non-smokers ('no'), and the premium in
    percent computed from the rounded means."""
    yes, no = F.col("smoker") == "yes", F.col("smoker") == "no"

    def mean(cond):
        return F.round(F.avg(F.when(cond, F.col("charges").cast(EXACT))), 2).cast("double")

    return clean.agg(
        F.count_if(yes).alias("smoker_count"), F.count_if(no).alias("non_smoker_count"),
        mean(yes).alias("smoker_mean"), mean(no).alias("non_smoker_mean"),
    ).withColumn("premium_increase_pct", pct_change("smoker_mean", "non_smoker_mean"))


def regional_spread_of(clean: DataFrame) -> DataFrame:
    """Highest and lowest region by rounded mean charge (ties: first, resp. last, alphabetically) and the
    gap in percent of the lowest."""
    means = clean.groupBy("region").agg(_mean2("charges").alias("m"))
    picked = means.agg(
        F.min(F.struct((-F.col("m")).alias("k"), F.col("region"), F.col("m"))).alias("hi"),
        F.max(F.struct((-F.col("m")).alias("k"), F.col("region"), F.col("m"))).alias("lo"),
    )
    return picked.select(
        F.col("hi.region").alias("highest_region"), F.col("hi.m").alias("highest_mean"),
        F.col("lo.region").alias("lowest_region"), F.col("lo.m").alias("lowest_mean"),
        pct_change("hi.m", "lo.m").alias("variation_pct"),
    )


def range_checks_of(clean: DataFrame) -> DataFrame:
    """Plausibility rules over cleaned records: negative age, BMI outside [10, 60], negative charges."""
    return rule_counts(clean, {
        "negative_age": F.col("age") < 0,
        "bmi_out_of_range": (F.col("bmi") < 10) | (F.col("bmi") > 60),
        "negative_charges": F.col("charges") < 0,
    })


def summary_lines(report: DataFrame, uplift: DataFrame, spread: DataFrame) -> DataFrame:
    """The executive summary as ordered text lines (one small result)."""
    u = uplift.select(F.format_string(
        "Smokers pay %s%% more on average (%s vs %s)",
        F.format_number(F.col("premium_increase_pct"), 2), F.format_number("smoker_mean", 2),
        F.format_number("non_smoker_mean", 2)).alias("line"), F.lit(1).alias("pos"))
    s = spread.select(F.format_string(
        "Highest region %s (%s), lowest %s (%s), spread %s%%", "highest_region",
        F.format_number("highest_mean", 2), "lowest_region", F.format_number("lowest_mean", 2),
        F.format_number("variation_pct", 2)).alias("line"), F.lit(2).alias("pos"))
    rows = report.select(F.format_string(
        "%-7s %-10s n=%d mean=%s", "dimension", "cohort", "charges_count", F.format_number("charges_mean", 2)
    ).alias("line"), F.lit(3).alias("pos"), "dimension", "charges_mean", "cohort")
    header = report.sparkSession.range(1).select(F.lit("INSURANCE EXECUTIVE SUMMARY").alias("line"), F.lit(0).alias("pos"))
    return (
        header.unionByName(u).unionByName(s)
        .unionByName(rows.select("line", "pos", F.struct("dimension", (-F.col("charges_mean")).alias("m"), "cohort").alias("o")),
                     allowMissingColumns=True)
        .orderBy("pos", "o")
        .select("line")
    )


def insurance_report_job(spark: SparkSession, holders: DataFrame, out: str) -> DataFrame:
    """Profile, clean, check, label, report and summarise; returns the published cohort table."""
    profile = profile_table(holders)
    cleaning = cleaning_report_of(holders).first()
    log.info("rows before %d, incomplete %d, kept %d (%.2f%%)", cleaning["rows_before"], cleaning["incomplete_rows"],
             cleaning["rows_kept"], cleaning["retention_pct"] or 0.0)
    label = row_count_gate({"policyholders": (holders, 0)}, HEAVY_ABOVE).first()["size_label"]
    log.info("policyholders is %s", label)
    holders.filter(~incomplete(holders, COLUMNS)).write.mode("overwrite").parquet(f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    for row in range_checks_of(clean).filter(~F.col("passed")).collect():
        log.warning("range check %s: %d rows", row["rule"], row["violating_rows"])
    report = cohort_report_of(clean)
    run_concurrently({
        "smoker": lambda: write_csv(report.filter(F.col("dimension") == "smoker"), f"{out}/smoker_stats"),
        "region": lambda: write_csv(report.filter(F.col("dimension") == "region"), f"{out}/region_stats"),
        "summary": lambda: write_text_report(
            summary_lines(report, smoker_uplift_of(clean), regional_spread_of(clean)), f"{out}/summary"
        ),
        "profile": lambda: profile.write.mode("overwrite").json(f"{out}/profile"),
    })
    smoker = spark.read.schema(_REPORT_SCHEMA).csv(f"{out}/smoker_stats", header=True)
    region = spark.read.schema(_REPORT_SCHEMA).csv(f"{out}/region_stats", header=True)
    return order_report(smoker.unionByName(region))


_REPORT_SCHEMA = (
    "dimension string, cohort string, charges_count bigint, charges_mean double, charges_std double, "
    "charges_min double, charges_max double, age_mean double, bmi_mean double, children_mean double"
)


def insurance_cohort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full insurance report job and return its smoker and region statistics."""
    return insurance_report_job(spark, _holders(spark, source_dir), run_folder(spark, "insurance_report"))


def insurance_cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many records the cleaning step keeps and removes, with overview means."""
    return cleaning_report_of(_holders(spark, source_dir))


def smoker_premium_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean charges of smokers against non-smokers and the premium in percent."""
    return smoker_uplift_of(clean_holders(_holders(spark, source_dir)))


def regional_charge_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most and least expensive regions by mean charge and the gap between them."""
    return regional_spread_of(clean_holders(_holders(spark, source_dir)))


def insurance_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the plausibility rules among cleaned records."""
    return range_checks_of(clean_holders(_holders(spark, source_dir)))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, type and missing values of every column of the raw insurance table."""
    return profile_table(_holders(spark, source_dir))


# ---- charges model ----------------------------------------------------------------------------------


def training_rows(holders: DataFrame) -> DataFrame:
    """Plausible, complete records: age 0-120, BMI 10-60, charges >= 0, smoker yes/no, a known region."""
    return clean_holders(holders).filter(
        F.col("age").between(0, 120) & F.col("bmi").between(10, 60) & (F.col("charges") >= 0)
        & F.col("smoker").isin("yes", "no") & F.col("region").isin(*REGIONS)
    )


def _features(df: DataFrame) -> DataFrame:
    """Main effects plus smoker interactions and a squared age; a superset of the plain linear model, so
    least squares can only fit better."""
    smoker = (F.col("smoker") == "yes").cast("double")
    return df.withColumns({
        "f_smoker": smoker,
        "f_age2": F.col("age").cast("double") ** 2,
        "f_smoker_bmi": smoker * F.col("bmi"),
        "f_smoker_age": smoker * F.col("age"),
    })


def fit_charges_model(train: DataFrame) -> PipelineModel:
    """Least squares (normal equations, aggregated across tasks) on one-hot regions and the features above."""
    stages = [
        StringIndexer(inputCol="region", outputCol="region_idx", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["region_idx"], outputCols=["region_vec"]),
        VectorAssembler(
            inputCols=["age", "bmi", "children", "f_smoker", "f_age2", "f_smoker_bmi", "f_smoker_age", "region_vec"],
            outputCol="features",
        ),
        LinearRegression(featuresCol="features", labelCol="charges", predictionCol="predicted_charges",
                         solver="normal", regParam=0.0),
    ]
    return Pipeline(stages=stages).fit(_features(train))


def score_charges(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predict charges for rows with the fitted (or a loaded) model."""
    return model.transform(_features(rows)).select(*COLUMNS, "predicted_charges")


def charges_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on the training rows, save the model for later scoring, and predict the training rows."""
    train = training_rows(_holders(spark, source_dir))
    if train.isEmpty():  # nothing to learn from, and nothing to predict
        return train.select(*COLUMNS, F.lit(None).cast("double").alias("predicted_charges"))
    model = fit_charges_model(train)
    path = run_folder(spark, "charges_model")
    model.write().overwrite().save(path)
    log.info("charges model saved to %s", path)
    return score_charges(PipelineModel.load(path), train)


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

_CLEAN = """(SELECT * FROM policyholders WHERE age IS NOT NULL AND bmi IS NOT NULL AND NOT isnan(bmi)
  AND children IS NOT NULL AND smoker IS NOT NULL AND region IS NOT NULL AND charges IS NOT NULL AND NOT isnan(charges))"""


def _duck_mean2(c: str) -> str:
    u = f"CAST(round(CAST({c} AS DECIMAL(30,10)) * 10000000000) AS HUGEINT)"
    return (f"CAST(sign(sum({u})) * ((2 * abs(sum({u})) + count({c}) * 100000000) // (2 * count({c}) * 100000000)) "
            f"AS DOUBLE) / 100")


INSURANCE_CLEANING_REPORT_SQL = f"""
SELECT count(*) AS rows_before, count(*) - (SELECT count(*) FROM {_CLEAN}) AS incomplete_rows,
       (SELECT count(*) FROM {_CLEAN}) AS rows_kept, count(*) - (SELECT count(*) FROM {_CLEAN}) AS rows_removed,
       CASE WHEN count(*) > 0 THEN (SELECT count(*) FROM {_CLEAN}) / count(*) * 100 END AS retention_pct,
       (SELECT avg(age) FROM {_CLEAN}) AS mean_age, (SELECT avg(bmi) FROM {_CLEAN}) AS mean_bmi,
       (SELECT avg(charges) FROM {_CLEAN}) AS mean_charges
FROM policyholders
"""

INSURANCE_COHORT_REPORT_SQL = f"""
SELECT 'smoker' AS dimension, smoker AS cohort, count(*) AS charges_count, {_duck_mean2('charges')} AS charges_mean,
       round(stddev_samp(charges), 2) AS charges_std, round(min(charges), 2) AS charges_min, round(max(charges), 2) AS charges_max,
       {_duck_mean2('age')} AS age_mean, {_duck_mean2('bmi')} AS bmi_mean, CAST(NULL AS DOUBLE) AS children_mean
FROM {_CLEAN} GROUP BY smoker
UNION ALL
SELECT 'region', region, count(*), {_duck_mean2('charges')}, round(stddev_samp(charges), 2), round(min(charges), 2),
       round(max(charges), 2), {_duck_mean2('age')}, {_duck_mean2('bmi')}, {_duck_mean2('children')}
FROM {_CLEAN} GROUP BY region
"""

SMOKER_PREMIUM_UPLIFT_SQL = f"""
WITH m AS (SELECT count(*) FILTER (WHERE smoker = 'yes') AS smoker_count, count(*) FILTER (WHERE smoker = 'no') AS non_smoker_count,
  (SELECT {_duck_mean2('charges')} FROM {_CLEAN} WHERE smoker = 'yes' HAVING count(*) > 0) AS smoker_mean,
  (SELECT {_duck_mean2('charges')} FROM {_CLEAN} WHERE smoker = 'no' HAVING count(*) > 0) AS non_smoker_mean
  FROM {_CLEAN})
SELECT *, CASE WHEN non_smoker_mean <> 0 THEN (smoker_mean - non_smoker_mean) / non_smoker_mean * 100 END AS premium_increase_pct
FROM m
"""

REGIONAL_CHARGE_SPREAD_SQL = f"""
WITH m AS (SELECT region, {_duck_mean2('charges')} AS m FROM {_CLEAN} GROUP BY region),
h AS (SELECT region, m FROM m ORDER BY m DESC, region ASC LIMIT 1),
l AS (SELECT region, m FROM m ORDER BY m ASC, region DESC LIMIT 1)
SELECT h.region AS highest_region, h.m AS highest_mean, l.region AS lowest_region, l.m AS lowest_mean,
       CASE WHEN l.m <> 0 THEN (h.m - l.m) / l.m * 100 END AS variation_pct
FROM (SELECT 1) one LEFT JOIN h ON true LEFT JOIN l ON true
"""

INSURANCE_RANGE_CHECKS_SQL = f"""
SELECT rule, violating_rows, violating_rows = 0 AS passed FROM (
  SELECT 'negative_age' AS rule, count(*) FILTER (WHERE age < 0) AS violating_rows FROM {_CLEAN}
  UNION ALL SELECT 'bmi_out_of_range', count(*) FILTER (WHERE bmi < 10 OR bmi > 60) FROM {_CLEAN}
  UNION ALL SELECT 'negative_charges', count(*) FILTER (WHERE charges < 0) FROM {_CLEAN})
"""

TABLE_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('age', 'int', (SELECT count(*) FROM policyholders), (SELECT count(*) FILTER (WHERE age IS NULL) FROM policyholders)),
  ('bmi', 'double', (SELECT count(*) FROM policyholders), (SELECT count(*) FILTER (WHERE bmi IS NULL OR isnan(bmi)) FROM policyholders)),
  ('children', 'int', (SELECT count(*) FROM policyholders), (SELECT count(*) FILTER (WHERE children IS NULL) FROM policyholders)),
  ('smoker', 'string', (SELECT count(*) FROM policyholders), (SELECT count(*) FILTER (WHERE smoker IS NULL) FROM policyholders)),
  ('region', 'string', (SELECT count(*) FROM policyholders), (SELECT count(*) FILTER (WHERE region IS NULL) FROM policyholders)),
  ('charges', 'double', (SELECT count(*) FROM policyholders), (SELECT count(*) FILTER (WHERE charges IS NULL OR isnan(charges)) FROM policyholders))
) t(column_name, data_type, row_count, missing_count)
"""
