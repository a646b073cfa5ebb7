"""Post-load checks. Each reports a name, an observed count and a status of PASS, WARN or FAIL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.functions.numbers import percent_of
from bibliomart.operators.frames import count_rows_per_frame, union_all
from bibliomart.schemas import TARGET_WORKS, WAREHOUSE_TABLES
from bibliomart.sources.tables import Source, open_tables


def verification_report(
    spark: SparkSession, source: Source, target: int = TARGET_WORKS
) -> DataFrame:
    """Run all ten checks and add the pass and fail totals to each row. The warehouse passes if no check fails."""
    tables = open_tables(spark, source)
    single_current_check = _count_check_rows(
        single_current=check_single_current(spark, tables)
    )
    checks = union_all(
        [
            check_tables_nonempty(spark, tables),
            check_target_volume(spark, tables, target),
            _with_check_status(single_current_check, F.col("observed") == 0),
            check_institution_fk(spark, tables),
        ]
    )
    summary = checks.agg(
        F.array_sort(F.collect_list(F.struct(*checks.columns))).alias("checks"),
        F.count_if(F.col("status") == "PASS").alias("checks_passed"),
        F.count_if(F.col("status") == "FAIL").alias("checks_failed"),
    )
    succeeded = F.col("checks_failed") == 0
    return summary.select(
        F.inline("checks"),
        "checks_passed",
        "checks_failed",
        succeeded.alias("succeeded"),
    )


def check_tables_nonempty(spark: SparkSession, source: Source) -> DataFrame:
    """Return one check per table, which fails if the table is empty."""
    tables = open_tables(spark, source)
    row_counts = _count_check_rows(
        **{f"nonempty_{spec.name}": tables[spec.name] for spec in WAREHOUSE_TABLES}
    )
    return _with_check_status(row_counts, F.col("observed") > 0)


def check_target_volume(
    spark: SparkSession, source: Source, target: int = TARGET_WORKS
) -> DataFrame:
    """Check for at least ``target`` stored works. A shortfall only warns, as a harvest may be in progress."""
    work_count = _count_check_rows(
        target_volume=open_tables(spark, source)["fact_works"]
    )
    result = _with_check_status(
        work_count, F.col("observed") >= target, otherwise="WARN"
    )
    return result.withColumn("percent_of_target", percent_of(F.col("observed"), target))


def check_institution_fk(spark: SparkSession, source: Source) -> DataFrame:
    """Count the author versions, current or historical, that reference a missing institution."""
    tables = open_tables(spark, source)
    reference_counts = tables["dim_authors"].groupBy("institution_id").count().dropna()
    orphan_count = reference_counts.join(
        tables["dim_institutions"], "institution_id", "left_anti"
    ).select(
        F.lit("institution_fk").alias("check_name"),
        F.zeroifnull(F.sum("count")).alias("observed"),
    )
    return _with_check_status(orphan_count, F.col("observed") == 0)


def check_single_current(spark: SparkSession, source: Source) -> DataFrame:
    """Return the authors that incorrectly have more than one current version."""
    current_versions = open_tables(spark, source)["dim_authors"].filter("is_current")
    counts = current_versions.groupBy("author_id").agg(
        F.count("*").alias("current_count")
    )
    return counts.filter(F.col("current_count") > 1)


def _count_check_rows(**checks: DataFrame) -> DataFrame:
    return count_rows_per_frame(checks, "check_name", "observed")


def _with_check_status(
    checks: DataFrame, pass_condition: Column, otherwise: str = "FAIL"
) -> DataFrame:
    return checks.withColumn(
        "status", F.when(pass_condition, "PASS").otherwise(otherwise)
    )
