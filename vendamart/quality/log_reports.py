"""Quality log summaries. Scores are averaged over log entries, not weighted by record count."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.numbers import mean
from vendamart.functions.times import timestamp_ntz_literal


def dq_log_overview(log_df: DataFrame, report_day: date) -> DataFrame:
    """Return the mean, min and max score and table count from the day before `report_day` onward."""
    return _filter_recent_entries(log_df, report_day).agg(
        mean("quality_score").alias("avg_quality"),
        F.min("quality_score").alias("min_quality"),
        F.max("quality_score").alias("max_quality"),
        F.count_distinct("table_name").alias("tables_checked"),
    )


def dq_log_by_check(log_df: DataFrame, report_day: date) -> DataFrame:
    """Return entry count and mean score per check type from the day before `report_day` onward."""
    return (
        _filter_recent_entries(log_df, report_day)
        .groupBy("check_type")
        .agg(F.count("*").alias("num_checks"), mean("quality_score").alias("avg_score"))
        .orderBy(F.asc_nulls_last("check_type"))
    )


def dq_top_tables(log_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` tables by mean score over the whole log. Unscored tables sort first."""
    # Rank on decimals, since floating-point error can make equal means differ.
    exact_mean = F.try_divide(F.sum("quality_score"), F.count("quality_score"))
    return (
        log_df.groupBy("table_name")
        .agg(exact_mean.alias("avg_score"))
        .orderBy(F.desc_nulls_first("avg_score"), F.asc_nulls_last("table_name"))
        .limit(top_n)
        .withColumn("avg_score", F.col("avg_score").cast("double"))
    )


def _filter_recent_entries(log_df: DataFrame, report_day: date) -> DataFrame:
    start = datetime.combine(report_day - timedelta(days=1), time.min)
    return log_df.filter(F.col("check_timestamp") >= timestamp_ntz_literal(start))
