"""Row count audits for loads, and reconciliation between two logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from logloom.functions.hashes import fingerprint
from logloom.model import ENVELOPE
from logloom.operators.envelopes import check_envelopes, has_validation_error


def compute_run_totals(envelopes: DataFrame) -> DataFrame:
    """Count sent envelopes per run and type. Rejected envelopes are counted under a null type."""
    is_valid = ~has_validation_error()
    return (
        check_envelopes(envelopes)
        .groupBy("run_id", when(is_valid, col("entity_type")).alias("entity_type"))
        .agg(
            count_if(is_valid).alias("load_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            F.max(when(is_valid, col("moment"))).alias("load_date"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def summarise_loads(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Summarise each run: rows loaded, latest event time, type count and percent of expected rows."""
    load_stats = totals.groupBy("run_id").agg(
        F.max("load_date").alias("load_date"),
        F.sum("load_rows").alias("load_rows"),
        count("entity_type").alias("tables_qty"),
    )
    percent = when(col("expected_rows") > 0, expr("100 * load_rows DIV expected_rows"))
    return (
        runs.join(load_stats, "run_id", "left")
        .fillna(0, ["load_rows", "tables_qty"])
        .withColumn("load_percent", percent)
        .select(
            "run_id",
            "integration_id",
            "load_date",
            "load_rows",
            "load_percent",
            "tables_qty",
        )
    )


def find_incomplete_runs(runs: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return the `run_id` of each run that sent fewer envelopes, valid or not, than expected."""
    run_counts = runs.join(envelopes.groupBy("run_id").count(), "run_id", "left")
    return run_counts.where(zeroifnull("count") < col("expected_rows")).select("run_id")


def summarise_integrations(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_run_totals` per integration, ignoring unknown runs.

    Runs are joined to their totals rather than their envelopes, so a large run causes no skew.
    """
    return (
        totals.join(runs.select("run_id", "integration_id"), "run_id")
        .groupBy("integration_id")
        .agg(
            F.sum("load_rows").alias("load_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
            count_distinct("entity_type").alias("tables_qty"),
            F.max("load_date").alias("load_date"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )


def compute_copy_drift(log: DataFrame, replica: DataFrame) -> DataFrame:
    """Count a replica's missing and extra rows per type, comparing both sides as multisets."""

    def fingerprint_rows(df: DataFrame, in_log: bool) -> DataFrame:
        return df.select(
            "entity_type",
            fingerprint(*ENVELOPE).alias("row"),
            lit(in_log).alias("in_log"),
        )

    count_diff = col("logged") - col("copied")
    return (
        fingerprint_rows(log, True)
        .union(fingerprint_rows(replica, False))
        .groupBy("entity_type", "row")
        .agg(
            count_if("in_log").alias("logged"), count_if(~col("in_log")).alias("copied")
        )
        .groupBy("entity_type")
        .agg(
            F.sum("logged").alias("log_rows"),
            F.sum("copied").alias("copy_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("extra_rows"),
        )
        .withColumn("in_step", col("missing_rows") + col("extra_rows") == 0)
    )
