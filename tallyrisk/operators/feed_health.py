"""Transaction feed health metrics over time: data quality, late arrivals and volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import integer_divide
from tallyrisk.functions.probabilities import weighted_count_if
from tallyrisk.functions.timestamps import MICROS_PER_HOUR, epoch_micros
from tallyrisk.operators.amounts import with_pence
from tallyrisk.operators.duplicates import deduplicate_records
from tallyrisk.operators.history import drop_null_timestamps
from tallyrisk.operators.rows import union_all
from tallyrisk.operators.running import Running
from tallyrisk.schemas import CUSTOMER_ID, ROW_ORDER


def count_daily_quality_issues(ledger: DataFrame) -> DataFrame:
    """Count nulls, unparseable amounts, transaction type mismatches and duplicates per date.

    Rows without a timestamp are grouped under a null date.
    """
    pence = F.col("pence")
    txn_type = F.lower("txn_type")
    copies = F.col("copies")
    issue_conditions = {
        "null_transaction_ids": F.col("transaction_id").isNull(),
        "null_customer_ids": F.col(CUSTOMER_ID).isNull(),
        "null_descriptions": F.col("description").isNull(),
        "unreadable_amounts": pence.isNull(),
        "type_mismatches": txn_type
        == F.when(pence > 0, "debit").when(pence < 0, "credit"),
    }
    return (
        with_pence(deduplicate_records(ledger))
        .groupBy(F.col("txn_timestamp").cast("date").alias("txn_date"))
        .agg(
            F.sum(copies).alias("n_rows"),
            *(
                weighted_count_if(condition, copies).alias(name)
                for name, condition in issue_conditions.items()
            ),
            F.sum(copies - 1).alias("duplicate_rows"),
        )
    )


def compute_lateness_profile(ledger: DataFrame) -> DataFrame:
    """Count rows by hours of lateness, rounded up, relative to the maximum event time seen before each row."""
    arrivals = drop_null_timestamps(ledger).select(
        ROW_ORDER, epoch_micros(F.col("txn_timestamp")).alias("booked")
    )
    arrivals = Running(maxima={"newest": "booked"}).over_integers(
        arrivals, [], ROW_ORDER
    )
    lateness_micros = F.greatest("newest", "booked") - F.col("booked")
    lateness_counts = arrivals.groupBy(
        integer_divide(lateness_micros + (MICROS_PER_HOUR - 1), MICROS_PER_HOUR).alias(
            "hours_late"
        )
    ).agg(F.count("*").alias("n_rows"))
    # An unpartitioned window is safe here: a year of lateness is only 8,760 rows.
    cumulative_window = Window.orderBy("hours_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("n_rows").over(cumulative_window) / F.sum("n_rows").over(
        total_window
    )
    return lateness_counts.withColumn("cumulative_share", cumulative_share)


def estimate_distinct_ids(ledger: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct customer and transaction IDs per day, per month and overall.

    Daily HyperLogLog sketches are rolled up, so the ledger is read once and no IDs are shuffled.
    The standard error is 0.8% at 14 bits.
    """
    daily_sketches = (
        drop_null_timestamps(ledger)
        .groupBy(F.col("txn_timestamp").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(CUSTOMER_ID, precision_bits).alias("customers"),
            F.hll_sketch_agg("transaction_id", precision_bits).alias("transaction_ids"),
        )
    )
    rollup_aggs = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("customers", "transaction_ids")
        ),
    ]
    date_str = F.col("day").cast("string")
    rollups_by_grain = {
        "day": daily_sketches.groupBy(date_str.alias("period_name")).agg(*rollup_aggs),
        "month": daily_sketches.groupBy(
            F.left(date_str, F.length(date_str) - 3).alias("period_name")
        ).agg(*rollup_aggs),
        "all": daily_sketches.agg(F.lit("all").alias("period_name"), *rollup_aggs),
    }
    return union_all(
        df.select(F.lit(grain).alias("grain"), "*")
        for grain, df in rollups_by_grain.items()
    )
