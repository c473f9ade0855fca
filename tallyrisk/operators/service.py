"""Throughput, latency, outage and concurrency metrics from the scoring service's call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.timestamps import epoch_micros, hour_start
from tallyrisk.operators.quantiles import quantile, with_cumulative_counts
from tallyrisk.operators.running import Running

PREDICT_ROUTE = "/predict"
HEALTH_ROUTE = "/health"
INVALID_REQUEST_STATUS = 422
MIN_SERVER_ERROR_STATUS = 500
LATENCY_TARGET_MS = 100

REPLICA_HOUR_KEYS = ["replica_name", "hour_start"]
HEALTH_COLUMNS = [
    "call_id",
    "called_at",
    "replica_name",
    "route",
    "status_code",
    "latency_ms",
]


def deduplicate_calls(call_log: DataFrame, *columns: str) -> DataFrame:
    """Select ``call_id`` and ``columns`` and deduplicate, since the gateway logs exact duplicates of some calls."""
    return call_log.select("call_id", *columns).distinct()


def compute_hourly_latency(
    call_log: DataFrame, target_ms: int = LATENCY_TARGET_MS
) -> DataFrame:
    """Compute scoring call, rejection and failure counts and exact latency percentiles per clock hour."""
    calls = deduplicate_calls(
        call_log.filter(_is_scoring_call()), "called_at", "status_code", "latency_ms"
    )
    latency = F.col("value")
    counts = (
        calls.withColumn("value", _valid_latency())
        .groupBy(hour_start(F.col("called_at")).alias("hour_start"), latency)
        .agg(
            F.count(latency).alias("n"),
            F.count("*").alias("n_calls"),
            F.count_if(F.col("status_code") == INVALID_REQUEST_STATUS).alias(
                "n_rejected"
            ),
            F.count_if(_is_server_error()).alias("n_failed"),
        )
    )
    totals = {name: f"n_{name}" for name in ("calls", "rejected", "failed")}
    return (
        with_cumulative_counts(counts, ["hour_start"], totals)
        .groupBy("hour_start", *totals)
        .agg(
            F.sum(F.when(latency >= target_ms, F.col("n")).otherwise(0)).alias(
                "slow_calls"
            ),
            *(
                quantile(percentile / 100).alias(f"p{percentile}_ms")
                for percentile in (50, 95, 99)
            ),
            F.max(latency).alias("max_ms"),
        )
    )


def aggregate_health_counts(
    calls: DataFrame, target_ms: int = LATENCY_TARGET_MS
) -> DataFrame:
    """Aggregate deduplicated calls per replica and clock hour. The counts and sums are additive across batches."""
    is_scoring = _is_scoring_call()
    latency = F.when(is_scoring, _valid_latency())
    return calls.groupBy(
        "replica_name", hour_start(F.col("called_at")).alias("hour_start")
    ).agg(
        F.count_if(F.col("route") == HEALTH_ROUTE).alias("health_checks"),
        F.count_if(is_scoring).alias("calls"),
        F.count_if(is_scoring & _is_server_error()).alias("failed"),
        F.count_if(latency >= target_ms).alias("slow_calls"),
        F.count(latency).alias("timed_calls"),
        F.sum(latency).alias("total_ms"),
    )


def compute_health_metrics(health_counts: DataFrame) -> DataFrame:
    """Replace the latency sum and count from ``aggregate_health_counts`` with the mean latency."""
    mean_latency = F.try_divide("total_ms", "timed_calls")
    return health_counts.withColumn("mean_latency_ms", mean_latency).drop(
        "total_ms", "timed_calls"
    )


def find_outages(call_log: DataFrame) -> DataFrame:
    """Find each replica's runs of consecutive failed scoring calls, with the time of the next successful call.

    Uses gaps-and-islands grouping: a run's failures and the success that ends it share the same count
    of preceding successes.
    """
    completed_calls = call_log.filter(
        _is_scoring_call() & F.col("status_code").isNotNull()
    ).withColumn("failed", _is_server_error())
    failed, call = F.col("failed"), F.col("call")
    calls = deduplicate_calls(
        completed_calls, "replica_name", "called_at", "failed"
    ).withColumns(
        {
            "succeeded": (~failed).cast("int"),
            "call": F.struct("called_at", "call_id", "failed"),
        }
    )
    running = Running(sums={"spell": "succeeded"}, maxima={"previous": "call"})
    return (
        running.over_ranges(calls, ["replica_name"], ["called_at", "call_id"])
        .filter(failed | F.col("previous.failed"))
        .groupBy("replica_name", "spell")
        .agg(
            F.min(call).alias("first"),
            F.max(F.when(failed, F.col("called_at"))).alias("last_failed_at"),
            F.max(F.when(~failed, F.col("called_at"))).alias("recovered_at"),
            F.count_if(failed).alias("failed_calls"),
        )
        .select(
            F.col("first.call_id").alias("first_call_id"),
            "replica_name",
            F.col("first.called_at").alias("started_at"),
            "last_failed_at",
            "recovered_at",
            "failed_calls",
        )
    )


def compute_latency_by_concurrency(
    call_log: DataFrame, target_ms: int = LATENCY_TARGET_MS
) -> DataFrame:
    """Aggregate latency by the number of in-flight calls on the replica when each call started.

    Uses a sweep line to avoid a self-join: each call emits +1 at its start and -1 at its end, and the
    running sum gives the concurrency.
    """
    latency = F.col("latency_ms").cast("long")
    calls = deduplicate_calls(
        call_log.filter(latency >= 1), "replica_name", "called_at", "latency_ms"
    )
    start_us = epoch_micros(F.col("called_at"))
    events = calls.select(
        "replica_name",
        "latency_ms",
        F.posexplode(F.array(start_us, start_us + latency * 1000)).alias(
            "edge", "instant"
        ),
    )
    is_start = F.col("edge") == 0
    concurrency_deltas = events.groupBy("replica_name", "instant").agg(
        F.sum(F.when(is_start, 1).otherwise(-1)).alias("change"),
        F.count_if(is_start).alias("calls"),
        F.sum(F.when(is_start, latency)).alias("total_ms"),
        F.count_if(is_start & (latency >= target_ms)).alias("slow_calls"),
    )
    return (
        Running(sums={"load_before": "change"})
        .over_ranges(concurrency_deltas, ["replica_name"], ["instant"])
        .filter(F.col("calls") > 0)
        .groupBy(
            "replica_name", (F.col("load_before") + F.col("change")).alias("in_flight")
        )
        .agg(
            F.sum("calls").alias("calls"),
            (F.sum("total_ms") / F.sum("calls")).alias("mean_latency_ms"),
            F.sum("slow_calls").alias("slow_calls"),
        )
    )


def get_scoring_calls(call_log: DataFrame) -> DataFrame:
    """Return deduplicated scoring calls with a non-null customer ID, regardless of status code."""
    return deduplicate_calls(
        call_log.filter(_is_scoring_call() & F.col("customer_id").isNotNull()),
        "customer_id",
        "called_at",
    )


def _is_scoring_call() -> Column:
    return F.col("route") == PREDICT_ROUTE


def _is_server_error() -> Column:
    return F.col("status_code") >= MIN_SERVER_ERROR_STATUS


def _valid_latency() -> Column:
    return F.when(F.col("latency_ms") >= 0, F.col("latency_ms"))
