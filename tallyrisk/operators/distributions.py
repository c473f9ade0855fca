"""Aggregations for exploratory plots of a training set."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import integer_divide
from tallyrisk.operators.labels import has_valid_label, outcome_aggregates
from tallyrisk.operators.rows import with_global_aggregates
from tallyrisk.operators.running import Running
from tallyrisk.schemas import CUSTOMER_ID, LABEL

HISTOGRAM_BINS = 20
DENSITY_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-100

# Distance, in bandwidths, at which a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def count_histogram(rows: DataFrame, column: str) -> DataFrame:
    """Compute a histogram of a count column, using its maximum as the number of bins. Empty bins are omitted.

    Bins are assigned using exact arithmetic. If all counts are equal, the range is padded by 0.5 on each side.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("customers")
    )
    min_value = F.min("value")
    max_value = F.max("value")
    # Scale by 2 so that the padded bounds are still integers.
    padding = (min_value == max_value).cast("int")
    counts = with_global_aggregates(
        counts,
        low=2 * min_value - padding,
        span=2 * (max_value - min_value + padding),
        bins=F.greatest(max_value, F.lit(1)),
    )
    low = F.col("low")
    span = F.col("span")
    bins = F.col("bins")
    bin_no = F.col("bin_no")
    bin_index = integer_divide(
        (2 * F.col("value") - low).cast("decimal(19,0)") * bins, span
    )
    return (
        counts.groupBy(F.least(bins, bin_index + 1).alias("bin_no"), low, span, bins)
        .agg(F.sum("customers").alias("customers"))
        .select(
            bin_no,
            ((low + span.cast("double") * (bin_no - 1) / bins) / 2).alias("bin_low"),
            ((low + span.cast("double") * bin_no / bins) / 2).alias("bin_high"),
            "customers",
        )
    )


def histogram(rows: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum, including empty bins. Nulls are ignored.

    Each bin includes its lower edge, and the last bin also includes its upper edge. If all values are
    equal, the range is padded by 0.5 on each side.
    """
    values_df = _values(rows, column)
    value = F.col("value")
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    values_df = with_global_aggregates(
        values_df, low=F.min(value) - padding, high=F.max(value) + padding
    )
    # Floating-point division can be off by one bin for a value on an edge, so correct against the reported edges.
    estimated_index = F.floor(_grid_position(value, bins))
    bin_index = estimated_index + F.when(
        value < _grid_point(estimated_index, bins), -1
    ).when(value >= _grid_point(estimated_index + 1, bins), 1).otherwise(0)
    clamped_bin = F.greatest(F.least(bin_index + 1, F.lit(bins)), F.lit(1))
    bin_counts = values_df.groupBy(
        "low", "high", clamped_bin.cast("int").alias("bin_no")
    ).count()
    bin_no = F.col("bin_no")
    return _fill_missing_indices(bin_counts, "bin_no", bins, "count").select(
        bin_no,
        _grid_point(bin_no - 1, bins).alias("bin_low"),
        _grid_point(bin_no, bins).alias("bin_high"),
        F.col("count").alias("customers"),
    )


def density(
    rows: DataFrame,
    column: str,
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid from min to max.

    ``scaled_density`` is scaled to overlay a ``histogram`` with the same number of ``bins``. Returns no
    rows if there are fewer than two distinct values.
    """
    value, num_steps = F.col("value"), points - 1
    values_df = with_global_aggregates(
        _values(rows, column),
        low=F.min(value),
        high=F.max(value),
        n=F.count(value),
        bandwidth=F.stddev_samp(value) * F.pow(F.count(value), -0.2),
    )

    bandwidth = F.col("bandwidth")
    grid_amount = _grid_point(F.col("point_no") - 1, num_steps)
    first_index = F.greatest(
        F.floor(_grid_position(value - bandwidth * _KERNEL_CUTOFF, num_steps)), F.lit(0)
    )
    last_index = F.least(
        F.ceil(_grid_position(value + bandwidth * _KERNEL_CUTOFF, num_steps)),
        F.lit(num_steps),
    )
    distance = (grid_amount - value) / bandwidth
    points_within_cutoff = F.when(
        F.col("low") < F.col("high"),
        F.sequence(first_index.cast("int") + 1, last_index.cast("int") + 1),
    )
    kernel_sums = (
        values_df.withColumn("point_no", F.explode(points_within_cutoff))
        .groupBy("low", "high", "n", "bandwidth", "point_no")
        .agg(F.sum(F.exp(distance * distance * -0.5)).alias("mass"))
    )
    kde = F.col("mass") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    kde = F.when(kde >= NEGLIGIBLE_DENSITY, kde).otherwise(0.0)
    return _fill_missing_indices(kernel_sums, "point_no", points, "mass").select(
        "point_no",
        grid_amount.alias("grid_amount"),
        kde.alias("density"),
        (kde * F.col("n") * (F.col("high") - F.col("low")) / bins).alias(
            "scaled_density"
        ),
    )


def scatter_points(training: DataFrame) -> DataFrame:
    """Return the total debit, total credit and label of each customer with a non-null label."""
    return training.filter(F.col(LABEL).isNotNull()).select(
        CUSTOMER_ID, "total_debit", "total_credit", LABEL
    )


def scatter_grid(training: DataFrame, cell_size: int = 500) -> DataFrame:
    """Compute customer counts and default rates for each non-empty square cell of a debit/credit grid."""
    debit_low, credit_low = (
        F.floor(F.floor(name) / cell_size) * cell_size
        for name in ("total_debit", "total_credit")
    )
    cells = training.filter(has_valid_label()).groupBy(
        debit_low.alias("debit_low"), credit_low.alias("credit_low")
    )
    return cells.agg(*outcome_aggregates())


def scatter_sample(
    training: DataFrame, per_label: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample customers uniformly within each label, and add the label's total customer count.

    Customers are selected by a hash of their ID, so the sample does not depend on input order.
    """
    points = scatter_points(training).filter(has_valid_label())
    label_counts = points.groupBy(LABEL).agg(F.count("*").alias("label_customers"))
    id_hash = F.xxhash64(CUSTOMER_ID, F.lit(seed))
    sample_rank = F.row_number().over(
        Window.partitionBy(LABEL).orderBy(id_hash, CUSTOMER_ID)
    )
    if per_label <= int(
        training.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        sampled_df = points.withColumn("draw", sample_rank).filter(
            F.col("draw") <= per_label
        )
    else:
        # Spark does not apply limits above this threshold before the shuffle, so a window would sort each label in one task.
        hashed_df = points.withColumns({"lot": id_hash, "one": F.lit(1)})
        ranked_df = Running(sums={"earlier": "one"}).over_ranges(
            hashed_df, [LABEL], ["lot", CUSTOMER_ID]
        )
        sampled_df = ranked_df.filter(F.col("earlier") < per_label)
    return sampled_df.join(F.broadcast(label_counts), LABEL).select(
        *points.columns, "label_customers"
    )


def _values(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col(column).cast("double").alias("value")).filter(
        F.col("value").isNotNull()
    )


def _fill_missing_indices(
    rows: DataFrame, index_col: str, max_index: int, value_col: str
) -> DataFrame:
    """Return one row per index from 1 to ``max_index``, filling ``value_col`` with 0 for missing indices.

    All other columns must be constant across rows.
    """
    value_by_index = F.map_from_entries(F.collect_list(F.struct(index_col, value_col)))
    map_df = rows.groupBy(rows.drop(index_col, value_col).columns).agg(
        value_by_index.alias("_figures")
    )
    indexed_df = map_df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), F.lit(max_index)))
    )
    return indexed_df.withColumn(
        value_col, F.zeroifnull(F.try_element_at("_figures", F.col(index_col)))
    )


def _grid_point(step: Column, num_steps: int) -> Column:
    low, high = F.col("low"), F.col("high")
    return F.when(step == num_steps, high).otherwise(
        low + (high - low) * step / num_steps
    )


def _grid_position(value: Column, num_steps: int) -> Column:
    return F.try_divide(
        (value - F.col("low")) * num_steps, F.col("high") - F.col("low")
    )
