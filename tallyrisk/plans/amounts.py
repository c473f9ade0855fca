"""Reports on the ledger's transaction amounts."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import amounts
from tallyrisk.plans.data_folder import LEDGER
from tallyrisk.schemas import CUSTOMER_ID, ROW_ORDER


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each amount as a number and classify it as credit, debit, zero or missing."""
    return amounts.coerce_amounts(LEDGER.read(spark, data_dir)).select(
        ROW_ORDER, "amount_value", "side"
    )


def describe_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of all amounts."""
    renames = {"count": "n_amounts"} | {
        stat: f"{stat}_amount" for stat in ("mean", "std", "min", "max")
    }
    return amounts.describe_amounts(
        amounts.count_by_amount(LEDGER.read(spark, data_dir))
    ).withColumnsRenamed(renames)


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles for all amounts, credits and debits."""
    return amounts.estimate_percentiles(LEDGER.read(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits and debits more than three standard deviations beyond their respective means."""
    outliers = amounts.find_outliers(LEDGER.read(spark, data_dir))
    return outliers.select(
        ROW_ORDER, "transaction_id", CUSTOMER_ID, "side", "amount_value", "bound"
    )


def outlier_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier count and the first five full outlier rows for credits and for debits."""
    ledger = LEDGER.read(spark, data_dir)
    return amounts.preview_outliers(ledger, amounts.compute_outlier_bounds(ledger))
