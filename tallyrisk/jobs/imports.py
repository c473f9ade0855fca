"""Import jobs for full exports, which may have multiline records. A malformed file fails the job before it writes."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.amounts import amount_value
from tallyrisk.operators.requests import EXPECTED_FIELDS, validate_payloads
from tallyrisk.runtime import checkpoint, run_concurrently
from tallyrisk.schemas import CUSTOMER_ID, LEDGER_FIELDS, MODEL_INPUTS, ROW_ORDER
from tallyrisk.sources.csv_files import read_header_columns, read_csv
from tallyrisk.sources.filesystem import join_path, require_paths_exist
from tallyrisk.sources.json_files import read_json_objects
from tallyrisk.sources.readers import parse_ledger_timestamps
from tallyrisk.sources.writers import write_table

_LOG = logging.getLogger(__name__)


def import_ledger_export(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Load a ledger CSV export into ``transactions`` and write counts of unparseable values to ``account``.

    The export's ``row_ord`` column is preserved if present. Otherwise, records are numbered in file order.
    """
    require_paths_exist(spark, export)
    if ROW_ORDER in read_header_columns(spark, export):
        raw = read_csv(spark, export, [ROW_ORDER, *LEDGER_FIELDS], "place")
    else:
        raw = read_csv(spark, export, LEDGER_FIELDS, ROW_ORDER)
    parsed = parse_ledger_timestamps(
        raw.withColumn("given", F.struct("txn_timestamp", "amount"))
    ).withColumns(
        {
            ROW_ORDER: F.col(ROW_ORDER).cast("long"),
            "amount": amount_value(F.col("amount")),
        }
    )
    observation = Observation()
    observed = parsed.observe(
        observation,
        F.count("*").alias("records"),
        (F.count("given.txn_timestamp") - F.count("txn_timestamp")).alias(
            "unreadable_timestamps"
        ),
        (F.count("given.amount") - F.count("amount")).alias("unreadable_amounts"),
    )
    transactions = write_table(
        observed.select(ROW_ORDER, *LEDGER_FIELDS), join_path(output, "transactions")
    )
    metric_columns = (
        F.lit(count).cast("long").alias(name) for name, count in observation.get.items()
    )
    write_table(
        spark.range(1, numPartitions=1).select(*metric_columns),
        join_path(output, "account"),
    )
    _LOG.info("Imported %s: %s", export, observation.get)
    return transactions


def ingest_json_records(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Load JSON scoring records into ``accepted`` and ``quarantine``, and return each record's validation result.

    A record is accepted if it is valid for at least one of the two scoring services.
    """
    validated = checkpoint(validate_payloads(read_json_objects(spark, records)))
    lineage_columns = ["file_path", "record_no"]
    is_valid = F.col("valid_unkeyed")
    accepted = validated.filter(is_valid).select(*lineage_columns, *EXPECTED_FIELDS)
    rejected = validated.filter(~is_valid).select(
        *lineage_columns, "payload", "bad_fields"
    )
    run_concurrently(
        spark,
        lambda: write_table(accepted, join_path(output, "accepted")),
        lambda: write_table(rejected, join_path(output, "quarantine")),
    )
    features = F.when(is_valid, F.array(*MODEL_INPUTS)).alias("features")
    return validated.select(*lineage_columns, CUSTOMER_ID, features, "bad_fields")
