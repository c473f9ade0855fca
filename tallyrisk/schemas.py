"""Explicit schemas and column names shared across modules."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CUSTOMER_ID = "customer_id"
LABEL = "defaulted_within_90d"
ROW_ORDER = "row_ord"
WEIGHT_PREFIX = "w_"

MONEY = DecimalType(16, 2)

NUMERIC_FEATURES = (
    "num_transactions",
    "avg_transaction_amount",
    "total_debit",
    "total_credit",
    "balance_change",
    "debit_credit_amount_ratio",
    "std_dev_amount",
)
TEXT_FEATURES = ("has_rent", "has_payroll", "has_netflix", "has_tesco", "has_bonus")
FEATURES = NUMERIC_FEATURES + TEXT_FEATURES

# Input features, in the order the scoring model expects.
MODEL_NUMERIC_INPUTS = ("txn_count", "total_debit", "total_credit", "avg_amount")
MODEL_FLAG_INPUTS = ("kw_rent", "kw_netflix", "kw_tesco", "kw_payroll", "kw_bonus")
MODEL_INPUTS = MODEL_NUMERIC_INPUTS + MODEL_FLAG_INPUTS


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEDGER = _schema(
    row_ord=LongType(),
    transaction_id=StringType(),
    customer_id=StringType(),
    txn_timestamp=TimestampNTZType(),
    amount=StringType(),
    txn_type=StringType(),
    description=StringType(),
)

# Ledger columns supplied by the source system.
LEDGER_FIELDS = tuple(name for name in LEDGER.names if name != ROW_ORDER)

LABELS = _schema(
    row_ord=LongType(), customer_id=StringType(), defaulted_within_90d=IntegerType()
)

INGESTED_LEDGER = _schema(
    line_id=LongType(),
    transaction_id=StringType(),
    customer_id=StringType(),
    txn_timestamp=TimestampNTZType(),
    amount=MONEY,
    txn_type=StringType(),
    description=StringType(),
)

INGESTED_LABELS = _schema(
    line_id=LongType(), customer_id=StringType(), defaulted_within_90d=IntegerType()
)

FILE_LISTING = _schema(
    path=StringType(),
    file_name=StringType(),
    length=LongType(),
    modified_at=TimestampType(),
)

DELIVERY_LINES = _schema(
    line_id=LongType(), file_name=StringType(), csv_line=StringType()
)

REQUESTS = _schema(
    request_id=LongType(),
    received_at=TimestampNTZType(),
    caller_name=StringType(),
    payload=StringType(),
)

SERVICE_LOG = _schema(
    call_id=LongType(),
    called_at=TimestampNTZType(),
    replica_name=StringType(),
    route=StringType(),
    status_code=IntegerType(),
    latency_ms=IntegerType(),
    model_name=StringType(),
    customer_id=StringType(),
    probability=DoubleType(),
    prediction=IntegerType(),
)

KEYWORD_RULES = _schema(
    rule_id=LongType(),
    category=StringType(),
    keyword=StringType(),
    whole_word=BooleanType(),
)

SCORING_RECORD = _schema(
    customer_id=StringType(),
    **dict.fromkeys(MODEL_NUMERIC_INPUTS, DoubleType()),
    **dict.fromkeys(MODEL_FLAG_INPUTS, IntegerType()),
)


def build_model_schema(feature_names: Sequence[str]) -> StructType:
    """Build the schema for saved logistic regression models with the given features."""
    weights = {WEIGHT_PREFIX + name: DoubleType() for name in feature_names}
    return _schema(model_id=LongType(), intercept=DoubleType(), **weights)
