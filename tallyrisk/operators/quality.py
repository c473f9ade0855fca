"""Data quality checks that profile their inputs without modifying them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.amounts import describe_amounts
from tallyrisk.operators.duplicates import count_duplicates, source_columns
from tallyrisk.operators.id_sequences import IdSequence, check_contiguity
from tallyrisk.operators.rows import union_all
from tallyrisk.schemas import CUSTOMER_ID

WHOLE_TABLE = "*"

# Prefix before the numeric part of each ID column.
ID_PREFIXES = {"transaction_id": "T", CUSTOMER_ID: "CUST_"}


@dataclass(frozen=True)
class AuditedTable:
    """A table to audit, with the ``name`` used in reports and the ``key`` column expected to be unique."""

    name: str
    rows: DataFrame
    key: str


def build_audited_tables(ledger: DataFrame, labels: DataFrame) -> list[AuditedTable]:
    """Wrap the two training set inputs as ``AuditedTable`` instances."""
    return [
        AuditedTable("bank_transactions", ledger, "transaction_id"),
        AuditedTable("default_labels", labels, CUSTOMER_ID),
    ]


def get_id_sequences(
    tables: Sequence[AuditedTable], prefixes: Mapping[str, str] = ID_PREFIXES
) -> list[IdSequence]:
    """Return an ``IdSequence`` for each sequential ID column in ``tables``."""
    return [
        IdSequence(table.name, table.rows, column, prefix)
        for table in tables
        for column, prefix in prefixes.items()
        if column in table.rows.columns
    ]


def profile_tables(tables: Sequence[AuditedTable]) -> DataFrame:
    """Return one row per column with its position, type, and non-null and null counts. Each table is scanned once."""
    profiles = union_all(_profile_table(table) for table in tables)
    return profiles.withColumn("null_rows", F.col("table_rows") - F.col("filled_rows"))


def compute_quality_metrics(tables: Sequence[AuditedTable]) -> DataFrame:
    """Compute shape, null, duplicate and ID gap metrics. Each table is scanned twice, once only for its IDs.

    Returns one row per metric, with counts and IDs in ``whole_value`` and monetary values in ``amount_value``.
    """
    metric_dfs = [_compute_record_metrics(table) for table in tables]
    if sequences := get_id_sequences(tables):
        id_metrics = [
            _integer_metric(F.col("column_name"), name)
            for name in ("min_id", "max_id", "missing_ids")
        ]
        metric_dfs.append(
            check_contiguity(sequences).select(
                "table_name", F.inline(F.array(*id_metrics))
            )
        )
    return union_all(metric_dfs)


def compute_amount_metrics(table_name: str, counts: DataFrame) -> DataFrame:
    """Compute summary statistics from ``count_by_amount`` output, in the ``compute_quality_metrics`` schema."""
    summary = describe_amounts(counts)
    statistics = [
        (_integer_metric if name == "count" else _amount_metric)("amount", name)
        for name in summary.columns
    ]
    return _explode_structs(table_name, summary, statistics)


def compute_outlier_metrics(table_name: str, preview: DataFrame) -> DataFrame:
    """Return credit and debit outlier counts from ``preview_outliers``, in the ``compute_quality_metrics`` schema."""
    counts = [
        _integer_metric(
            "amount",
            f"{side}_outliers",
            F.zeroifnull(F.max(F.when(F.col("side") == side, F.col("side_outliers")))),
        )
        for side in ("credit", "debit")
    ]
    return _explode_structs(table_name, preview, counts)


def _profile_table(table: AuditedTable) -> DataFrame:
    dtypes = dict(table.rows.dtypes)
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(dtypes[name]).alias("data_type"),
            F.count("*").alias("table_rows"),
            F.count(name).alias("filled_rows"),
        )
        for position, name in enumerate(source_columns(table.rows), start=1)
    ]
    return _explode_structs(table.name, table.rows, column_profiles)


def _compute_record_metrics(table: AuditedTable) -> DataFrame:
    columns = source_columns(table.rows)
    null_checks = {f"null_{name}": F.col(name).isNull() for name in columns}
    metrics = [
        _integer_metric(WHOLE_TABLE, "rows", F.col("all_rows")),
        _integer_metric(WHOLE_TABLE, "columns", F.lit(len(columns))),
        *(
            _integer_metric(name, "nulls", F.col(count_col))
            for name, count_col in zip(columns, null_checks)
        ),
        _integer_metric(WHOLE_TABLE, "duplicate_rows"),
        _integer_metric(table.key, "duplicate_keys"),
    ]
    return _explode_structs(
        table.name,
        count_duplicates(table.rows, table.key, all_rows=F.lit(True), **null_checks),
        metrics,
    )


def _explode_structs(
    table_name: str, df: DataFrame, structs: Sequence[Column]
) -> DataFrame:
    packed_df = df.select(F.array(*structs).alias("packed"))
    return packed_df.select(F.lit(table_name).alias("table_name"), F.inline("packed"))


def _integer_metric(
    column: Column | str, metric: str, value: Column | None = None
) -> Column:
    return _metric_struct(
        column, metric, F.col(metric) if value is None else value, F.lit(None)
    )


def _amount_metric(column: str, metric: str) -> Column:
    return _metric_struct(column, metric, F.lit(None), F.col(metric))


def _metric_struct(
    column: Column | str, metric: str, integer_value: Column, amount_value: Column
) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(metric).alias("metric"),
        integer_value.cast("long").alias("whole_value"),
        amount_value.cast("double").alias("amount_value"),
    )
