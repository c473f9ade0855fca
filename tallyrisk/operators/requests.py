"""Validate JSON scoring requests and report on caller payloads.

There are two request schemas. The *keyed* schema requires a ``customer_id`` and the nine model inputs; the
*unkeyed* schema requires only the inputs. Flags are optional and default to 0.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions import json_fields
from tallyrisk.functions.numbers import round_half_up
from tallyrisk.operators.rows import with_pushdown_barrier
from tallyrisk.schemas import CUSTOMER_ID, MODEL_FLAG_INPUTS, MODEL_INPUTS

EXPECTED_FIELDS = (CUSTOMER_ID, *MODEL_INPUTS)
MEAN_TOLERANCE = 0.01


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop exact duplicates caused by queue redelivery. Partial aggregation collapses them before the shuffle."""
    return requests.distinct()


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Add the parsed ``EXPECTED_FIELDS`` and validation results to a batch or streaming DataFrame.

    Invalid fields are set to null and listed in ``bad_fields``, which contains only ``payload`` if the payload
    is not a single standard JSON object. ``valid_keyed`` and ``valid_unkeyed`` indicate which schemas match.
    Numeric strings and booleans are coerced to numbers, nulls are invalid, and duplicate keys use the last value.
    """
    return _parse_and_validate(requests).drop("_names", "_tokens")


def get_valid_inputs(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that match the unkeyed schema, with the nine model inputs as columns."""
    return validate_payloads(deduplicate_requests(requests)).filter("valid_unkeyed")


def accepted(validated_df: DataFrame, keyed: bool) -> DataFrame:
    """Return the validated requests that match the selected schema (keyed or unkeyed)."""
    return validated_df.filter(_matches_schema(keyed))


def rejected(validated_df: DataFrame, keyed: bool) -> DataFrame:
    """Return the raw requests that do not match the selected schema, with the fields that failed validation."""
    bad_fields = (
        F.col("bad_fields") if keyed else F.array_remove("bad_fields", CUSTOMER_ID)
    )
    return validated_df.filter(~_matches_schema(keyed)).select(
        "request_id",
        "received_at",
        "caller_name",
        "payload",
        bad_fields.alias("bad_fields"),
    )


def compute_schema_drift(requests: DataFrame) -> DataFrame:
    """Report the fields each caller sends or omits, with JSON types, first and last seen times, and rejection counts."""
    names = F.col("_names")
    tokens = F.col("_tokens")
    field = F.col("field")
    expected_names = F.array(*map(json_fields.marked, EXPECTED_FIELDS))
    fields_df = _parse_and_validate(deduplicate_requests(requests)).withColumn(
        "field", F.explode(F.array_union(names, expected_names))
    )
    field_name = json_fields.token_to_string(field)
    return (
        fields_df.withColumn(
            "json_type",
            json_fields.token_type(json_fields.get_field_token(names, tokens, field)),
        )
        .groupBy("caller_name", "field", "json_type")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("valid_keyed")).alias("rejected"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .select(
            "caller_name",
            field_name.alias("field_name"),
            "json_type",
            field_name.isin(*EXPECTED_FIELDS).alias("expected"),
            "requests",
            "rejected",
            "first_seen",
            "last_seen",
        )
    )


def count_implausible_requests(requests: DataFrame) -> DataFrame:
    """Count each caller's schema-valid requests whose feature values could not come from any ledger."""
    txn_count = F.col("txn_count")
    debit = F.col("total_debit")
    credit = F.col("total_credit")
    mean_error = round_half_up(
        F.abs(F.col("avg_amount") - F.try_divide(debit + credit, txn_count)), 6
    )
    violations = {
        "bad_count": (txn_count < 1) | (txn_count != F.rint(txn_count)),
        "bad_sign": (debit > 0) | (credit < 0),
        "bad_flag": reduce(
            or_, ((F.col(name) != 0) & (F.col(name) != 1) for name in MODEL_FLAG_INPUTS)
        ),
        "bad_mean": (txn_count > 0) & (mean_error > MEAN_TOLERANCE),
    }
    return (
        get_valid_inputs(requests)
        .withColumns(violations)
        .groupBy("caller_name")
        .agg(
            F.count("*").alias("requests"),
            *(F.count_if(name).alias(name) for name in violations),
            F.count_if(reduce(or_, map(F.col, violations))).alias("implausible"),
        )
    )


def _matches_schema(keyed: bool) -> Column:
    return F.col("valid_keyed" if keyed else "valid_unkeyed")


def _null_if_invalid(number: Column, must_be_whole: bool) -> Column:
    """Null out overflowed numbers, and non-integers if ``must_be_whole`` is set.

    Infinity modulo 1 is NaN, so the integer check also catches overflow.
    """
    return F.when(
        number % 1 == 0 if must_be_whole else F.abs(number) < math.inf, number
    )


def _parse_and_validate(requests: DataFrame) -> DataFrame:
    names, tokens = F.col("_names"), F.col("_tokens")
    payload = F.col("payload")
    fields = F.col("_fields")
    parse_attempts = json_fields.extract_single_object(
        F.col("_envelope")
    ), json_fields.parse_oversized_object(payload, EXPECTED_FIELDS)
    parsed_df = (
        requests.withColumn("_envelope", json_fields.parse_enveloped(payload))
        .withColumn("_fields", F.coalesce(*parse_attempts))
        .withColumns(
            {
                "_names": json_fields.reversed_field_names(fields),
                "_tokens": json_fields.reversed_field_tokens(fields),
            }
        )
    )
    field_tokens = {
        name: json_fields.get_field_token(names, tokens, json_fields.marked(name))
        for name in EXPECTED_FIELDS
    }
    values = {
        name: json_fields.token_to_number(F.col(name), name in MODEL_FLAG_INPUTS)
        for name in MODEL_INPUTS
    }
    values[CUSTOMER_ID] = json_fields.token_to_string(F.col(CUSTOMER_ID))
    parsed_df = with_pushdown_barrier(
        parsed_df.withColumns(field_tokens).withColumns(values),
        "_names",
        "_tokens",
        *EXPECTED_FIELDS,
    )

    validated_inputs = {
        name: _null_if_invalid(F.col(name), must_be_whole=name in MODEL_FLAG_INPUTS)
        for name in MODEL_INPUTS
    }
    bad_fields = F.array(
        *(
            F.when(F.col(name).isNull(), name).otherwise("")
            for name in sorted(EXPECTED_FIELDS)
        )
    )
    inputs_valid = ~reduce(or_, (F.col(name).isNull() for name in MODEL_INPUTS))
    validation_cols = {
        "valid_keyed": inputs_valid & F.col(CUSTOMER_ID).isNotNull(),
        "valid_unkeyed": inputs_valid,
        "bad_fields": F.when(names.isNull(), F.array(F.lit("payload"))).otherwise(
            F.array_remove(bad_fields, "")
        ),
    }
    return (
        parsed_df.withColumns(validated_inputs)
        .withColumns(validation_cols)
        .drop("_envelope", "_fields")
    )
