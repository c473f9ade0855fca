"""Read files of JSON objects in any layout: single-line or multiline, with or without an enclosing array.

Spark's multiline reader uses one task per file, and keeps only the first object if there is no enclosing array.
JSON strings cannot span lines, so each line is tokenized independently, and a running sum gives the brace depth.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.running import Running
from tallyrisk.runtime import checkpoint
from tallyrisk.sources.file_order import (
    FILE_PATH,
    with_record_numbers,
    reassemble_records,
    with_split_columns,
)
from tallyrisk.sources.filesystem import MalformedFileError, require_paths_exist

_JSON_TOKEN_PATTERN = r'(?s)[{}]|(?:"(?:[^"\\]++|\\.?)*+"?|[^{}"]++)++'
_SEPARATORS_ONLY_PATTERN = r"\A[\s,\[\]]*+\z"


def read_json_objects(spark: SparkSession, path: str) -> DataFrame:
    """Return each top-level object's ``file_path``, ``record_no`` (1-based per file) and raw text as ``payload``.

    ``request_id`` is unique and increases across all files. A file that is truncated, or has anything but commas
    and brackets between its objects, raises ``MalformedFileError``. The objects themselves are not validated.
    """
    require_paths_exist(spark, path)
    line_tokens = F.regexp_extract_all(
        F.concat("value", F.lit("\n")), F.lit(_JSON_TOKEN_PATTERN), 0
    )
    tokens = with_record_numbers(
        with_split_columns(spark.read.text(path)).withColumn(
            "value", F.explode(line_tokens)
        ),
        "piece",
        keep_path=True,
    )
    token, depth = F.col("value"), F.col("depth")
    depth_deltas = tokens.withColumn(
        "step", F.when(token == "{", 1).when(token == "}", -1).otherwise(0)
    )
    depth_df = checkpoint(
        Running(sums={"depth": "step"}).over_integers(
            depth_deltas, [FILE_PATH], "piece"
        )
    )
    _require_well_formed_files(depth_df)

    is_record_start = (depth == 0) & (token == "{")
    start_markers = {
        "opens": is_record_start.cast("int"),
        "opening": F.when(is_record_start, F.col("piece")),
    }
    running_aggs = Running(sums={"earlier": "opens"}, maxima={"opened_at": "opening"})
    cumulative_df = running_aggs.over_integers(
        depth_df.filter(is_record_start | (depth > 0)).withColumns(start_markers),
        [FILE_PATH],
        "piece",
    )
    record_no = F.max(F.col("earlier") + F.col("opens")).alias("record_no")
    return reassemble_records(
        cumulative_df, F.coalesce("opening", "opened_at"), "piece", "", record_no
    ).select(
        F.col("record").alias("request_id"),
        F.col(FILE_PATH).alias("file_path"),
        "record_no",
        token.alias("payload"),
    )


def is_multiline_json(spark: SparkSession, path: str) -> bool:
    """Return whether the first line suggests a JSON array or a pretty-printed object rather than JSON Lines."""
    first_row = (
        spark.read.text(path)
        .select(F.regexp_replace(F.left("value", F.lit(80)), r"\s", ""))
        .first()
    )
    return first_row is not None and (
        first_row[0] in ("[", "{") or first_row[0].startswith("[{")
    )


def _require_well_formed_files(depth_df: DataFrame) -> None:
    separator_text = F.when(
        (F.col("depth") <= 0) & (F.col("step") <= 0), F.col("value")
    ).otherwise("")
    bracket_delta = F.regexp_count(separator_text, F.lit(r"\[")) - F.regexp_count(
        separator_text, F.lit(r"\]")
    )
    trailing_text = F.max_by(
        separator_text, F.when(F.col("value").rlike(r"\S"), F.col("piece"))
    )
    is_complete = (
        (F.sum("step") == 0)
        & (F.sum(bracket_delta) == 0)
        & ~trailing_text.rlike(r",\s*\z")
    )
    files = depth_df.groupBy(FILE_PATH).agg(
        (is_complete & F.every(separator_text.rlike(_SEPARATORS_ONLY_PATTERN))).alias(
            "sound"
        )
    )
    if malformed_file := files.filter(~F.col("sound")).first():
        raise MalformedFileError(
            f"{malformed_file[FILE_PATH]} is cut off, or holds something other than JSON objects."
        )
