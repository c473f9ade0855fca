"""Exact substring deduplication: remove every long byte string that occurs more than once, using suffix arrays.

A single suffix array cannot span a cluster, so the corpus is sharded by content: identical windows have identical
anchors (``anchors.py``), and all excerpts with the same anchor go to the same shard. An anchor that occurs once
cannot be part of a repeat, so most text is never sorted or shuffled. Windows whose hash is unique within their
shard are filtered out too. The rest of each shard goes through induced sorting (``induced_sort.py``), and its
longest common prefix (LCP) array identifies the repeated windows. Hashes are only used for partitioning and for
filtering out unique windows, so the result is exact. Window length can be measured in words instead of bytes
(``units.py``).
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.llm.anchors import anchor_segments, window_hashes
from tallyrisk.llm.batches import positions_within_groups
from tallyrisk.llm.expressions import (
    covered_length,
    gaps_between,
    let,
    merge_spans,
    empty_spans,
    span,
    text_key,
    text_or_empty,
)
from tallyrisk.llm.frames import with_lookup
from tallyrisk.llm.induced_sort import sort_suffixes
from tallyrisk.llm.suffix_queue import Workspace
from tallyrisk.llm.units import Bytes, JoinedTexts, Symbols
from tallyrisk.operators.rows import union_all, make_unique_column_name
from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import PARTITIONS_SETTING, materialize_to_parquet, get_shared_dir
from tallyrisk.sources.filesystem import qualify_path

# Number of candidate positions per anchor, for the first pass and for each pass that splits skewed anchors. With a
# single candidate the anchor is the hash of the whole window, so its excerpts are identical and deduplicate to one.
_ANCHOR_CHOICES = (256, 16, 1)

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats: strings of ``window`` symbols that start at two or more positions.

    ``unit`` selects the symbol type, ``Bytes`` or ``Words``. The other fields never affect the result.

    ``shard_bytes`` is the target shard size, and an anchor with more distinct text than that is split. A shard's
    queues spill to ``spill_folder``, which must be mounted on every executor. It defaults to the session's shared
    directory. If that is not a mounted path, the queues stay in memory and use about 40 times the shard size.
    """

    window: int = 400
    shard_bytes: int = 2 * 2**20
    spill_folder: str | None = None
    unit: type[Symbols] = Bytes


def remove_repeats(
    documents: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    text_col: str = "text",
    report: RepeatSearchConfig | None = None,
) -> DataFrame:
    """Remove every occurrence of each repeat from the text, including the first, and return all rows.

    Adds ``n_bytes`` (original length), ``n_removed``, ``removed_spans`` (maximal UTF-8 byte ranges) and
    ``kept_bytes``, overwriting input columns with those names. The text is replaced by ``kept_bytes`` minus any
    partial characters left at span boundaries. A repeat may overlap itself, but never crosses documents. Null
    text stays null and counts as zero bytes. Duplicate rows count as repeats of each other, and ids are ignored.

    ``report`` configures a second, report-only search of the original texts. It adds ``n_reported`` and
    ``reported_spans``: the bytes it would remove, whether or not ``config`` removes them.
    """
    configs = {"removed": config} | ({"reported": report} if report else {})
    if any(cfg.window < 1 or cfg.shard_bytes < cfg.window for cfg in configs.values()):
        raise ValueError("The window must be positive, and no larger than a shard.")
    spans_col = make_unique_column_name("spans", documents)
    data = text_or_empty(text_col).cast("binary")
    texts = documents.select(text_key(data).alias("text_key"), data.alias("data"))
    annotated = with_lookup(
        documents, spans_col, text_key(data), _find_spans_by_text(texts, configs)
    )

    spans = F.coalesce(F.col(spans_col)["removed"], empty_spans())
    kept_segments = let(
        data,
        lambda text_bytes: _slice_spans(
            text_bytes, gaps_between(spans, F.length(text_bytes))
        ),
    )
    valid_segments = F.transform(kept_segments, _trim_invalid_utf8)
    output_cols = {
        text_col: F.when(F.size(spans) == 0, F.col(text_col)).otherwise(
            F.concat_ws("", valid_segments)
        ),
        "n_bytes": F.octet_length(text_or_empty(text_col)).cast("long"),
        "n_removed": covered_length(spans),
        "removed_spans": spans,
        "kept_bytes": F.concat_ws("", kept_segments).cast("binary"),
    }
    if report:
        reported_spans = F.coalesce(F.col(spans_col)["reported"], empty_spans())
        output_cols |= {
            "n_reported": covered_length(reported_spans),
            "reported_spans": reported_spans,
        }
    return annotated.withColumns(output_cols).drop(spans_col)


def _find_spans_by_text(
    texts: DataFrame, configs: dict[str, RepeatSearchConfig]
) -> DataFrame:
    """Return the ``text_key`` of each text containing a repeat, with a struct of the merged spans per search."""
    spans = union_all(
        _find_repeated_spans(texts, config).toDF("text_key", name)
        for name, config in configs.items()
    )
    merged_spans = (merge_spans(F.collect_set(name)).alias(name) for name in configs)
    return spans.groupBy("text_key").agg(F.struct(*merged_spans))


def _find_repeated_spans(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the ``text_key`` and ``span`` of each run of repeated windows."""
    num_choices, *remaining_choices = (
        min(limit, (2 * config.window + 2) // 3) for limit in _ANCHOR_CHOICES
    )
    occurrences = _find_candidate_excerpts(texts, config, num_choices)
    span_dfs = []
    while True:
        excerpts = _deduplicate_excerpts(occurrences)
        is_skewed = (F.col("anchor_bytes") > config.shard_bytes) & F.lit(
            bool(remaining_choices)
        )
        repeats = _find_repeats_in_excerpts(excerpts.filter(~is_skewed), config)
        matches = join_lookup(
            occurrences.select("excerpt_key", "text_key", "start"),
            repeats,
            "excerpt_key",
        )
        span_dfs.append(
            matches.select(
                "text_key",
                span(F.col("start") + F.col("first"), F.col("start") + F.col("end")),
            )
        )
        skewed_excerpts = excerpts.filter(is_skewed)
        if skewed_excerpts.isEmpty():
            break
        _LOG.info(
            "Splitting the anchors that have more than %d bytes of distinct text",
            config.shard_bytes,
        )
        occurrences = _split_skewed_excerpts(
            occurrences, skewed_excerpts, config, remaining_choices.pop(0)
        )
    return union_all(df.toDF("text_key", "span") for df in span_dfs)


def _find_candidate_excerpts(
    texts: DataFrame, config: RepeatSearchConfig, num_choices: int
) -> DataFrame:
    """Extract each segment whose anchor occurs more than once, for every row of ``texts`` that contains it."""
    segments = anchor_segments(F.col("data"), config.unit, config.window, num_choices)
    anchored = materialize_to_parquet(texts.select("text_key", F.inline(segments)))
    repeated = _filter_repeated_anchors(anchored)
    segments_by_text = repeated.groupBy("text_key").agg(
        F.collect_set(F.struct("anchor", "start", "size"))
    )
    candidates = with_lookup(
        texts, "wanted", F.col("text_key"), segments_by_text
    ).select("text_key", "data", F.inline("wanted"))
    return _materialize_occurrences(
        candidates,
        F.col("start"),
        F.substring("data", F.col("start") + 1, F.col("size")),
    )


def _split_skewed_excerpts(
    occurrences: DataFrame,
    skewed_excerpts: DataFrame,
    config: RepeatSearchConfig,
    num_choices: int,
) -> DataFrame:
    """Split the occurrences of ``skewed_excerpts`` into shorter segments with longer anchors."""
    skewed_occurrences = join_lookup(
        occurrences, skewed_excerpts.select("anchor").distinct(), "anchor", "left_semi"
    )
    segments = F.inline(
        anchor_segments(F.col("excerpt"), config.unit, config.window, num_choices)
    )
    exploded = skewed_occurrences.select(
        "text_key", "excerpt", F.col("start").alias("base"), segments
    )
    sub_excerpt = F.substring("excerpt", F.col("start") + 1, F.col("size"))
    split_excerpts = materialize_to_parquet(
        exploded.withColumns(
            {"excerpt": sub_excerpt, "start": F.col("base") + F.col("start")}
        )
    )
    return _materialize_occurrences(
        _filter_repeated_anchors(split_excerpts), F.col("start"), F.col("excerpt")
    )


def _filter_repeated_anchors(segments: DataFrame) -> DataFrame:
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings")
    )
    return join_lookup(
        segments,
        anchor_counts.filter("sightings > 1").select("anchor"),
        "anchor",
        "left_semi",
    )


def _materialize_occurrences(
    segments: DataFrame, start: Column, excerpt: Column
) -> DataFrame:
    occurrences = segments.select(
        "text_key", "anchor", start.alias("start"), excerpt.alias("excerpt")
    )
    return materialize_to_parquet(
        occurrences.withColumn("excerpt_key", text_key(F.col("excerpt")))
    )


def _deduplicate_excerpts(occurrences: DataFrame) -> DataFrame:
    """Return distinct excerpts with their count (``copies``) and their total size per anchor (``anchor_bytes``)."""
    excerpt_counts = occurrences.groupBy("anchor", "excerpt_key", "excerpt").agg(
        F.count("*").alias("copies")
    )
    distinct = materialize_to_parquet(
        excerpt_counts.withColumn("size", F.length("excerpt"))
    )
    return join_lookup(
        distinct,
        distinct.groupBy("anchor").agg(F.sum("size").alias("anchor_bytes")),
        "anchor",
    )


def _find_repeats_in_excerpts(
    excerpts: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return the ``excerpt_key`` and byte range ``[first, end)`` of each run of repeated windows."""
    spark = excerpts.sparkSession
    workspace = Workspace(config.spill_folder or _get_mounted_shared_dir(spark))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, config.shard_bytes):
            yield _find_repeated_runs(shard, config.unit, config.window, workspace)

    # If an anchor's excerpts are all duplicates of each other, every window repeats and sorting can be skipped.
    is_known_repeat = (F.col("copies") > 1) & (F.col("size") == F.col("anchor_bytes"))
    known_repeats = excerpts.filter(is_known_repeat).select(
        "excerpt_key", F.lit(0).alias("first"), F.col("size").alias("end")
    )
    candidates = excerpts.filter(~is_known_repeat).select(
        "anchor", "excerpt_key", "excerpt", "copies"
    )
    partitioned = candidates.repartition(
        int(spark.conf.get(PARTITIONS_SETTING)), "anchor"
    ).sortWithinPartitions("anchor")
    return known_repeats.union(
        partitioned.mapInArrow(search_shards, "excerpt_key binary, first int, end int")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[dict]]:
    """Group rows sorted by anchor into shards of about ``shard_bytes``, without splitting an anchor."""
    shard, size = [], 0
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: row["anchor"],
    ):
        for row in rows:
            shard.append(row)
            size += len(row["excerpt"])
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _find_repeated_runs(
    shard: list[dict], unit: type[Symbols], window: int, workspace: Workspace
) -> pa.RecordBatch:
    excerpts = JoinedTexts([row["excerpt"] for row in shard], unit, window)
    is_repeated = excerpts.is_window & excerpts.for_each_symbol(
        [row["copies"] > 1 for row in shard]
    )
    is_candidate = _duplicate_hash_mask(
        window_hashes(excerpts.symbols, window), excerpts.is_window
    )

    # Deduplicate runs of candidates, as with whole excerpts, so that only one copy of each is sorted.
    codes, seen = excerpts.symbols.codes(), {}
    for start, end in _find_true_runs(is_candidate).tolist():
        first_start = seen.setdefault(codes[start : end + window - 1].tobytes(), start)
        if first_start < start:
            is_repeated[start:end] = is_repeated[
                first_start : first_start + end - start
            ] = True
            is_candidate[start:end] = False

    # Identical windows are adjacent in the suffix array once non-candidate suffixes are filtered out.
    covered = _covered_positions(is_candidate, window)
    suffix_array, lcp = sort_suffixes(codes[covered], workspace)
    last_suffix, last_group, group_offset = 0, -1, 0
    for block in workspace.blocks(len(covered)):
        positions = covered[suffix_array[block]]
        groups = group_offset + np.cumsum(lcp[block] < window)
        group_offset = groups[-1]
        is_window = is_candidate[positions]
        windows = np.append(last_suffix, positions[is_window])
        groups = np.append(last_group, groups[is_window])
        duplicate_indices = np.flatnonzero(groups[:-1] == groups[1:])
        is_repeated[windows[duplicate_indices]] = is_repeated[
            windows[duplicate_indices + 1]
        ] = True
        last_suffix, last_group = windows[-1], groups[-1]

    excerpt_indices, starts, ends = excerpts.locate(*_find_true_runs(is_repeated).T)
    return pa.record_batch(
        {
            "excerpt_key": pa.array(
                [shard[index]["excerpt_key"] for index in excerpt_indices], pa.binary()
            ),
            "first": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _duplicate_hash_mask(hashes: np.ndarray, is_window: np.ndarray) -> np.ndarray:
    """Return a mask of the start positions of windows that share their hash with another window."""
    positions = np.flatnonzero(is_window)
    positions = positions[hashes[positions].argsort()]
    duplicate_indices = np.flatnonzero(np.diff(hashes[positions]) == 0)
    is_duplicate = np.zeros_like(is_window)
    is_duplicate[positions[duplicate_indices]] = is_duplicate[
        positions[duplicate_indices + 1]
    ] = True
    return is_duplicate


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the ``[start, end)`` range of each run of true values. The last value of ``mask`` must be false."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)


def _covered_positions(is_window: np.ndarray, window: int) -> np.ndarray:
    """Return the positions covered by at least one window, in ascending order."""
    starts = np.flatnonzero(is_window)
    sizes = np.minimum(np.diff(starts, append=len(is_window)), window)
    return starts.repeat(sizes) + positions_within_groups(sizes)


def _get_mounted_shared_dir(spark: SparkSession) -> str | None:
    location = urlsplit(qualify_path(spark, get_shared_dir(spark)))
    return location.path if location.scheme == "file" else None


def _slice_spans(data: Column, spans: Column) -> Column:
    """Extract the bytes of each span, cast to string for concatenation. The strings may not be valid UTF-8."""
    return F.transform(
        spans,
        lambda s: F.substring(data, s["start"] + 1, s["end"] - s["start"]).cast(
            "string"
        ),
    )


def _trim_invalid_utf8(piece: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(piece),
        F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}")),
    )
