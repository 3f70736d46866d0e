"""Exact and fuzzy line-level deduplication across the corpus.

Lines within the edit distance threshold are clustered, and the first line of each cluster is kept.
The similarity join follows Li et al., "Pass-Join" (2011): if a line is split into `max_edits + 1`
segments, any similar line must contain one of them unchanged at nearly the same offset. Each
distinct line is therefore indexed by its segments and probes the index with a few substrings. Only
these hashes are shuffled for the whole corpus; text is joined in for candidates only. Large groups
that share a segment, such as templated lines, are split by joining again on their remaining text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    floor,
    length,
    lit,
    ltrim,
    md5,
    octet_length,
    overlay,
    posexplode,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from daybook.llm import arrays
from daybook.llm.bloom import bloom_filter_join
from daybook.llm.corpus import (
    attach_findings,
    deduplicate_by_doc_id,
    let,
    temp_column_name,
    sanitize_text,
)
from daybook.llm.edit_distance import bounded_edit_distance
from daybook.llm.linking import Match, large_group_threshold, find_spanning_edges
from daybook.llm.workers import map_values
from daybook.operators.graph import connected_components
from daybook.operators.joins import broadcast_if_small
from daybook.storage import materialize_as_parquet, checkpoint

_HISTOGRAM_BINS = 64


@dataclass(frozen=True)
class LineMatching:
    """Thresholds for matching duplicate lines. Lengths and edits are measured in code points.

    Blank lines are always kept. Lines shorter than `min_fuzzy_length` require an exact match,
    because a few edits can change their meaning entirely.
    """

    max_edits: int = 2
    min_fuzzy_length: int = 24

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_fuzzy_length:
            raise ValueError("a line must be longer than the edits it may have")


def find_repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Return the location of each duplicate line and of the first line in its cluster.

    The columns are `doc_id`, `line_no`, `first_doc_id`, `first_line_no` and `is_exact` (whether the
    two lines are identical). Lines are split on line feeds and numbered from 0; the first line has
    the lowest `doc_id`, then the lowest `line_no`. Lines are compared without truncation, and null
    or empty text has no lines. Null and duplicate ids are handled by `deduplicate_by_doc_id`; extra
    columns are ignored.
    """
    lines = _explode_lines(deduplicate_by_doc_id(docs))
    hashed_lines = checkpoint(
        lines.select(
            "node",
            octet_length("line").alias("bytes"),
            unhex(md5("line")).alias("digest"),
            _blocking_keys(matching, matching.min_fuzzy_length).alias("keys"),
        )
    )
    exact_duplicates = (
        hashed_lines.groupBy("digest")
        .agg(F.min("node").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    first_occurrences = broadcast_if_small(exact_duplicates.drop("copies"))

    candidates = _build_candidate_groups(
        hashed_lines, first_occurrences, lines, matching
    )
    clusters = connected_components(
        find_spanning_edges(
            candidates, lines, partial(_build_edit_distance_matcher, matching)
        )
    )
    return (
        _with_first_occurrence(hashed_lines, first_occurrences)
        .join(
            broadcast_if_small(clusters.withColumnRenamed("node", "first")),
            "first",
            "left",
        )
        .withColumn("root", coalesce("root", "first"))
        .filter("node != root")
        .selectExpr(
            "node.doc_id",
            "node.line_no",
            "root.doc_id AS first_doc_id",
            "root.line_no AS first_line_no",
            "root = first AS is_exact",
        )
    )


def remove_repeated_lines(
    docs: DataFrame,
    matching: LineMatching = LineMatching(),
    report_as: str | None = None,
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines`, preserving all document columns.

    Text without duplicates, including null, is unchanged; text with every line removed becomes
    empty. If `report_as` is set, that column is added or replaced with an array of removed lines.
    """
    removed_col = temp_column_name()
    annotated = attach_findings(
        deduplicate_by_doc_id(docs), find_repeated_lines(docs, matching), removed_col
    )

    def join_remaining_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), col(removed_col)["line_no"]
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = when(
        size(removed_col) > 0, let(split("text", "\n"), join_remaining_lines)
    )
    cleaned = annotated.withColumn("text", coalesce(deduplicated_text, "text"))
    return (
        cleaned.withColumn(report_as, col(removed_col)) if report_as else cleaned
    ).drop(removed_col)


def segment_keys(lines: pa.Array, max_edits: int, min_length: int) -> pa.Array:
    """Return each line's index keys (its own segments), followed by its probe keys.

    A key hashes the segment text, the segment index and the length of the segment's line, which is
    at least `min_length`. For any two similar lines, the longer one's keys include an index key of
    the other.
    """
    length_diff, segment, shift = np.array(list(_iter_probes(max_edits))).T
    code_points, offsets = arrays.code_points(lines)
    num_segments = max_edits + 1
    line_length = (np.diff(offsets) - 1)[:, None]
    target_length = line_length - length_diff
    starts, ends = (
        shift + n * target_length // num_segments for n in (segment, segment + 1)
    )
    is_valid = (target_length >= min_length) & (starts >= 0) & (ends <= line_length)
    starts, ends = (
        (offsets[:-1, None] + positions)[is_valid] for positions in (starts, ends)
    )
    hashes = arrays.RollingHash(code_points).of_ranges(starts, ends)
    keys = arrays.mix64(hashes + (target_length * num_segments + segment)[is_valid])
    return arrays.list_array(arrays.lengths_to_offsets(is_valid.sum(axis=1)), keys)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, keyed by a `node` struct of `doc_id` and `line_no`."""
    exploded = posexplode(split(sanitize_text(), "\n")).alias("line_no", "line")
    return (
        docs.select(col("doc_id").cast("long"), exploded)
        .filter(ltrim("line", lit(string.whitespace)) != "")
        .select(struct("doc_id", "line_no").alias("node"), "line")
    )


def _with_first_occurrence(df: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Add `first`, the node of the earliest identical line, which may be the row's own node."""
    return df.join(first_occurrences, "digest", "left").withColumn(
        "first", coalesce("first", "node")
    )


def _build_candidate_groups(
    hashed_lines: DataFrame,
    first_occurrences: DataFrame,
    lines: DataFrame,
    matching: LineMatching,
) -> DataFrame:
    """Group distinct lines so that every similar pair shares at least one group."""
    is_large_group = col("lines") > large_group_threshold(lines.sparkSession)
    entry_cols = ["node", "bytes", "digest", posexplode("keys").alias("probe", "group")]
    shared_segments = _find_shared_segments(
        _with_first_occurrence(hashed_lines, first_occurrences)
        .filter("node = first")
        .select(*entry_cols),
        matching,
    )
    matched = bloom_filter_join(
        hashed_lines.select(*entry_cols), shared_segments, "group"
    )
    members = checkpoint(
        _with_first_occurrence(matched, first_occurrences)
        .filter("node = first")
        .drop("digest", "first")
    )
    final_groups, large_groups = [members.filter(~is_large_group)], members.filter(
        is_large_group
    )
    while large_groups.count():
        if "line" not in large_groups.columns:
            large_groups = lines.join(broadcast_if_small(large_groups), "node")
        unsplit, members = _split_large_groups(large_groups, is_large_group, matching)
        needs_split = is_large_group & (col("shortest") > 2 * (matching.max_edits + 1))
        final_groups += [unsplit, members.filter(~needs_split)]
        large_groups = members.filter(needs_split)
    return reduce(
        DataFrame.union, (df.select("group", "node", "bytes") for df in final_groups)
    ).distinct()


def _find_shared_segments(
    entries: DataFrame, matching: LineMatching, *extra_aggs: Column
) -> DataFrame:
    """Return segments indexed by one line and indexed or probed by another, with a `lines` count."""
    is_indexed = bool_or(col("probe") <= matching.max_edits).alias("is_indexed")
    segment_counts = entries.groupBy("group").agg(
        count("*").alias("lines"), is_indexed, *extra_aggs
    )
    return broadcast_if_small(
        segment_counts.filter("lines > 1 AND is_indexed").drop("is_indexed")
    )


def _split_large_groups(
    large_groups: DataFrame, is_large_group: Column, matching: LineMatching
) -> tuple[DataFrame, DataFrame]:
    """Split large groups, except where splitting would increase the number of candidate pairs.

    Return the members of the unsplit groups and the members of the new subgroups.
    """
    remainders = _strip_shared_text(large_groups, matching)
    entries = (
        checkpoint(
            remainders.withColumn("keys", _blocking_keys(matching, min_length=0))
        )
        .select("*", posexplode("keys").alias("probe", "key"))
        .withColumnsRenamed({"group": "parent", "lines": "parent_lines"})
        .withColumn("group", xxhash64("parent", "key"))
    )
    parent_group = F.min(struct("parent", "parent_lines")).alias("origin")
    shared_segments = _find_shared_segments(
        entries, matching, parent_group, F.min(length("line")).alias("shortest")
    )
    unsplit_parents = broadcast_if_small(
        shared_segments.filter(is_large_group)
        .groupBy("origin.parent")
        .agg(F.sum(F.pow(col("lines") / col("origin.parent_lines"), 2)).alias("growth"))
        .filter("growth > 1")
    )
    members = entries.join(shared_segments, "group").join(
        unsplit_parents, "parent", "left_anti"
    )
    return (
        remainders.join(unsplit_parents.withColumnRenamed("parent", "group"), "group"),
        materialize_as_parquet(
            members.select(
                "group", "node", "bytes", "probe", "line", "lines", "shortest"
            )
        ),
    )


def _strip_shared_text(members: DataFrame, matching: LineMatching) -> DataFrame:
    """Remove the group's segment from each `line`, then the group's common prefix and suffix.

    Removing the segment preserves the edit distance between lines that align on it.
    """
    num_segments = matching.max_edits + 1
    length_diff, segment, shift = (
        lit(list(values))[col("probe")]
        for values in zip(*_iter_probes(matching.max_edits))
    )
    target_length = length("line") - length_diff
    start, end = (
        floor(n * target_length / num_segments) + shift for n in (segment, segment + 1)
    )
    remainder = overlay(
        "line", lit(""), (start + 1).cast("int"), (end - start).cast("int")
    )
    remainders = checkpoint(
        members.select("group", "node", "bytes", "lines", remainder.alias("line"))
    )

    def common_prefix_lengths(pairs: pa.Array) -> pa.Array:
        return pa.array(
            [len(commonprefix(pair)) for pair in pairs.to_pylist()], pa.int32()
        )

    # The common prefix of the lexicographic min and max is the common prefix of the whole group.
    affix_cols = {"head": col("line"), "tail": reverse("line")}
    min_max_aggs = (
        array(F.min(text), F.max(text)).alias(name) for name, text in affix_cols.items()
    )
    length_cols = (
        map_values(col(name), common_prefix_lengths, "int").alias(name)
        for name in affix_cols
    )
    affix_lengths = broadcast_if_small(
        remainders.groupBy("group").agg(*min_max_aggs).select("group", *length_cols)
    )
    stripped_line = expr(
        "substring(line, head + 1, greatest(length(line) - head - tail, 0))"
    )
    return (
        remainders.join(affix_lengths, "group")
        .withColumn("line", stripped_line)
        .drop(*affix_cols)
    )


def _iter_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield `(length_diff, segment, shift)` probes for segments of a line `length_diff` shorter.

    Some segment n is unchanged, with at most n edits before it and the remaining edits after it,
    which bounds its shift from both sides. The line's own segments are yielded first.
    """
    segments = range(max_edits + 1)
    yield from ((0, segment, 0) for segment in segments)
    for length_diff in range(max_edits + 1):
        for segment in segments:
            for shift in range(-segment, segment + 1):
                if abs(length_diff - shift) <= max_edits - segment and (
                    length_diff or shift
                ):
                    yield length_diff, segment, shift


def _blocking_keys(matching: LineMatching, min_length: int) -> Column:
    compute_keys = partial(
        segment_keys, max_edits=matching.max_edits, min_length=min_length
    )
    return map_values(col("line"), arrays.with_slicing(compute_keys), "array<long>")


def _build_edit_distance_matcher(matching: LineMatching, lines: np.ndarray) -> Match:
    """Build an edit distance matcher that prefilters pairs by their character histograms."""
    max_edits = matching.max_edits
    code_points, offsets = arrays.code_points(pa.array(lines, pa.string()))
    bins = (
        arrays.parent_indices(np.diff(offsets)) * _HISTOGRAM_BINS
        + code_points % _HISTOGRAM_BINS
    )
    histograms = np.bincount(bins, minlength=len(lines) * _HISTOGRAM_BINS).reshape(
        len(lines), -1
    )

    def match(index: int, candidates: np.ndarray) -> np.ndarray:
        matches = (
            np.abs(histograms[candidates] - histograms[index]).sum(axis=1)
            <= 2 * max_edits
        )
        for i in np.flatnonzero(matches):
            matches[i] = (
                bounded_edit_distance(lines[index], lines[candidates[i]], max_edits)
                <= max_edits
            )
        return matches

    return match
