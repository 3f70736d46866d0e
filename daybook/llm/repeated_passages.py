"""Exact substring deduplication across the corpus, using sharded suffix arrays.

The suffix array of a large corpus does not fit on one machine, and sharding by document would miss
duplicates across shards. The corpus is therefore sharded by content:

1. A window is a string of `min_bytes` bytes, and its anchor (minimizer) is the minimum hash of its
   short substrings. Equal windows have equal anchors. Consecutive windows with the same anchor form
   a piece.
2. Piece fingerprints are shuffled by anchor, without the text. A piece with a unique anchor has no
   duplicates, and only the first of several identical pieces needs to be searched.
3. The remaining pieces are partitioned into shards by anchor. Equal windows are adjacent in a
   shard's suffix array, and all but the earliest are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    inline,
    lit,
    make_valid_utf8,
    struct,
    substring,
    transform,
)

from daybook.llm import arrays
from daybook.llm.corpus import deduplicate_by_doc_id, let
from daybook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from daybook.llm.workers import Batches, map_batches
from daybook.operators.joins import MAX_BROADCAST_ROWS
from daybook.storage import checkpoint

SHARD_BYTES = 1 << 20

_MAX_PIECE_WINDOWS = 128
_SAMPLE_FRACTION = 1 / 32
# An anchor is skewed if its distinct pieces would fill a shard, or this fraction of a partition.
_SKEW_PIECE_THRESHOLD = 16_384
_SKEW_PARTITION_FRACTION = 1 / 8
_MIN_SAMPLE_OCCURRENCES = 4

_PIECES_SCHEMA = (
    "anchor long, digest long, doc_id long, start int, windows short, is_copy boolean"
)
_SPANS_SCHEMA = "doc_id long, start int, end int"
_CHUNK_COLUMNS = ["doc_id", "origin", "text"]


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove passages that already occur earlier in the corpus.

    Return one row per document: `doc_id`, `n_bytes`, the `removed` spans, the `kept` bytes and their
    decoded `text`.

    A byte of the UTF-8 text is removed if it lies in a `min_bytes` substring that also starts
    earlier, in the same document or one with a lower id. Occurrences may overlap, never cross
    documents, and are matched against the original input. Spans are maximal and sorted, with an
    exclusive `end`. Where a span splits a character, `text` has a replacement character. Null text
    is treated as empty, and text is never truncated. Null and duplicate ids are handled by
    `deduplicate_by_doc_id`; extra columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string must have at least one byte")
    text_bytes = coalesce("text", lit("")).cast("binary").alias("text")
    texts = deduplicate_by_doc_id(docs).select(col("doc_id").cast("long"), text_bytes)
    spans = (
        _find_repeated_spans(texts, min_bytes)
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    deduplicated = map_batches(
        texts.join(spans.hint("merge"), "doc_id", "left"), _remove_spans, schema
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""
    pieces = _pieces(texts, width, _find_skewed_anchors(texts, width))
    sort_cols = ["anchor", "digest", "doc_id", "start"]
    by_anchor = pieces.repartition("anchor").sortWithinPartitions(*sort_cols)
    candidates = checkpoint(
        map_batches(by_anchor, _filter_candidate_pieces, _PIECES_SCHEMA).selectExpr(
            "if(is_copy, NULL, anchor) AS anchor",
            "doc_id",
            "start",
            f"start + windows + {width - 1} AS end",
        )
    )
    shards = _with_piece_text(candidates.filter("anchor IS NOT NULL"), texts)
    shards = shards.repartition("anchor").sortWithinPartitions("anchor")
    shard_spans = map_batches(shards, partial(_search_shards, width), _SPANS_SCHEMA)
    return shard_spans.unionByName(candidates.filter("anchor IS NULL").drop("anchor"))


def _find_skewed_anchors(texts: DataFrame, width: int) -> np.ndarray:
    """Return anchors with too many distinct pieces for one shard, such as those of boilerplate.

    Skew is estimated from a sample, which affects only partitioning and never the result.
    """
    sample = _pieces(
        texts.sample(_SAMPLE_FRACTION, seed=0), width, np.empty(0, np.int64)
    )
    anchor_counts = checkpoint(
        sample.filter("NOT is_copy")
        .groupBy("anchor")
        .agg(count_distinct("digest").alias("count"))
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces_per_partition = (
        anchor_counts.select(F.sum("count")).first()[0] or 0
    ) / num_partitions
    threshold = min(
        _SKEW_PIECE_THRESHOLD * _SAMPLE_FRACTION,
        _SKEW_PARTITION_FRACTION * pieces_per_partition,
    )
    skewed_anchors = anchor_counts.filter(
        col("count") >= max(threshold, _MIN_SAMPLE_OCCURRENCES)
    )
    top_anchors = skewed_anchors.orderBy(desc("count")).limit(MAX_BROADCAST_ROWS)
    return np.sort(top_anchors.toArrow()["anchor"].to_numpy())


def _pieces(texts: DataFrame, width: int, skewed_anchors: np.ndarray) -> DataFrame:
    broadcast_anchors = texts.sparkSession.sparkContext.broadcast(skewed_anchors)
    # Sorting also makes task retries deterministic: they form the same batches and emit the same rows.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    return map_batches(
        sorted_texts,
        partial(_fingerprint_pieces, width, broadcast_anchors),
        _PIECES_SCHEMA,
    )


def _fingerprint_pieces(
    width: int, skewed_anchors: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Fingerprint pieces, flagging duplicates within a batch and keying them by `doc_id` to avoid skew."""
    for batch in filter(len, batches):
        chunk_pieces = [
            _split_into_pieces(chunk, width, skewed_anchors.value)
            for chunk in _iter_overlapping_chunks(batch, width)
        ]
        anchor, digest, doc_id, start, window_counts = map(
            np.concatenate, zip(*chunk_pieces)
        )
        order = np.argsort(digest, kind="stable")
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = ~arrays.differs_from_previous(
            digest[order], anchor[order]
        )
        yield pa.record_batch(
            {
                "anchor": np.where(is_duplicate, doc_id, anchor),
                "digest": np.where(is_duplicate, 0, digest),
                "doc_id": doc_id,
                "start": start.astype(np.int32),
                "windows": window_counts.astype(np.int16),
                "is_copy": is_duplicate,
            }
        )


def _iter_overlapping_chunks(
    batch: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield size-limited chunks, where `origin` is the byte offset of `text` in its document.

    Long texts are split into overlapping chunks so that each window lies in exactly one chunk.
    """
    for texts in arrays.split_text_batches([batch]):
        # Only the last text in a slice can exceed the slice size.
        last_text = texts["text"][-1].as_buffer()
        chunk_size = arrays.SLICE_BYTES + width - 1
        first_chunks = pc.binary_slice(texts["text"].cast(pa.binary()), 0, chunk_size)
        yield pa.record_batch(
            [texts["doc_id"], pa.repeat(0, len(texts)), first_chunks], _CHUNK_COLUMNS
        )
        for offset in range(
            arrays.SLICE_BYTES, len(last_text) - width + 1, arrays.SLICE_BYTES
        ):
            chunk = last_text[offset : offset + chunk_size].to_pybytes()
            yield pa.record_batch(
                [texts["doc_id"][-1:], [offset], [chunk]], _CHUNK_COLUMNS
            )


def _split_into_pieces(
    batch: pa.RecordBatch, width: int, skewed_anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the anchor, digest, document id, start offset and window count of each piece."""
    data, offsets = arrays.utf8_bytes(batch["text"])
    rolling_hash = arrays.RollingHash(data)
    anchor_bytes = max(width // 3, 1)
    substring_hashes = rolling_hash.of_windows(anchor_bytes)
    min_hashes = _sliding_minimum(substring_hashes, width - anchor_bytes + 1)
    starts, ends = _piece_ranges(
        min_hashes, substring_hashes[: len(min_hashes)] == min_hashes, offsets, width
    )

    # Salt skewed anchors: each window becomes its own piece, with its full hash mixed into the anchor.
    is_skewed = np.zeros(len(starts), bool)
    is_skewed[arrays.find_in_sorted(min_hashes[starts], skewed_anchors)[0]] = True
    piece_counts = np.where(is_skewed, ends - starts, 1)
    window_counts = np.repeat(np.where(is_skewed, 1, ends - starts), piece_counts)
    starts = arrays.expand_ranges(starts, piece_counts)
    digests = rolling_hash.of_ranges(starts, starts + window_counts + (width - 1))
    anchors = min_hashes[starts] ^ np.where(
        np.repeat(is_skewed, piece_counts), digests, 0
    )

    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    doc_ids, chunk_offsets = (
        batch[name].to_numpy()[doc_indices] for name in ("doc_id", "origin")
    )
    return (
        anchors,
        digests,
        doc_ids,
        chunk_offsets + starts - offsets[doc_indices],
        window_counts,
    )


def _piece_ranges(
    anchors: np.ndarray, begins_with_anchor: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return size-limited ranges of consecutive windows that share a text and an anchor.

    In periodic text the anchor recurs, so a run may contain duplicates of its own windows. Such a
    run is also split where its first anchor ends, so it is never discarded as having a unique anchor.
    """
    window_ends = np.maximum(offsets[1:] - width, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([arrays.run_offsets(anchors), offsets, window_ends])
    )
    anchor_ends = np.flatnonzero(begins_with_anchor) + 1
    first_anchor_ends = anchor_ends[
        arrays.differs_from_previous(np.searchsorted(boundaries, anchor_ends))
    ]
    boundaries = arrays.distinct(np.append(boundaries, first_anchor_ends))
    is_within_text = (
        boundaries[:-1]
        < window_ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    return arrays.split_ranges(
        boundaries[:-1][is_within_text],
        boundaries[1:][is_within_text],
        _MAX_PIECE_WINDOWS,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _filter_candidate_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Filter sorted pieces to duplicates and to first occurrences that share an anchor with another.

    Only the latest first occurrence is buffered between batches, so an anchor can have any number
    of pieces.
    """
    pending: list[pa.RecordBatch] = []
    pending_shares_anchor = False
    for batch in batches:
        is_known_duplicate = batch["is_copy"].to_numpy(zero_copy_only=False)
        yield batch.filter(is_known_duplicate)
        pieces = pa.concat_batches([*pending, batch.filter(~is_known_duplicate)])
        keys = (pieces[name].to_numpy() for name in ("anchor", "digest"))
        is_first = arrays.differs_from_previous(*keys)
        duplicates = pieces.filter(~is_first)
        first_occurrences = pieces.filter(is_first)
        yield duplicates.drop_columns("is_copy").append_column(
            "is_copy", pa.repeat(True, len(duplicates))
        )
        if len(first_occurrences):
            shares_prev_anchor = ~arrays.differs_from_previous(
                first_occurrences["anchor"].to_numpy()
            )
            shares_prev_anchor[0] = pending_shares_anchor
            yield first_occurrences[:-1].filter(
                shares_prev_anchor[:-1] | shares_prev_anchor[1:]
            )
            pending = [first_occurrences[-1:]]
            pending_shares_anchor = shares_prev_anchor[-1]
    if pending_shares_anchor:
        yield from pending


def _with_piece_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's `text`, reading each document once regardless of its number of pieces."""

    def extract_pieces(text: Column) -> Column:
        def with_text(piece: Column) -> Column:
            piece_text = substring(
                text, piece["start"] + 1, piece["end"] - piece["start"]
            )
            return piece.withField("text", piece_text)

        return transform("pieces", with_text)

    pieces_agg = collect_list(struct("anchor", "start", "end")).alias("pieces")
    joined = texts.join(
        pieces.groupBy("doc_id").agg(pieces_agg).hint("merge"), "doc_id"
    )
    return joined.select("doc_id", inline(let(col("text"), extract_pieces))).drop("end")


def _search_shards(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard in arrays.rebatch_by_group(batches, ["anchor"], SHARD_BYTES):
        # Sort so that window order within the shard matches corpus order.
        pieces = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = arrays.utf8_bytes(pieces["text"])
        run_starts, run_ends = arrays.find_true_runs(
            _flag_repeated_windows(data, offsets, width)
        )
        piece_indices = np.searchsorted(offsets, run_starts, "right") - 1
        shift = pieces["start"].to_numpy()[piece_indices] - offsets[piece_indices]
        yield pa.record_batch(
            {
                "doc_id": pieces["doc_id"].take(piece_indices),
                "start": (run_starts + shift).astype(np.int32),
                "end": (run_ends + shift + width - 1).astype(np.int32),
            }
        )


def _flag_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of start positions whose window fits within its piece and also occurs earlier."""
    # Reserve two sentinels: 0 terminates the shard and 1 terminates each piece.
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data.astype(np.int16) + 2
    text[offsets[1:] - 1] = 1
    suffix_array = build_suffix_array(text)
    run_starts = np.flatnonzero(
        compute_permuted_lcp(text, suffix_array)[suffix_array] < width
    )

    is_duplicate = np.ones(len(text), bool)
    is_duplicate[np.minimum.reduceat(suffix_array, run_starts)] = False
    is_duplicate[(offsets[1:, None] - np.arange(1, width + 1)).ravel()] = False
    return is_duplicate


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        data, offsets = arrays.utf8_bytes(batch["text"])
        doc_offsets = np.repeat(
            offsets[:-1], batch["starts"].value_lengths().fill_null(0).to_numpy()
        )
        starts = np.sort(batch["starts"].flatten().to_numpy() + doc_offsets)
        ends = np.sort(batch["ends"].flatten().to_numpy() + doc_offsets)
        follows_gap = starts > np.append(-1, ends[:-1])
        starts = starts[follows_gap]
        ends = ends[np.roll(follows_gap, -1)]

        is_boundary = np.zeros(len(data), bool)
        is_boundary[starts] = is_boundary[ends] = True
        keep_mask = ~np.logical_xor.accumulate(is_boundary)
        keep_mask[offsets[1:] - 1] = False
        span_offsets = np.searchsorted(starts, offsets)
        cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
            span_offsets
        ] + np.arange(len(offsets))
        retained_bytes = np.split(data[keep_mask], (offsets - cumulative_removed)[1:-1])

        doc_offsets = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets) - 1,
                "removed": arrays.list_array(span_offsets, spans),
                "kept": pa.array(
                    [doc_bytes.tobytes() for doc_bytes in retained_bytes], pa.binary()
                ),
            }
        )
