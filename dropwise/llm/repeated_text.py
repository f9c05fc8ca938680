"""Deduplicate lines, paragraphs and passages across a corpus, keeping the earliest occurrence.

Units are normalised, hashed and grouped by digest over the whole corpus, and every occurrence except the first by
rank is removed. Besides lines or paragraphs, every sliding window of `passage_words` words is a unit, because a
passage pasted into the middle of a line changes that line's digest.

One window starts at every word, which is too many to shuffle. Each window is therefore assigned an anchor: its
half-length subwindow with the smallest hash. Consecutive windows with the same anchor form a segment, which is hashed
like a line. Equal windows always have the same anchor, so individual windows only need comparing where an anchor has
multiple distinct segments, such as at the ends of a repeated passage. No duplicate window is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    shiftleft,
    struct,
    when,
)

from dropwise.llm.arrays import (
    hash_rows,
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_heads,
    to_list_array,
    to_struct,
    rolling_hashes,
)
from dropwise.llm.id_filter import may_be_among
from dropwise.llm.tables import (
    Workspace,
    scratch,
    stored,
    unused_column_name,
    with_unique_ids,
)
from dropwise.llm.text import Words, limit_batch_bytes, flat_bytes, split_words

_LINE_BREAKS = {"line": 1, "paragraph": 2}
_UNIT_SCHEMA = "doc_id long, rank long, first int, last int, high long, low long"
_REMOVAL_RESULT_TYPE = (
    "struct<text: string, removed: array<struct<start: long, end: long>>>"
)


@dataclass(frozen=True)
class DedupUnits:
    """Configuration for the units of text to deduplicate.

    `kind` is "line", or "paragraph" for text between blank lines. Units shorter than `min_words` words can repeat by
    chance, so they are kept if they occur at most `chance_count` times in the corpus; 1 disables this exemption.
    Passages may span multiple lines; `passage_words=None` disables passage detection.
    Units are compared word by word after NFKC normalisation and lower-casing, so whitespace differences are ignored.
    """

    kind: str = "line"
    min_words: int = 5
    passage_words: int | None = 50
    chance_count: int = 4

    def __post_init__(self):
        if (
            self.kind not in _LINE_BREAKS
            or self.passage_words is not None
            and self.passage_words < 2
        ):
            raise ValueError(f"Not usable units: {self}")


def find_repeated_text(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Return the `doc_id`, deduplicated `text` and `removed` spans of each document.

    `removed` lists zero-based `start` and `end` (exclusive) character offsets into the original text. A removed line
    includes its line ending, and a removed passage includes the whitespace on one side. Occurrences are ordered by
    the integer `rank` (nulls last), then by `doc_id`, then by position. Duplicates within a document are also
    removed, so cyclically repeating text is reduced to its first cycle.

    Null text stays null, and a text may become empty. Rows with a null id are dropped. Rows that share an id are
    deduplicated, keeping the text with the smallest digest.
    """
    df, removal_result = _with_removal_result(docs, units, rank)
    return df.select("doc_id", removal_result.alias("cut")).select("doc_id", "cut.*")


def drop_repeated_text(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Deduplicate `text` as in `find_repeated_text`, preserving all other columns."""
    df, removal_result = _with_removal_result(docs, units, rank)
    return df.withColumn("text", removal_result["text"]).select(docs.columns)


def _with_removal_result(
    docs: DataFrame, units: DedupUnits, rank: Column | None
) -> tuple[DataFrame, Column]:
    """Add a struct column with the cleaned text and removed spans, and return the DataFrame and that column."""
    docs = with_unique_ids(docs)
    text = make_valid_utf8(col("text").cast("string"))
    rank = coalesce((lit(0) if rank is None else rank).cast("long"), lit(2**63 - 1))
    ranked = docs.select(
        col("doc_id").cast("long"), rank.alias("rank"), text.alias("text")
    )

    with scratch(docs.sparkSession, "repeated-text") as workspace:
        units_df = workspace.store(
            ranked.mapInArrow(
                lambda batches: _extract_lines_and_segments(batches, units),
                _UNIT_SCHEMA,
            )
        )
        repeats, first_occurrences = _split_repeats_and_firsts(
            units_df, _max_allowed_occurrences(units), workspace
        )
        if units.passage_words:
            ambiguous_anchors = workspace.store(
                first_occurrences.groupBy("high").count().where("count > 1")
            )
            candidate_spans = workspace.store(
                _spans(first_occurrences.join(ambiguous_anchors, "high", "left_semi"))
            )
            candidate_docs = ranked.where(may_be_among(candidate_spans)).join(
                candidate_spans, "doc_id"
            )
            passages = candidate_docs.mapInArrow(
                lambda batches: _extract_passages(batches, units.passage_words),
                _UNIT_SCHEMA,
            )
            repeats = repeats.union(
                _split_repeats_and_firsts(workspace.store(passages), lit(1), workspace)[
                    0
                ]
            )
        spans = stored(_spans(repeats), "repeated-text")

    result_col = unused_column_name(docs, "cut")
    maybe_affected = may_be_among(spans)
    joined = docs.where(maybe_affected).join(
        spans.toDF("doc_id", result_col), "doc_id", "left"
    )
    cleaned = joined.withColumn(
        result_col,
        arrow_udf(_remove_spans_in_batches, _REMOVAL_RESULT_TYPE)(
            text, col(result_col)
        ),
    )
    unaffected = docs.where(~maybe_affected).withColumn(
        result_col, struct(text, array()).cast(_REMOVAL_RESULT_TYPE)
    )
    return unaffected.unionByName(cleaned), col(result_col)


def _max_allowed_occurrences(units: DedupUnits) -> Column:
    """Return how often a unit may occur without being deduplicated. Passage-length units are never exempt."""
    min_length = min(units.min_words, units.passage_words or units.min_words)
    return when(
        col("last") - col("first") + 1 < min_length, units.chance_count
    ).otherwise(1)


def _split_repeats_and_firsts(
    units_df: DataFrame, max_occurrences: Column, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the later and the first occurrences of each digest, among units with a non-unique `high` half.

    Later occurrences are returned only for digests that occur more than `max_occurrences` times.
    """
    duplicate_keys = workspace.store(
        units_df.groupBy("high").count().where("count > 1").select("high")
    )
    units_df = workspace.store(units_df.join(duplicate_keys, "high", "left_semi"))
    sort_key = struct("rank", "doc_id", "first", "last")
    groups = workspace.store(
        units_df.groupBy("high", "low").agg(
            F.min(sort_key).alias("earliest"), count("*").alias("n")
        )
    )
    repeats = units_df.join(groups, ["high", "low"]).where(
        (sort_key != col("earliest")) & (col("n") > max_occurrences)
    )
    return repeats.select("doc_id", "first", "last"), groups.select(
        "high", "earliest.*"
    )


def _spans(units_df: DataFrame) -> DataFrame:
    """Collect spans per document, packing each unit's first and last word indices into one long."""
    packed = shiftleft(col("first").cast("long"), 32) + col("last")
    return units_df.groupBy("doc_id").agg(collect_list(packed).alias("spans"))


def _unpack_spans(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Unpack spans into batch-relative first and last word indices."""
    offsets, packed = from_list_array(spans)
    doc_starts = words.offsets[offsets_to_segment_ids(offsets)]
    return doc_starts + (packed >> 32), doc_starts + (packed & 0xFFFFFFFF)


def _hash_normalized_words(words: Words) -> np.ndarray:
    normalized = pc.utf8_lower(
        pc.utf8_normalize(words.distinct.cast(pa.large_string()), "NFKC")
    )
    return replace(words, distinct=normalized.cast(pa.large_binary())).fingerprints()[
        words.ids
    ]


def _build_unit_batch(
    batch: pa.RecordBatch, words: Words, first_words, last_words, high, low
) -> pa.RecordBatch:
    """Build unit rows from batch-relative word indices and digest halves. For a segment, `high` is its anchor."""
    doc_indices = np.searchsorted(words.offsets, first_words, "right") - 1
    columns = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "rank": batch["rank"].take(doc_indices),
        "first": (first_words - words.offsets[doc_indices]).astype(np.int32),
        "last": (last_words - words.offsets[doc_indices]).astype(np.int32),
        "high": high.astype(np.int64),
        "low": low.astype(np.int64),
    }
    return pa.record_batch(columns)


def _extract_lines_and_segments(
    batches: Iterable[pa.RecordBatch], units: DedupUnits
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        words = split_words(batch["text"])
        hashes = _hash_normalized_words(words)
        line_ends = np.flatnonzero(flat_bytes(batch["text"])[0] == ord("\n"))
        next_words, newline_counts = np.unique(
            np.searchsorted(words.starts, line_ends), return_counts=True
        )
        boundaries = np.union1d(
            words.offsets, next_words[newline_counts >= _LINE_BREAKS[units.kind]]
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        digests = b"".join(
            xxhash.xxh3_128_digest(hashes[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        )
        yield _build_unit_batch(
            batch,
            words,
            starts,
            ends - 1,
            *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
        )

        if units.passage_words:
            yield _build_unit_batch(
                batch,
                words,
                *_find_anchored_segments(hashes, words.offsets, units.passage_words),
            )


def _find_anchored_segments(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's first and last word indices, its anchor, and the sum of its window hashes."""
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    anchors, window_hashes, anchor_at_start = _runs(hashes, starts, width)
    # End a segment at each occurrence of its anchor so that cyclically repeating text is also detected.
    is_segment_start = (
        run_heads(anchors)
        | run_heads(starts - np.arange(len(starts)))
        | np.roll(anchor_at_start, 1)
    )
    last_words = starts[np.roll(is_segment_start, -1)] + width - 1
    return (
        starts[is_segment_start],
        last_words,
        anchors[is_segment_start],
        np.add.reduceat(window_hashes, np.flatnonzero(is_segment_start)),
    )


def _runs(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each `width`-word window at `starts`, return its anchor, its hash, and whether it starts with the anchor."""
    half_width = covered = width // 2
    min_hashes = half_hashes = rolling_hashes(hashes, half_width)
    while covered < width:
        step = min(covered - half_width + 1, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    anchors = min_hashes[starts]
    subwindow_hashes = [
        half_hashes[starts + offset]
        for offset in sorted({0, half_width, width - half_width})
    ]
    return anchors, hash_rows(subwindow_hashes), anchors == subwindow_hashes[0]


def _extract_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield unit rows for every `width`-word window within each document's `spans`."""
    for batch in limit_batch_bytes(batches):
        words = split_words(batch["text"])
        first_words, last_words = _unpack_spans(batch["spans"], words)
        starts = ranges(first_words, last_words - first_words - width + 2)
        anchors, window_hashes, _ = _runs(_hash_normalized_words(words), starts, width)
        yield _build_unit_batch(
            batch, words, starts, starts + width - 1, window_hashes, anchors
        )


def _remove_spans_in_batches(texts: pa.Array, spans: pa.Array) -> pa.Array:
    batches = limit_batch_bytes([pa.record_batch({"text": texts, "spans": spans})])
    return pa.concat_arrays(
        [_remove_spans(batch["text"], batch["spans"]) for batch in batches]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, (data, offsets) = split_words(texts, lower=False), flat_bytes(texts)
    first_words, last_words = (
        np.sort(indices) for indices in _unpack_spans(spans, words)
    )
    doc_indices = np.searchsorted(words.offsets, first_words, "right") - 1
    is_span_start = run_heads(doc_indices)
    is_span_start[1:] |= first_words[1:] > last_words[:-1] + 1
    doc_indices, first_words, last_words = (
        doc_indices[is_span_start],
        first_words[is_span_start],
        last_words[np.roll(is_span_start, -1)],
    )

    raw, ends = (
        data.tobytes(),
        words.starts[last_words]
        + pc.binary_length(words.distinct).to_numpy()[words.ids[last_words]],
    )
    span_bounds = zip(
        words.starts[first_words].tolist(),
        ends.tolist(),
        offsets[doc_indices].tolist(),
        offsets[doc_indices + 1].tolist(),
    )
    starts, ends = (
        np.array(
            [_extend_over_whitespace(raw, *span) for span in span_bounds], np.int64
        )
        .reshape(-1, 2)
        .T
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))

    cleaned_bytes = b"".join(
        raw[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(raw)])
    )
    buffers = [
        None,
        pa.py_buffer(offsets - lengths_to_offsets(ends - starts)[span_offsets]),
        pa.py_buffer(cleaned_bytes),
    ]
    cleaned = pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        texts.type
    )

    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
    start, end, doc_start = (
        positions - np.searchsorted(continuation_positions, positions)
        for positions in (starts, ends, offsets[doc_indices])
    )
    removed = to_list_array(
        span_offsets, to_struct(start=start - doc_start, end=end - doc_start)
    )
    return to_struct(text=pc.if_else(texts.is_valid(), cleaned, texts), removed=removed)


def _extend_over_whitespace(
    raw: bytes, start: int, end: int, text_start: int, text_end: int
) -> tuple[int, int]:
    """Extend a span over leading whitespace or, if it starts a line, over trailing whitespace and up to one newline."""
    whitespace = b" \t\x0b\x0c\r"
    extended_start = start
    extended_end = end
    while extended_start > text_start and raw[extended_start - 1] in whitespace:
        extended_start -= 1
    if extended_start > text_start and raw[extended_start - 1] != ord("\n"):
        return extended_start, end
    while extended_end < text_end and raw[extended_end] in whitespace:
        extended_end += 1
    if extended_end < text_end and raw[extended_end] != ord("\n"):
        return start, extended_end
    return extended_start, min(extended_end + 1, text_end)
