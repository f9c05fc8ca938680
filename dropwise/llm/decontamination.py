"""Benchmark decontamination using the Wu-Manber multi-pattern search algorithm.

Matching is word-level: a word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. The patterns
are sliding windows over the benchmark items. A shift table, indexed by the block of words ending at the cursor, skips
positions where no pattern can end. Where the shift is zero, the patterns in that block's bucket are compared directly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_set,
    flatten,
    floor,
    octet_length,
)

from dropwise.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    ranges,
    run_heads,
    slice_by_budget,
    to_list_array,
    to_struct,
)
from dropwise.llm.tables import (
    Workspace,
    select_id_and_text,
    stored,
    text_digest,
    unused_column_name,
    with_running_total,
)
from dropwise.llm.text import NOT_ALPHANUMERIC, batched_udf, split_words

WINDOW_WORDS = 10
SLICE_BYTES = 8 * 2**20

_BLOCK_WORDS = 3
_LANE_WORDS = 256
_COMPARISON_BATCH_SIZE = 2**20
_MATCH_TYPE = "struct<n_words: long, hit_words: array<int>, items: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Report the words in each document that match a window of a benchmark item (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Returns `doc_id`, `n_words`,
    `hit_words` (zero-based positions), `items` (sorted item ids, as strings) and `contaminated`.

    The benchmark is broadcast in slices of about `slice_bytes` of text, and the documents are scanned once per slice.
    Null and empty texts in either input have no words. An item with a null id contributes to `hit_words` but not to
    `items`. Rows with a null `doc_id` are dropped, and rows with the same one are merged, taking the maximum `n_words`.
    """
    docs, workspace = select_id_and_text(docs), Workspace(
        docs.sparkSession, "contamination"
    )
    slice_results = [
        workspace.store(
            docs.select("doc_id", match.alias("match")).select("doc_id", "match.*")
        )
        for match in _iter_match_columns(benchmark, window, slice_bytes)
    ]

    def merge_arrays(name: str) -> Column:
        return array_sort(array_distinct(flatten(collect_set(name)))).alias(name)

    grouped = reduce(DataFrame.unionByName, slice_results).groupBy("doc_id")
    report = grouped.agg(
        F.max("n_words").alias("n_words"),
        merge_arrays("hit_words"),
        merge_arrays("items"),
    )
    return report.withColumn("contaminated", F.size("hit_words") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the rows whose text contains no benchmark window, unchanged. Null texts are kept and ids are ignored.

    The first benchmark slice is applied as a filter, with no shuffle. Each additional slice uses a separate scan, so
    that no task holds more than one slice in memory.
    """
    match_cols = _iter_match_columns(benchmark, window, slice_bytes)
    digest_col = unused_column_name(docs, "digest")
    filtered_docs = docs.where(F.size(next(match_cols)["hit_words"]) == 0)
    hits = (
        docs.where(F.size(match["hit_words"]) > 0).select(
            text_digest().alias(digest_col)
        )
        for match in match_cols
    )
    if digests := [
        stored(slice_hits.distinct(), "contamination") for slice_hits in hits
    ]:
        return filtered_docs.join(
            reduce(DataFrame.union, digests),
            text_digest() == col(digest_col),
            "left_anti",
        )
    return filtered_docs


def _iter_match_columns(
    benchmark: DataFrame, window: int, slice_bytes: int
) -> Iterator[Column]:
    """Yield one match expression over the `text` column per benchmark slice. An empty benchmark has one slice."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.where(col("text") != "").distinct()
    items = with_running_total(
        items, "offset", octet_length("text"), ["item_id", "text"]
    )
    items = items.withColumn("slice", floor(col("offset") / slice_bytes))
    for slice_id in sorted(
        row.slice for row in items.select("slice").distinct().collect()
    ) or [0]:
        slice_items = items.where(col("slice") == slice_id).toArrow()
        yield _build_match_column(
            benchmark.sparkSession.sparkContext.broadcast(
                _compile_benchmark(slice_items, window)
            )
        )


def _build_match_column(broadcast) -> Column:
    return batched_udf(
        lambda texts: _match_texts(texts, *broadcast.value), _MATCH_TYPE
    )(col("text").cast("string"))


@dataclass
class Patterns:
    """Search tables for the distinct patterns of one length. Built per length so short items don't limit all shifts."""

    length: int
    words: np.ndarray  # Concatenated word ids of all items.
    starts: np.ndarray  # Start of each pattern in `words`, ordered by bucket.
    buckets: (
        np.ndarray
    )  # Per block hash, the offset in `starts` of the patterns whose suffix has that hash.
    shifts: np.ndarray  # Per block hash, how far the cursor can safely advance.
    item_offsets: np.ndarray  # Per pattern, its offset in `items`.
    items: np.ndarray  # Indices of the items that contain each pattern.

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> "Patterns":
        block_size = min(_BLOCK_WORDS, length)
        table_size = 1 << max(16, (2 * len(starts)).bit_length())
        suffix_hashes = _block_hashes(words, starts + length, block_size, table_size)
        order = np.lexsort([*(words[starts + i] for i in range(length)), suffix_hashes])
        starts, items, suffix_hashes = starts[order], items[order], suffix_hashes[order]
        distinct_idx = np.flatnonzero(
            np.any([run_heads(words[starts + i]) for i in range(length)], axis=0)
        )
        starts = starts[distinct_idx]
        shifts = np.full(
            table_size, length - block_size + 1, np.min_scalar_type(length)
        )
        for end in range(block_size, length + 1):
            shifts[_block_hashes(words, starts + end, block_size, table_size)] = (
                length - end
            )
        buckets = lengths_to_offsets(
            np.bincount(suffix_hashes[distinct_idx], minlength=table_size)
        ).astype(np.int32)
        return cls(
            length,
            words,
            starts,
            buckets,
            shifts,
            np.append(distinct_idx, len(items)),
            items,
        )

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start positions and pattern indices for all matches in a sequence of word ids."""
        ends, hashes = self._possible_ends(text)
        bucket_sizes = self.buckets[hashes + 1] - self.buckets[hashes]
        for batch in slice_by_budget(bucket_sizes, _COMPARISON_BATCH_SIZE):
            starts = np.repeat(ends[batch] - self.length, bucket_sizes[batch])
            patterns = ranges(self.buckets[hashes[batch]], bucket_sizes[batch])
            for i in range(self.length):
                is_match = text[starts + i] == self.words[self.starts[patterns] + i]
                starts = starts[is_match]
                patterns = patterns[is_match]
            yield starts, patterns

    def _possible_ends(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-shift positions and their block hashes. Vectorized with one cursor per text segment (lane)."""
        block_size = min(_BLOCK_WORDS, self.length)
        cursors = np.arange(self.length, len(text) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(text) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_hashes(text, cursors, block_size, len(self.shifts))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        ends = np.concatenate(candidates)
        return ends, _block_hashes(text, ends, block_size, len(self.shifts))


def _block_hashes(
    words: np.ndarray, ends: np.ndarray, block: int, size: int
) -> np.ndarray:
    return (
        hash_rows([words[ends - lag] for lag in range(1, block + 1)])
        & np.uint64(size - 1)
    ).astype(np.int64)


def _compile_benchmark(
    items: pa.Table, window: int
) -> tuple[pa.Array, pa.Array, list[dict]]:
    """Return the item ids, the benchmark vocabulary, and the `Patterns` fields for each pattern length."""
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, window)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx = np.flatnonzero(lengths == length)
        window_counts = word_counts[item_idx] - length + 1
        starts = ranges(words.offsets[item_idx], window_counts)
        tables.append(
            vars(
                Patterns.build(
                    words.ids, starts, np.repeat(item_idx, window_counts), length
                )
            )
        )
    return items["item_id"].combine_chunks(), words.distinct, tables


def _match_texts(
    texts: pa.Array, item_ids: pa.Array, vocabulary: pa.Array, tables: list[dict]
) -> pa.StructArray:
    words = split_words(texts, NOT_ALPHANUMERIC)
    word_ids = (
        pc.index_in(words.distinct, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()[words.ids]
    )
    is_hit = np.zeros(len(word_ids), bool)
    doc_item_pairs = [np.empty(0, np.int64)]
    for table in (Patterns(**fields) for fields in tables):
        for starts, patterns in table.search(word_ids):
            docs = np.searchsorted(words.offsets, starts, "right") - 1
            within_doc = starts + table.length <= words.offsets[docs + 1]
            for i in range(table.length):
                is_hit[starts[within_doc] + i] = True
            docs, patterns = np.divmod(
                np.unique((docs << 32 | patterns)[within_doc]), 2**32
            )
            item_counts = (
                table.item_offsets[patterns + 1] - table.item_offsets[patterns]
            )
            items = table.items[ranges(table.item_offsets[patterns], item_counts)]
            doc_item_pairs.append(np.unique(np.repeat(docs, item_counts) << 32 | items))
    docs, items = np.divmod(np.unique(np.concatenate(doc_item_pairs)), 2**32)
    has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)[items]
    hits = np.flatnonzero(is_hit)
    hit_offsets = np.searchsorted(hits, words.offsets)
    return to_struct(
        n_words=np.diff(words.offsets),
        hit_words=to_list_array(
            hit_offsets,
            (hits - np.repeat(words.offsets[:-1], np.diff(hit_offsets))).astype(
                np.int32
            ),
        ),
        items=to_list_array(
            lengths_to_offsets(np.bincount(docs[has_id], minlength=len(texts))),
            item_ids.take(items[has_id]),
        ),
    )
