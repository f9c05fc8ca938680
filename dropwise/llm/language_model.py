"""An n-gram language model with Katz backoff, for training and scoring on corpora of any size.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which also serves as its start
token. Counts up to `discount_limit` receive Good-Turing discounting. The discounted probability mass of a context is
redistributed to the words unseen in it, in proportion to their lower-order probability:

    P(w | h) = discounted(h w) / count(h)    if h w was seen
             = backoff(h) * P(w | h[1:])     otherwise

`backoff(h)` normalizes each distribution. A context with no discounted mass gets a pseudocount of one, so no text has
zero probability. The discounted unigram mass is assigned to the unknown word. No n-grams are pruned.

Each order is stored as a partitioned table of n-gram counts. Below the highest order, each n-gram also has a
denominator pseudocount and a log10 backoff weight for use as a context. Words are identified by a 64-bit hash.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from dropwise import storage
from dropwise.llm.arrays import lengths_to_offsets, ranges
from dropwise.llm.blocks import BLOCK_SCHEMA, pack_blocks
from dropwise.llm.gram_tables import (
    GramTable,
    LookupResult,
    estimate_bucket_count,
    merge_by_partition,
    look_up,
    partial_sums,
    flat_map_blocks,
    coalesce_blocks,
    store_request_blocks,
)
from dropwise.llm.grouping import Columns, Groups
from dropwise.llm.tables import Workspace, select_id_and_text, scratch
from dropwise.llm.text import limit_batch_bytes, split_words

PART_ROWS = 2**20
CHUNK_BYTES = 5 * 2**20

_PARTS_PER_PASS = 16
_END, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Discounts:
    """Discount amounts for each order, indexed by count from 0, together with the unigram totals."""

    amounts: list[list[float]]
    tokens: int
    words: int
    freed: float

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.array(self.amounts[order - 1]).take(counts, mode="clip")

    def class_of(self, counts: np.ndarray) -> np.ndarray:
        """Clip counts to the discount limit plus one. Clipping does not change a count's discount."""
        return np.minimum(counts, len(self.amounts[0]) - 1)

    @property
    def denominator(self) -> int:
        return self.tokens + (self.freed == 0)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: GramTable
    tables: list[GramTable]
    discounts: Discounts

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `fit_language_model`, even if its directory has been moved."""
        path, meta = storage.qualify_path(spark, path), json.loads(
            storage.read_text(spark, f"{path}/model.json")
        )

        def to_table(fields: dict) -> GramTable:
            return GramTable(
                **fields | {"path": f"{path}/{fields['path'].rpartition('/')[2]}"}
            )

        return cls(
            to_table(meta["vocabulary"]),
            list(map(to_table, meta["tables"])),
            Discounts(**meta["discounts"]),
        )


def fit_language_model(
    docs: DataFrame,
    path: str,
    order: int = 3,
    discount_limit: int = 5,
    part_rows: int = PART_ROWS,
) -> LanguageModel:
    """Count all n-grams and write the model to a new directory, in partitions of up to about `part_rows` entries.

    A null or empty text counts as one end token. Duplicate rows are each counted; rows with a null id are dropped. A
    model fitted on no documents has an empty vocabulary and gives the unknown word probability one.
    """
    spark = docs.sparkSession
    if order < 1:
        raise ValueError("The order must be at least 1")
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    path = storage.qualify_path(spark, path)
    buckets = estimate_bucket_count(select_id_and_text(docs))

    with scratch(spark, "gram-counts") as count_workspace:
        with scratch(spark, "token-ids") as token_workspace:
            with scratch(spark, "words") as word_workspace:
                chunks = store_request_blocks(
                    _tokenize_to_blocks(docs), word_workspace.new_path(), buckets
                )
                totals = chunks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
                word_parts, ngram_parts = (
                    math.ceil((total or 1) / part_rows) for total in totals
                )
                vocabulary = _write_vocabulary(chunks, f"{path}/vocabulary", word_parts)
                corpus = token_workspace.store(_encode_blocks(chunks, vocabulary))
            count_tables = []
            for n in range(1, order + 1):
                table_path = (
                    f"{path}/order-{n}" if n == order else count_workspace.new_path()
                )
                count_tables.append(
                    _write_counts(
                        corpus, n, table_path, word_parts if n == 1 else ngram_parts
                    )
                )
        discounts = _estimate_discounts(spark, count_tables, discount_limit)
        backoff_tables = []
        for contexts, followers in zip(count_tables, count_tables[1:]):
            weighted_blocks = _with_backoff(
                spark, contexts, followers, backoff_tables[-1:], discounts
            )
            table_path = f"{path}/order-{contexts.width}"
            backoff_tables.append(
                GramTable.write(
                    weighted_blocks, table_path, contexts.width, 3, contexts.parts
                )
            )

    model = LanguageModel(vocabulary, [*backoff_tables, count_tables[-1]], discounts)
    storage.write_text(spark, f"{path}/model.json", json.dumps(asdict(model)))
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, passes: int | None = None
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every row with an id, including duplicates.

    `score` is the log10 probability of the whole text; `base_score` is the same under an add-one smoothed unigram
    baseline. Null texts are treated as empty. Documents are scored in `passes` sequential slices, which reduces peak
    disk usage for lookups without affecting results. Large models default to three passes.
    """
    passes = passes or min(3, math.ceil(model.tables[-1].parts / _PARTS_PER_PASS))
    spark = docs.sparkSession
    score_workspace = Workspace(docs.sparkSession, "text-scores")
    buckets = estimate_bucket_count(select_id_and_text(docs))
    results = []
    for pass_idx in range(passes):
        pass_docs = docs.where(pmod(xxhash64("doc_id"), passes) == pass_idx)
        with scratch(spark, "token-ids") as token_workspace:
            with scratch(spark, "words") as word_workspace:
                chunks = store_request_blocks(
                    _tokenize_to_blocks(pass_docs), word_workspace.new_path(), buckets
                )
                corpus = store_request_blocks(
                    _encode_blocks(chunks, model.vocabulary),
                    token_workspace.new_path(),
                    buckets,
                )
            results.append(
                score_workspace.store(
                    _score_blocks(corpus, model, token_workspace.new_path(), buckets)
                )
            )
    return reduce(DataFrame.union, results)


def _score_blocks(
    corpus: DataFrame, model: LanguageModel, path: str, buckets: int
) -> DataFrame:
    """Score encoded blocks, first looking up the highest-order n-grams and storing their counts at `path`.

    Backoff weights take far more space than an n-gram's other values, and only contexts of unseen n-grams need them.
    """
    *lower_tables, highest_table = model.tables
    lookups = [(highest_table, partial(_extract_ngrams, highest_table.width))]

    def append_counts(visit: LookupResult) -> pa.Table:
        return pack_blocks([*visit.block, *visit.found[0]], [visit.part])

    if lower_tables:
        corpus = store_request_blocks(
            look_up(corpus, lookups, append_counts), path, buckets
        )
        lookups = [
            (table, partial(_extract_contexts, table.width, highest_table.width))
            for table in lower_tables
        ]
    return look_up(corpus, lookups, partial(_score, model.discounts), _SCORE_SCHEMA)


def _tokenize_to_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize whole documents into blocks of doc ids, lengths, block-local word ids and 32-bit word hash halves."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(limit_batch_bytes(batches, CHUNK_BYTES)):
            words = split_words(batch["text"])
            hash_halves = words.fingerprints().view(np.uint32).reshape(-1, 2).T
            columns = [
                batch["doc_id"].to_numpy(),
                np.diff(words.offsets),
                words.ids,
                *hash_halves,
            ]
            block = pack_blocks(
                columns, [TaskContext.get().partitionId() << 24 | batch_idx]
            )
            block = block.append_column("n_words", [[len(words.distinct)]])
            yield from block.append_column(
                "n_tokens", [[len(words.ids) + len(batch)]]
            ).to_batches()

    return select_id_and_text(docs).mapInArrow(
        tokenize, f"{BLOCK_SCHEMA}, n_words long, n_tokens long"
    )


def _write_vocabulary(chunks: DataFrame, path: str, num_parts: int) -> GramTable:
    """Write the table that maps word hashes to ids. Frequent words get small ids, which compress well."""

    def count_words(part_id: int, chunk: Columns) -> pa.Table:
        _, _, local_ids, *hash_halves = chunk
        return partial_sums(hash_halves, [np.bincount(local_ids)], num_parts, part_id)

    def assign_ids(part_id: int, columns: Columns) -> Columns:
        words = Groups(columns[:2])
        ranks = np.argsort(np.argsort(-words.sums(columns[2]), stable=True))
        return [*words.keys(), _FIRST_WORD + ranks * num_parts + part_id]

    return GramTable.write(
        merge_by_partition(
            flat_map_blocks(coalesce_blocks(chunks, num_parts), count_words),
            num_parts,
            assign_ids,
        ),
        path,
        2,
        1,
        num_parts,
    )


def _encode_blocks(chunks: DataFrame, vocabulary: GramTable) -> DataFrame:
    """Encode tokenized blocks as document ids, token counts per document, and vocabulary token ids."""

    def encode(visit: LookupResult) -> pa.Table:
        part_id, (doc_ids, lengths, local_ids, *_), [[vocab_ids]], _ = visit
        tokens = np.insert(
            np.maximum(vocab_ids, _UNKNOWN)[local_ids], np.cumsum(lengths), _END
        )
        return pack_blocks([doc_ids, lengths + 1, tokens], [part_id])

    return look_up(chunks, [(vocabulary, lambda chunk: chunk[3:])], encode)


def _select_ngram_ends(order: int, lengths: np.ndarray) -> np.ndarray | slice:
    """Return a mask or slice of the tokens with enough history in their document to end an n-gram of this order."""
    if order <= 2:
        return slice(None)
    mask = np.ones(lengths.sum(), bool)
    mask[ranges(lengths_to_offsets(lengths)[:-1], np.minimum(lengths, order - 2))] = (
        False
    )
    return mask


def _extract_ngrams(order: int, chunk: Columns) -> Columns:
    """Extract a block's n-grams. The final end token wraps around to serve as the first document's start token."""
    _, lengths, tokens = chunk
    ngram_ends = _select_ngram_ends(order, lengths)
    return [np.roll(tokens, lag)[ngram_ends] for lag in reversed(range(order))]


def _extract_contexts(order: int, highest_order: int, counted: Columns) -> Columns:
    """Extract n-grams from a block with counts, flagging those whose next token backs off from the highest order."""
    doc_ids, lengths, tokens, counts = counted
    needs_backoff = np.ones(len(tokens), bool)
    needs_backoff[_select_ngram_ends(highest_order, lengths)] = counts == 0
    needs_weight = np.roll(needs_backoff, -1)[_select_ngram_ends(order, lengths)]
    return [*_extract_ngrams(order, [doc_ids, lengths, tokens]), needs_weight]


def _write_counts(
    corpus: DataFrame, order: int, path: str, num_parts: int
) -> GramTable:
    def sum_counts(_: int, columns: Columns) -> Columns:
        groups = Groups(columns[:order])
        return [*groups.keys(), groups.sums(columns[order])]

    counts = flat_map_blocks(
        corpus,
        lambda part_id, chunk: partial_sums(
            _extract_ngrams(order, chunk), [], num_parts, part_id
        ),
    )
    return GramTable.write(
        merge_by_partition(counts, num_parts, sum_counts), path, order, 1, num_parts
    )


def _estimate_discounts(
    spark: SparkSession, counts: list[GramTable], limit: int
) -> Discounts:
    def build_histogram(_: int, block: Columns) -> pa.Table:
        capped = np.minimum(block[-1], limit + 2)
        count_of_counts = np.bincount(capped)
        tokens = np.bincount(capped, block[-1]).astype(np.int64)
        columns = [
            np.full(len(count_of_counts), len(block) - 1),
            np.arange(len(count_of_counts)),
            count_of_counts,
            tokens,
        ]
        return pa.table(columns, ["width", "seen", "kinds", "tokens"])

    blocks = reduce(DataFrame.union, (table.read(spark) for table in counts))
    histograms = flat_map_blocks(
        blocks, build_histogram, "width long, seen long, kinds long, tokens long"
    ).groupBy("width", "seen")
    count_of_counts, tokens = np.zeros((2, len(counts), limit + 3), np.int64)
    for order, count, *sums in histograms.sum("kinds", "tokens").collect():
        count_of_counts[order - 1, count], tokens[order - 1, count] = sums
    amounts = [
        good_turing_discounts(histogram.tolist(), limit)
        for histogram in count_of_counts
    ]
    return Discounts(
        amounts,
        int(tokens[0].sum()),
        int(count_of_counts[0].sum()),
        float(count_of_counts[0, :-1] @ amounts[0]),
    )


def good_turing_discounts(count_of_counts: list[int], limit: int) -> list[float]:
    """Compute the Katz discount amount for each count from 0 to `limit` + 1, given the number of n-grams per count.

    A count is not discounted if sparse or heavily duplicated data puts its estimate outside (0, count].
    """
    amounts = [0.0] * (limit + 2)
    correction = (
        (limit + 1) * count_of_counts[limit + 1] / count_of_counts[1]
        if count_of_counts[1]
        else 1
    )
    for count in range(1, limit + 1):
        if count_of_counts[count] and correction < 1:
            ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - correction
            ) / (1 - correction)
            amounts[count] = count * (1 - ratio) if 0 < ratio <= 1 else 0.0
    return amounts


def _with_backoff(
    spark: SparkSession,
    contexts: GramTable,
    followers: GramTable,
    shorter: list[GramTable],
    discounts: Discounts,
) -> DataFrame:
    """Add pseudocounts and backoff weights to `contexts`. `shorter` holds the finished table one order lower, if any.

    The n-grams one order higher (`followers`) are aggregated by context and count class, then discounted after the
    shuffle. These small integers compress to a fraction of the size of discounted sums.
    """
    order = contexts.width

    def aggregate_followers(visit: LookupResult) -> pa.Table:
        part_id, block, [[lower_counts]], _ = visit
        count_class = discounts.class_of(block[-1])
        lower_class = discounts.class_of(lower_counts)
        values = [np.ones_like(lower_counts), lower_counts - lower_class]
        return partial_sums(
            block[:order], values, contexts.parts, part_id, [count_class, lower_class]
        )

    def apply_discounts(stats: Columns) -> Columns:
        *keys, count_class, lower_class, num_ngrams, excess_counts = stats
        leftover = num_ngrams * discounts.taken(order + 1, count_class)
        return [
            *keys,
            leftover,
            num_ngrams * (lower_class - discounts.taken(order, lower_class))
            + excess_counts,
        ]

    def request_suffix_counts(block: Columns) -> Columns:
        return [*block[1:order], np.zeros(len(block[0]), bool)]

    def compute_weights(visit: LookupResult) -> pa.Table:
        part_id, (*keys, counts), suffix_values, stats = visit
        defaults = [*keys, np.zeros(len(counts)), np.zeros(len(counts))]
        *group_keys, leftover, seen_mass = (
            map(np.concatenate, zip(defaults, apply_discounts(stats)))
            if stats
            else defaults
        )
        leftover, seen_mass = map(Groups(group_keys).sums, (leftover, seen_mass))
        pseudocounts = ((leftover == 0) & (seen_mass > 0)).astype(np.int64)
        lower_total = (
            suffix_values[0][0] + suffix_values[0][1]
            if suffix_values
            else discounts.denominator
        )
        weights = (
            (leftover + pseudocounts)
            / (counts + pseudocounts)
            * lower_total
            / (lower_total - seen_mass)
        )
        log_weights = np.log10(np.where(seen_mass > 0, weights, 1.0))
        return pack_blocks([*keys, counts, pseudocounts, log_weights], [part_id])

    follower_stats = look_up(
        followers.read(spark),
        [(contexts, lambda block: block[1 : order + 1])],
        aggregate_followers,
    )
    suffix_lookups = [(table, request_suffix_counts) for table in shorter]
    return look_up(
        contexts.read(spark), suffix_lookups, compute_weights, mail=follower_stats
    )


def _score(discounts: Discounts, visit: LookupResult) -> pa.Table:
    _, (doc_ids, lengths, tokens, *highest_order_counts), results, _ = visit
    results = [*results, highest_order_counts] if highest_order_counts else results

    def align_to_tokens(order: int) -> Columns:
        """Return the values of the n-gram ending at each token, or zero if its document has too few earlier tokens."""
        columns = [np.zeros_like(tokens) for _ in results[order - 1]]
        ngram_ends = _select_ngram_ends(order, lengths)
        for column, values in zip(columns, results[order - 1]):
            column[ngram_ends] = values
        return columns

    def compute_log_probs(order: int, counts: np.ndarray) -> np.ndarray:
        discounted_counts = counts - discounts.taken(order, counts)
        if order == 1:
            return np.log10(
                np.where(counts > 0, discounted_counts, discounts.freed or 1)
                / discounts.denominator
            )
        lower_counts, pseudocounts, log_weights = align_to_tokens(order - 1)
        backoff_log_probs = np.roll(log_weights, 1).view(float) + compute_log_probs(
            order - 1, lower_counts
        )
        context_counts = np.maximum(np.roll(lower_counts + pseudocounts, 1), 1)
        return np.log10(
            discounted_counts / context_counts, out=backoff_log_probs, where=counts > 0
        )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

    unigram_counts = results[0][0]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "n_known": sum_by_document(np.sign(unigram_counts)),
            "base_score": sum_by_document(
                np.log10(
                    (unigram_counts + 1) / (discounts.tokens + discounts.words + 1)
                )
            ),
            "score": sum_by_document(
                compute_log_probs(len(results), align_to_tokens(len(results))[0])
            ),
        }
    )
