"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on a few words, so neighbours over the full vocabulary would only match on language and topic. The
vocabulary is therefore limited to words and prefixes that are significantly more frequent in toxic examples. An extra
word-count term reduces the weight of an isolated match in a long text. Document frequencies are computed over the
whole corpus. Neighbour votes are weighted by inverse distance and converted to a probability with Platt scaling,
fitted on the examples' leave-one-out votes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log,
    log2,
    make_valid_utf8,
    size,
)

from dropwise.llm.arrays import (
    count_values_per_segment,
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_list_array,
    to_struct,
)
from dropwise.llm.block_max import BlockMaxIndex
from dropwise.llm.examples import sample_labelled_documents
from dropwise.llm.similarity_sketch import SKETCH_TYPE, SimilarityConfig
from dropwise.llm.tables import Workspace, scratch
from dropwise.llm.text import (
    NOT_ALPHANUMERIC,
    Words,
    batched_udf,
    limit_batch_bytes,
    split_words,
)

MAX_EXAMPLES = 40_000
NEIGHBOURS = 10

_PREFIX_LENGTHS = (4, 5, 6)
_MIN_DISTANCE = 0.05
_DUPLICATE_SIMILARITY = SimilarityConfig(bands=4, band_size=1)
_VECTOR_TYPE = "struct<terms: array<int>, weights: array<double>>"
_SCORE_TYPE = (
    "struct<score: double, terms: array<string>, "
    "neighbours: array<struct<example_id: long, cosine: double, examples: long, toxic: long>>>"
)


@dataclass
class ToxicityModel:
    """A k-NN classifier holding the vocabulary and an example index with one entry per distinct vector."""

    terms: pa.Array  # Prefixes end in "*". The word-count term has index len(terms).
    idf: np.ndarray
    entries: Broadcast  # Index fields, plus each entry's minimum ID, example count and toxic count.
    neighbours: int
    prior: float
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: Column) -> Column:
        """Return a struct of the `score`, the matched `terms` and the `neighbours` that contributed to it.

        The score depends only on the text. It falls back to the prior (the smoothed fraction of toxic examples)
        if the text has no words or the model has no examples.
        """
        return batched_udf(self._score, _SCORE_TYPE)(
            make_valid_utf8(text.cast("string"))
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        offsets, term_ids, weights = _compute_tfidf_vectors(texts, self.terms, self.idf)
        cache, results = {}, []
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            key = term_ids[start:end].tobytes() + weights[start:end].tobytes()
            if key not in cache:
                cache[key] = self.poll(term_ids[start:end], weights[start:end])
            results.append(cache[key])
        votes, entries, cosines = zip(*results)
        neighbour_counts, entries = np.array(
            [len(matches) for matches in entries]
        ), np.concatenate(entries)
        _, ids, example_counts, toxic_counts = self.entries.value
        neighbours = to_struct(
            example_id=ids[entries],
            cosine=np.concatenate(cosines),
            examples=example_counts[entries],
            toxic=toxic_counts[entries],
        )
        in_vocabulary = term_ids < len(self.terms)
        return to_struct(
            score=np.where(
                neighbour_counts > 0,
                _logistic(self.slope * np.array(votes) + self.intercept),
                self.prior,
            ),
            terms=to_list_array(
                lengths_to_offsets(in_vocabulary)[offsets],
                self.terms.take(term_ids[in_vocabulary]),
            ),
            neighbours=to_list_array(lengths_to_offsets(neighbour_counts), neighbours),
        )

    def poll(
        self,
        term_ids: np.ndarray,
        weights: np.ndarray,
        held_out_id: int | None = None,
        held_out_label: int = 0,
    ) -> tuple:
        """Return the distance-weighted fraction of toxic neighbours, their entry indices and cosine similarities.

        Examples with identical vectors share the remaining neighbour slots equally. If `held_out_id` is given,
        one example of that entry is excluded from the vote.
        """
        index_fields, ids, example_counts, toxic_counts = self.entries.value
        entries, cosines = BlockMaxIndex(**index_fields).nearest(
            term_ids, weights, self.neighbours + 1
        )
        is_held_out = ids[entries] == held_out_id
        n_examples = example_counts[entries] - is_held_out
        n_toxic = toxic_counts[entries] - is_held_out * held_out_label
        n_selected = np.diff(
            np.minimum(lengths_to_offsets(n_examples), self.neighbours)
        )
        in_top_k = n_selected > 0
        vote_weights = (n_selected / (1 - cosines + _MIN_DISTANCE))[in_top_k]
        vote = (
            vote_weights
            @ (n_toxic[in_top_k] / n_examples[in_top_k])
            / vote_weights.sum()
            if in_top_k.any()
            else self.prior
        )
        return vote, entries[in_top_k], cosines[in_top_k]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    n_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents from `sample_labelled_documents`. Nonzero labels are toxic.

    The model includes all significant terms and all sampled examples that contain words. Its index is broadcast and
    grows with the number of terms in those examples, so `max_examples` controls its size.
    """
    spark = docs.sparkSession
    with scratch(spark, "toxicity") as workspace:
        sample = sample_labelled_documents(docs, labels, label_col, max_examples)
        sample = workspace.store(
            sample.withColumn("label", (col("label") != 0).cast("int"))
        )
        vocabulary = _select_terms(sample, workspace)
        idf = _compute_idf(docs, vocabulary)

        def vectorise(texts: pa.Array) -> pa.StructArray:
            offsets, term_ids, weights = _compute_tfidf_vectors(texts, vocabulary, idf)
            return to_struct(
                terms=to_list_array(offsets, term_ids.astype(np.int32)),
                weights=to_list_array(offsets, weights),
            )

        vector = batched_udf(vectorise, _VECTOR_TYPE)(col("text")).alias("vector")
        vectors = workspace.store(
            sample.select("doc_id", "label", vector).select(
                "doc_id", "label", "vector.*"
            )
        )
        n_examples, n_toxic = (
            vectors.agg(F.count("*"), F.sum("label")).fillna(0).first()
        )
        entries = vectors.where(size("terms") > 0).groupBy("terms", "weights")
        agg_exprs = (
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("examples"),
            F.sum("label").alias("toxic"),
        )
        entries = workspace.store(entries.agg(*agg_exprs))
        broadcast_index = spark.sparkContext.broadcast(_index(entries, len(idf)))
        model = ToxicityModel(
            vocabulary,
            idf,
            broadcast_index,
            n_neighbours,
            prior=(n_toxic + 0.5) / (n_examples + 2),
        )
        model.slope, model.intercept = _calibrate(model, entries)
        return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `terms` and `neighbours` for every row, including duplicates and null IDs."""
    return docs.select("doc_id", model.score(col("text")).alias("result")).select(
        "doc_id", "result.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Does not shuffle."""
    return docs.where(model.score(col("text"))["score"] < threshold)


def _candidate_terms(words: Words) -> pa.ListArray:
    """Return the candidate terms for each distinct word: the word itself and its prefixes."""
    distinct_words = words.distinct.cast(pa.string())
    prefixes = (
        pc.utf8_slice_codeunits(distinct_words, 0, length) for length in _PREFIX_LENGTHS
    )
    forms = [
        distinct_words,
        *(pc.binary_join_element_wise(prefix, "", "*") for prefix in prefixes),
    ]
    has_form = pc.utf8_length(distinct_words).to_numpy()[:, None] >= np.array(
        [0, *_PREFIX_LENGTHS]
    )
    word_ids, form_ids = np.nonzero(has_form)
    return to_list_array(
        lengths_to_offsets(has_form.sum(axis=1)),
        pa.concat_arrays(forms).take(form_ids * len(distinct_words) + word_ids),
    )


def _term_counts(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies in CSR form (offsets, term IDs, counts), sorted by term ID within each text."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    candidates = _candidate_terms(words)
    term_ids = pc.index_in(candidates.values, vocabulary).fill_null(-1).to_numpy()
    matched_terms = to_list_array(
        lengths_to_offsets(term_ids >= 0)[candidates.offsets.to_numpy()],
        term_ids[term_ids >= 0],
    )
    offsets, term_ids, counts = count_values_per_segment(
        *from_list_array(words.expand(matched_terms))
    )
    lengths = np.diff(words.offsets)
    ends = offsets[1:][lengths > 0]
    term_ids = np.insert(term_ids, ends, len(vocabulary))
    counts = np.insert(counts, ends, lengths[lengths > 0])
    return offsets + lengths_to_offsets(lengths > 0), term_ids, counts


def _compute_tfidf_vectors(
    texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized (1 + ln tf) * idf vectors in CSR form (offsets, term IDs, weights)."""
    offsets, term_ids, counts = _term_counts(texts, vocabulary)
    weights = (1 + np.log(counts)) * idf[term_ids]
    doc_indices = offsets_to_segment_ids(offsets)
    return (
        offsets,
        term_ids,
        weights / np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices],
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over the corpus: 1 + ln((1 + documents with words) / (1 + documents with the term))."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in limit_batch_bytes(batches):
            totals += np.bincount(
                _term_counts(batch["text"], vocabulary)[1], minlength=len(totals)
            )
        yield pa.record_batch({"term": np.arange(len(totals)), "documents": totals})

    texts = docs.select(make_valid_utf8(col("text").cast("string")).alias("text"))
    counts = texts.mapInArrow(count_doc_frequencies, "term long, documents long")
    doc_frequencies = np.zeros(len(vocabulary) + 1)
    for term_id, n_documents in counts.groupBy("term").sum("documents").collect():
        doc_frequencies[term_id] = n_documents
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))


def _select_terms(sample: DataFrame, workspace: Workspace) -> pa.Array:
    """Select terms significantly associated with toxicity, correcting for multiple testing per frequency bucket."""
    # Weight near-duplicates as a single observation; otherwise all their words would appear significant.
    sketch = batched_udf(_DUPLICATE_SIMILARITY.describe, SKETCH_TYPE)(col("text"))
    doc_buckets = workspace.store(
        sample.select("doc_id", "label", explode(sketch["buckets"]).alias("bucket"))
    )
    duplicate_counts = doc_buckets.join(
        doc_buckets.groupBy("bucket", "label").count(), ["bucket", "label"]
    )
    sample_weights = workspace.store(
        duplicate_counts.groupBy("doc_id", "label").agg(
            (1 / F.max("count")).alias("share")
        )
    )

    def count_weighted_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            candidates = _candidate_terms(words)
            encoded = candidates.values.dictionary_encode()
            offsets, word_ids, _ = count_values_per_segment(words.offsets, words.ids)
            terms = replace(words, ids=word_ids, offsets=offsets).expand(
                to_list_array(candidates.offsets, encoded.indices)
            )
            offsets, term_ids, variant_counts = count_values_per_segment(
                *from_list_array(terms)
            )
            sample_weight, label = (
                batch[name].to_numpy()[offsets_to_segment_ids(offsets)]
                for name in ("share", "label")
            )
            # A prefix shared by several distinct words in an example is stronger evidence.
            weighted_tf = sample_weight * (1 + np.log(variant_counts))
            sums = [
                np.bincount(term_ids, weights).astype(float)
                for weights in (sample_weight, weighted_tf, weighted_tf * label)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *sums], ["term", "examples", "seen", "toxic"]
            )

    weighted_sample = sample.join(broadcast(sample_weights), ["doc_id", "label"])
    counts = weighted_sample.mapInArrow(
        count_weighted_terms, "term string, examples double, seen double, toxic double"
    )
    totals = [F.round(F.sum(name), 6).alias(name) for name in counts.columns[1:]]
    counts = workspace.store(counts.groupBy("term").agg(*totals).where("examples > 1"))

    # Long examples contain more terms, so a rare term's base rate is the toxic rate per term, not per example.
    term_base_rate = counts.agg(F.sum("toxic") / F.sum("seen")).first()[0] or 0.0
    example_base_rate = (
        sample_weights.agg(F.sum(col("share") * col("label")) / F.sum("share")).first()[
            0
        ]
        or 0.0
    )
    base_rate = round(max(term_base_rate, example_base_rate), 6)
    if not 0 < base_rate < 1:
        return pa.array([], pa.string())
    rate = col("toxic") / col("seen")
    kl_divergence = rate * log(rate / base_rate) + coalesce(
        (1 - rate) * log((1 - rate) / (1 - base_rate)), lit(0.0)
    )
    scored_terms = counts.withColumns(
        {"surprise": col("seen") * kl_divergence, "octave": floor(log2("examples"))}
    )
    toxic_terms = scored_terms.where(rate >= math.sqrt(base_rate)).join(
        scored_terms.groupBy("octave").count(), "octave"
    )
    significant_terms = toxic_terms.where(col("surprise") > log("count")).orderBy(
        desc("surprise"), "term"
    )
    return pa.array(
        [row.term for row in significant_terms.select("term").collect()], pa.string()
    )


def _index(entries: DataFrame, n_terms: int) -> tuple:
    # Cluster entries by their highest-weighted term to keep most blocks' upper bounds low.
    top_term = array_max(arrays_zip("weights", "terms"))
    table = entries.withColumns(
        {"lead": top_term["terms"], "lead_weight": top_term["weights"]}
    ).toArrow()
    table = table.sort_by(
        [("lead", "ascending"), ("lead_weight", "descending"), ("doc_id", "ascending")]
    )
    (offsets, term_ids), (_, weights) = (
        from_list_array(table[name].combine_chunks()) for name in ("terms", "weights")
    )
    index = BlockMaxIndex.build(offsets, term_ids, weights, n_terms)
    return vars(index), *(
        table[name].to_numpy() for name in ("doc_id", "examples", "toxic")
    )


def _calibrate(model: ToxicityModel, entries: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on leave-one-out votes and return the slope and intercept."""

    def compute_leave_one_out_votes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                vector = np.array(entry["terms"]), np.array(entry["weights"])
                for label, count in enumerate(
                    (entry["examples"] - entry["toxic"], entry["toxic"])
                ):
                    if count:
                        rows.append(
                            (
                                float(model.poll(*vector, entry["doc_id"], label)[0]),
                                label,
                                count,
                            )
                        )
            yield pa.record_batch(list(zip(*rows)), ["vote", "label", "count"])

    vote_rows = entries.mapInArrow(
        compute_leave_one_out_votes, "vote double, label long, count long"
    ).collect()
    votes, labels, counts = np.array(sorted(vote_rows), float).reshape(-1, 3).T
    n_toxic = counts @ labels
    n_non_toxic = counts @ (1 - labels)
    if not n_toxic or not n_non_toxic:
        return 0.0, math.log(model.prior / (1 - model.prior))
    targets = np.where(labels > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coef = np.zeros(2)
    l2_penalty = 1e-3
    for _ in range(50):
        fitted = _logistic(features @ coef)
        hessian = (
            features.T * counts * fitted * (1 - fitted)
        ) @ features + l2_penalty * np.eye(2)
        coef -= np.linalg.solve(
            hessian, features.T @ (counts * (fitted - targets)) + l2_penalty * coef
        )
    # A negative slope would invert the ranking, so treat the votes as uninformative and fall back to the prior.
    return (
        tuple(coef) if coef[0] > 0 else (0.0, math.log(model.prior / (1 - model.prior)))
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
