"""A fastText-style quality classifier based on supervised subword embeddings (Joulin et al., 2016).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the mean
of its feature embeddings, and a softmax layer outputs the probability of each label. Case and punctuation are
preserved because they are strong quality signals. Training is data-parallel: each task runs stochastic gradient
descent on its shard of the examples, and the weights are averaged periodically.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
)

from dropwise.llm.arrays import (
    hash_rows,
    from_list_array,
    mix64,
    offsets_to_segment_ids,
    to_list_array,
)
from dropwise.llm.examples import sample_labelled_documents
from dropwise.llm.tables import scratch
from dropwise.llm.text import (
    Words,
    batched_udf,
    limit_batch_bytes,
    code_points,
    split_words,
)

MAX_EXAMPLES = 20_000

_REPEAT = 0
_WORKER_BYTES = 8 * 2**20
_FEATURE_BYTES = 2**19


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. The model size bounds how much data is broadcast and collected.

    In each averaging round, a task trains for `epochs` epochs, or more if needed to reach `min_steps` steps.
    """

    buckets: int = 2**18
    dimensions: int = 8
    shortest_gram: int = 2
    longest_gram: int = 4
    averagings: int = 2
    epochs: int = 2
    min_steps: int = 1_500
    learning_rate: float = 3.0
    seed: int = 0

    def word_features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and hash buckets for each distinct word's features: the word and its space-padded n-grams."""
        word_strings = words.distinct.cast(pa.string())
        char_codes, offsets = code_points(
            pc.binary_join_element_wise("", word_strings, "", " ")
        )
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(char_codes)
        )
        ngram_sizes = np.arange(self.shortest_gram, self.longest_gram + 1)
        features, is_valid = (
            np.zeros((len(char_codes), len(ngram_sizes) + 1), dtype)
            for dtype in (np.int32, bool)
        )
        features[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
            self._bucket(words.fingerprints()),
            True,
        )
        hashes = np.zeros(len(char_codes), np.uint64)
        for size in range(1, self.longest_gram + 1):
            hashes = mix64(hashes ^ np.roll(char_codes, 1 - size).view(np.uint64))
            if (column := size - self.shortest_gram) >= 0:
                features[:, column], is_valid[:, column] = (
                    self._bucket(hashes),
                    remaining_chars >= size,
                )
        valid_indices = np.flatnonzero(is_valid)
        return (
            np.searchsorted(valid_indices, offsets * features.shape[1]),
            features.ravel()[valid_indices],
        )

    def pair_features(self, words: Words) -> np.ndarray:
        """Return the hash bucket of the bigram ending at each word.

        A word identical to the previous one gets a fixed bucket as its only feature, so the model learns from
        the repetition itself rather than from the particular words repeated.
        """
        hashes = words.fingerprints()[words.ids]
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
        return np.where(
            hashes == prev_hashes,
            np.int32(_REPEAT),
            self._bucket(hash_rows([prev_hashes, hashes])),
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).astype(np.int32)


@dataclass
class QualityModel:
    settings: QualitySettings
    labels: list[int]
    weights: Broadcast  # Embedding table, output layer weights and output bias.

    def probabilities(self, text: Column) -> Column:
        """Return the probability of each of `labels`. Null texts and texts without words embed as the zero vector."""
        return batched_udf(self._probabilities, "array<double>", 2**21)(
            make_valid_utf8(text.cast("string"))
        )

    def score(self, text: Column, label: int = 1) -> Column:
        return self.probabilities(text)[self.labels.index(label)]

    def _probabilities(self, texts: pa.Array) -> pa.ListArray:
        embeddings, output_weights, bias = self.weights.value
        words = split_words(texts, lower=False)
        offsets, features = self.settings.word_features(words)
        bigrams = self.settings.pair_features(words)
        doc_indices = offsets_to_segment_ids(words.offsets)
        non_repeat_mask = bigrams != _REPEAT
        feature_counts = np.maximum(
            np.bincount(
                doc_indices,
                non_repeat_mask * np.diff(offsets)[words.ids] + 1,
                len(texts),
            ),
            1,
        )
        # The output layer is linear, so apply it once to the embedding table instead of to each document embedding.
        logits = np.empty((len(texts), len(bias)))
        for class_index, bucket_logits in enumerate(
            (output_weights @ embeddings.T).astype(float)
        ):
            word_logits = np.add.reduceat(bucket_logits[features], offsets[:-1])
            logits[:, class_index] = (
                np.bincount(
                    doc_indices,
                    non_repeat_mask * word_logits[words.ids] + bucket_logits[bigrams],
                    len(texts),
                )
                / feature_counts
            )
        return to_list_array(
            np.arange(len(texts) + 1) * len(bias), _softmax(logits + bias).ravel()
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a classifier on at most `max_examples` documents selected by `sample_labelled_documents`.

    Labels may be any integers, and the model's classes always include 0 and 1. With no training examples, it
    predicts a uniform distribution. The result depends only on the examples, not on how they are partitioned.
    """
    sc = docs.sparkSession.sparkContext
    with scratch(docs.sparkSession, "quality") as workspace:
        sample = workspace.store(
            sample_labelled_documents(docs, labels, label, max_examples)
        )
        observed_labels, total_bytes = sample.agg(
            collect_set("label"), F.sum(octet_length("text") + 1)
        ).first()
        classes = sorted({0, 1, *observed_labels})
        model = QualityModel(
            settings, classes, sc.broadcast(_initial_weights(settings, len(classes)))
        )
        if total_bytes:
            sharded_examples = sample.withColumn(
                "worker",
                pmod(F.hash("doc_id"), lit(math.ceil(total_bytes / _WORKER_BYTES))),
            )
            for stage in range(settings.averagings):
                model = QualityModel(
                    settings,
                    classes,
                    sc.broadcast(_train_stage(sharded_examples, model, stage)),
                )
        return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` (the probability of label 1) for every row, including duplicates and null ids."""
    return docs.select("doc_id", model.score(col("text")).alias("score"))


def _initial_weights(settings: QualitySettings, n_classes: int) -> list[np.ndarray]:
    output_weights = np.random.default_rng(settings.seed).normal(
        0, settings.dimensions**-0.5, (n_classes, settings.dimensions)
    )
    embeddings = np.zeros((settings.buckets, settings.dimensions))
    return [
        param.astype(np.float32)
        for param in (embeddings, output_weights, np.zeros(n_classes))
    ]


def _train_stage(
    sharded_examples: DataFrame, model: QualityModel, stage: int
) -> list[np.ndarray]:
    """Train a copy of the model on each worker's shard, then average the weights in chunks on the executors."""

    def train_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        weights = [param.copy() for param in model.weights.value]
        targets = np.searchsorted(model.labels, examples["label"].to_numpy())
        _run_sgd(
            weights,
            list(_iter_feature_bags(examples, model.settings)),
            targets,
            model.settings,
            stage,
        )
        flat_weights = np.concatenate([param.ravel() for param in weights])
        chunks = [chunk.tobytes() for chunk in np.array_split(flat_weights, 32)]
        worker_metadata = {
            "worker": examples["worker"].take([0] * len(chunks)),
            "examples": [len(examples)] * len(chunks),
        }
        return pa.table(
            {"stripe": range(len(chunks)), "values": chunks, **worker_metadata}
        )

    def average_chunk(replicas: pa.Table) -> pa.Table:
        replicas = replicas.sort_by("worker")
        values = [
            np.frombuffer(chunk, np.float32) for chunk in replicas["values"].to_pylist()
        ]
        mean = np.average(
            values, axis=0, weights=replicas["examples"].to_numpy()
        ).astype(np.float32)
        return pa.table({"stripe": replicas["stripe"][:1], "values": [mean.tobytes()]})

    worker_weights = sharded_examples.groupBy("worker").applyInArrow(
        train_shard, "stripe long, values binary, worker int, examples long"
    )
    chunks = sorted(
        worker_weights.groupBy("stripe")
        .applyInArrow(average_chunk, "stripe long, values binary")
        .collect()
    )
    flat_weights = np.frombuffer(b"".join(values for _, values in chunks), np.float32)
    prev_weights = model.weights.value
    params = np.split(
        flat_weights, np.cumsum([param.size for param in prev_weights[:-1]])
    )
    return [
        param.reshape(prev_param.shape)
        for param, prev_param in zip(params, prev_weights)
    ]


def _iter_feature_bags(
    examples: pa.Table, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each example's distinct feature buckets and their relative frequencies."""
    for batch in limit_batch_bytes(examples.to_batches(), _FEATURE_BYTES):
        words = split_words(batch["text"], lower=False)
        bigrams = settings.pair_features(words)
        offsets, features = from_list_array(
            words.where(bigrams != _REPEAT).expand(
                to_list_array(*settings.word_features(words))
            )
        )
        for doc_features in zip(
            np.split(features, offsets[1:-1]), np.split(bigrams, words.offsets[1:-1])
        ):
            buckets, counts = np.unique(
                np.concatenate(doc_features), return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _run_sgd(
    weights: list[np.ndarray],
    feature_bags: list,
    targets: np.ndarray,
    settings: QualitySettings,
    stage: int,
) -> None:
    """Update `weights` in place by stochastic gradient descent on the cross-entropy loss, one example at a time.

    Each embedding has its own AdaGrad step size. With a shared one, frequent features would dominate informative ones.
    """
    embeddings, output_weights, bias = weights
    rng = np.random.default_rng([settings.seed, stage])
    learning_rate = settings.learning_rate / (1 + stage)
    embedding_grad_sq = np.full(len(embeddings), 1e-4, np.float32)
    output_grad_sq = 1.0
    for _ in range(
        max(settings.epochs, math.ceil(settings.min_steps / len(feature_bags)))
    ):
        for example_index in rng.permutation(len(feature_bags)).tolist():
            buckets, frequencies = feature_bags[example_index]
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            logit_grad = _softmax(output_weights @ hidden + bias)
            logit_grad[targets[example_index]] -= 1
            hidden_grad = logit_grad @ output_weights
            embedding_grad_sq[buckets] = bucket_grad_sq = embedding_grad_sq.take(
                buckets
            ) + frequencies**2 * (hidden_grad @ hidden_grad)
            embeddings[buckets] = vectors - np.outer(
                frequencies / np.sqrt(bucket_grad_sq), learning_rate * hidden_grad
            )
            output_grad_sq += float(logit_grad @ logit_grad * (1 + hidden @ hidden))
            step = logit_grad * (learning_rate / math.sqrt(output_grad_sq))
            output_weights -= np.outer(step, hidden)
            bias -= step


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
