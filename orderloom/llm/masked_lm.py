"""Score documents by masked pseudo-likelihood, using a model trained on the whole corpus.

Each token is masked in turn and predicted from its left and right context. The softmax is
class-factored (Goodman, 2001): the network predicts the token's frequency class, and the corpus
counts give its probability within that class. The most frequent tokens each get their own class.
Tokens are ASCII-lowercased words hashed into a fixed number of slots, so the model size is
independent of the corpus and there are no out-of-vocabulary tokens.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, spark_partition_id, try_divide

from orderloom.llm.documents import (
    WorkerSingleton,
    group_round_robin,
    assign_shards,
    pack_columns,
    with_text_metrics,
)
from orderloom.llm.window_network import WindowNetwork
from orderloom.llm.words import WHITESPACE_DELIMITED_LOWER, Words, iter_text_chunks
from orderloom.session import get_shuffle_partitions

# Tasks emit vectors in blocks of this many elements, so that summing them is also distributed across tasks.
_BLOCK_SIZE = 2**13
_BLOCK_SCHEMA = "block long, numbers binary"

_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Each epoch uses every document exactly once."""

    network: WindowNetwork = WindowNetwork()
    slots: int = 2**20
    epochs: int = 1
    averagings_per_epoch: int = 4
    shard_bytes: int = 2**23
    batch_tokens: int = 2048
    learning_rate: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network, its weights, and each hash slot's embedding index, class and within-class log-probability."""

    network: WindowNetwork
    weights: np.ndarray
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray


def fit_masked_lm(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MaskedLanguageModel:
    """Count token frequencies, then train the network on the whole corpus.

    Documents are split into shards of bounded size, and the shards into a few rounds. Each round trains
    a copy of the network per shard, and Spark averages their parameters, weighted by token count.
    The result does not depend on the input partitioning. Null and blank texts contribute nothing,
    duplicate rows count each time, and a corpus without tokens yields a uniform model.
    """
    rows = pack_columns(docs).select("doc_id", "text").where(col("text") != "")
    count_blocks = rows.select("text").mapInArrow(
        partial(_count_tokens, settings.slots), _BLOCK_SCHEMA
    )
    model = _init_unigram_model(_reduce_vectors(count_blocks, settings.slots), settings)
    rounds_per_epoch = settings.averagings_per_epoch
    sharded, _ = assign_shards(rows, settings.shard_bytes, multiple_of=rounds_per_epoch)
    for round_idx in range(settings.epochs * rounds_per_epoch):
        round_rows = sharded.where(
            col("shard") % rounds_per_epoch == round_idx % rounds_per_epoch
        )
        shards = group_round_robin(
            round_rows.withColumn(
                "shard", (col("shard") / rounds_per_epoch).cast("int")
            ),
            "shard",
        )
        weight_blocks = shards.applyInArrow(
            lambda shard: _train_on_shard(model, settings, round_idx, shard),
            _BLOCK_SCHEMA,
        )
        totals = _reduce_vectors(weight_blocks, len(model.weights) + 1)
        if n_tokens := totals[-1]:
            model = replace(model, weights=(totals[:-1] / n_tokens).astype(np.float32))
    return model


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add pseudo-likelihood scores computed over every token of each text, without a shuffle.

    * ``n_tokens``: the token count.
    * ``pseudo_log_likelihood``: the sum of the tokens' natural log-probabilities, given left and right context.
    * ``pseudo_perplexity``: ``exp(-pseudo_log_likelihood / n_tokens)``. Lower means more similar to the corpus.

    A null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Scores depend
    only on the row's text, so null and duplicate ids have no effect.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)
    scored = with_text_metrics(
        docs,
        partial(_score, shared_model),
        "n_tokens long, pseudo_log_likelihood double",
    )
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("pseudo_log_likelihood", "n_tokens"))
    )


class _Examples:
    """The tokens of a batch of texts with their context windows. Windows never cross text boundaries."""

    def __init__(
        self, model: MaskedLanguageModel, texts: pa.Array | pa.ChunkedArray
    ) -> None:
        tokenized = [
            _tokenize(chunk, len(model.class_of))
            for _, chunk in iter_text_chunks(texts)
        ]
        self.slots, self.counts = map(np.concatenate, zip(*tokenized, strict=True))
        self.texts = np.repeat(np.arange(len(self.counts)), self.counts)
        radius = model.network.radius
        padding_idx = model.network.inputs - 1
        self._places = np.arange(len(self.slots)) + radius * (self.texts + 1)
        self._inputs = np.full(
            len(self.slots) + radius * (len(self.counts) + 1),
            padding_idx,
            dtype=np.int32,
        )
        self._inputs[self._places] = model.input_of[self.slots]
        self._targets = model.class_of[self.slots]
        self._sides = np.delete(np.arange(-radius, radius + 1), radius)

    def batches(
        self, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of context windows and target classes, in the given token order."""
        for offset in range(0, len(order), batch_size):
            token_indices = order[offset : offset + batch_size]
            yield self._inputs[
                self._places[token_indices, None] + self._sides
            ], self._targets[token_indices]


def _tokenize(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, WHITESPACE_DELIMITED_LOWER)
    return (words.hashes() % slots).view(np.int64), words.counts


def _count_tokens(
    slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(slots)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            np.add.at(counts, _tokenize(texts, slots)[0], 1.0)
    yield from _split_into_blocks(counts).to_batches()


def _init_unigram_model(
    counts: np.ndarray, settings: TrainingSettings
) -> MaskedLanguageModel:
    """Build the initial model, which predicts each token's smoothed unigram probability regardless of context."""
    network = settings.network
    # Witten-Bell smoothing: add one pseudo-count per distinct token, spread evenly over all slots.
    probs = counts + max(1, np.count_nonzero(counts)) / len(counts)
    probs /= probs.sum()
    by_frequency = np.argsort(-probs, kind="stable")
    rank = np.argsort(by_frequency)
    cumulative_probs = np.append(0, np.cumsum(probs[by_frequency]))[rank]
    class_ids = np.minimum(
        cumulative_probs * network.classes, network.classes - 1
    ).astype(np.int32)
    # Unseen tokens never occur in training, so they share a class with singletons, which act as their proxy.
    class_ids[counts <= 1] = network.classes - 1
    priors = np.bincount(class_ids, probs, network.classes)
    # Frequent tokens get their own embedding row. The rest use their class's row, and the last row is padding.
    n_token_rows = network.inputs - network.classes - 1
    return MaskedLanguageModel(
        network,
        network.initial_weights(np.log(np.maximum(priors, 1e-9)), settings.seed),
        input_of=np.where(rank < n_token_rows, rank, n_token_rows + class_ids).astype(
            np.min_scalar_type(network.inputs)
        ),
        class_of=class_ids.astype(np.min_scalar_type(network.classes)),
        log_share=np.log(probs / priors[class_ids]).astype(np.float32),
    )


def _train_on_shard(
    model: MaskedLanguageModel,
    settings: TrainingSettings,
    round_idx: int,
    shard: pa.Table,
) -> pa.Table:
    """Train on one shard and return the weights scaled by its token count, followed by that count."""
    examples = _Examples(model, shard.sort_by("text")["text"])
    order = np.random.default_rng([settings.seed, round_idx]).permutation(
        len(examples.slots)
    )
    batches = examples.batches(order, settings.batch_tokens)
    weights = model.network.trained(model.weights, batches, settings.learning_rate)
    return _split_into_blocks(np.append(weights.astype(np.float64), 1) * len(order))


def _score(
    shared: WorkerSingleton[MaskedLanguageModel], texts: pa.Array
) -> pa.StructArray:
    model = shared.get()
    examples = _Examples(model, texts)
    batches = examples.batches(np.arange(len(examples.slots)), _SCORING_BATCH_SIZE)
    class_log_probs = [
        model.network.log_probabilities(model.weights, *batch) for batch in batches
    ]
    token_log_probs = (
        np.concatenate([np.empty(0), *class_log_probs])
        + model.log_share[examples.slots]
    )
    log_likelihoods = np.bincount(examples.texts, token_log_probs, len(texts)).astype(
        np.float64
    )
    return pa.StructArray.from_arrays(
        [examples.counts, log_likelihoods], ["n_tokens", "pseudo_log_likelihood"]
    )


def _split_into_blocks(vector: np.ndarray) -> pa.Table:
    starts = range(0, len(vector), _BLOCK_SIZE)
    return pa.table(
        {
            "block": starts,
            "numbers": [
                vector[start : start + _BLOCK_SIZE].tobytes() for start in starts
            ],
        }
    )


def _sum_partition_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for offset, values in zip(
            batch["block"].to_pylist(), batch["numbers"], strict=True
        ):
            sums[offset] = sums.get(offset, 0) + np.frombuffer(values.as_buffer())
    for offset, values in sums.items():
        yield pa.record_batch({"block": [offset], "numbers": [values.tobytes()]})


def _reduce_vectors(blocks: DataFrame, length: int) -> np.ndarray:
    """Sum the tasks' vectors with a two-stage salted aggregation, collecting only the result to the driver."""
    n_salts = math.ceil(
        get_shuffle_partitions(blocks.sparkSession) * _BLOCK_SIZE / length
    )
    salted = blocks.withColumn("lane", spark_partition_id() % n_salts).repartition(
        "block", "lane"
    )
    sums = (
        salted.mapInArrow(_sum_partition_blocks, _BLOCK_SCHEMA)
        .repartition("block")
        .mapInArrow(_sum_partition_blocks, _BLOCK_SCHEMA)
    )
    total = np.zeros(length)
    for offset, values in sums.collect():
        total[offset : offset + _BLOCK_SIZE] = np.frombuffer(values)
    return total
