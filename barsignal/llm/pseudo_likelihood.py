"""Score documents by masked pseudo-likelihood: how well each word is predicted from its left and right context.

Words are counted over the whole corpus. The most frequent get dedicated tokens in the ``window_network``.
The rest are hashed by suffix into shared out-of-vocabulary (OOV) tokens, and a word's probability is its token's
probability times its share of that token's occurrences. This keeps the network small while the word counts grow
with the corpus. Counts of frequent words are broadcast, and the rest stay in a table that is joined during scoring.

Training also reads every document. Each task trains a replica of the network on its partition, and the replicas
are averaged between steps, as in McMahan et al., "Communication-Efficient Learning of Deep Networks from
Decentralized Data" (2017).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.folders import materialize, storing_result
from barsignal.llm.arrays import to_list_array, argsort_rows
from barsignal.llm.batches import (
    add_text_columns,
    chunks,
    preaggregate_counts,
    text_to_bytes,
    temp_column_name,
)
from barsignal.llm.shipping import ship_library
from barsignal.llm.window_network import PAD_TOKEN, Adam, NetworkShape, WindowNetwork
from barsignal.llm.words import Words
from barsignal.operators.lookups import skew_join

_SUFFIX_LENGTH = 2
_BATCH_WORDS = 1024
_SCORING_BATCH_SIZE = 2048
_PARAMETER_SLICE_SIZE = 4096


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Attributes:
        shape: The network dimensions.
        max_lexicon: The maximum number of word counts to broadcast rather than join. Does not affect the scores.
        mask_rate: The fraction of words that are masked and predicted per epoch.
        epochs: The number of passes over the corpus.
        steps_per_epoch: The number of shards the documents are split into. Replicas are averaged after each shard.
        rate: The initial learning rate, which decays linearly.
    """

    shape: NetworkShape = NetworkShape()
    max_lexicon: int = 250_000
    mask_rate: float = 0.15
    epochs: int = 1
    steps_per_epoch: int = 3
    rate: float = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Maps words to the network's tokens.

    Attributes:
        words: Hashes of the frequent words, by descending frequency. Token ``i + 1`` is word ``i``,
            except for the last quarter of the tokens, which are shared OOV buckets.
        counts: The occurrence count of each word.
        token_counts: The occurrence count of each token. OOV buckets are smoothed to allow for unseen words.
    """

    words: np.ndarray
    counts: np.ndarray
    token_counts: np.ndarray

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token and count. The count is 0 for words outside the lexicon."""
        n_tokens = len(self.token_counts)
        rank = self._index.get_indexer(words.hashes().view(np.int64))
        is_in_vocab = (rank >= 0) & (rank + 1 < _first_oov_token(n_tokens))
        tokens = np.where(is_in_vocab, rank + 1, _hash_oov_tokens(words, n_tokens))
        return tokens, self._counts_or_zero[rank]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def _counts_or_zero(self) -> np.ndarray:
        return np.append(self.counts, 0)


@dataclass(frozen=True)
class MaskedWordModel:
    """A lexicon, stored counts (``word``, ``n``) of all other words seen more than once, and a token-level network."""

    lexicon: Lexicon
    rare_counts: DataFrame
    shape: NetworkShape
    parameters: np.ndarray


def train_model(
    docs: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    text_col: str = "text",
) -> MaskedWordModel:
    """Count words and train the network on all documents.

    The result is deterministic for a given partitioning. A corpus without words yields a uniform model.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(text_to_bytes(text_col).alias("text"))
    lexicon, rare_counts = _build_lexicon(
        texts, settings.shape.n_tokens, settings.max_lexicon
    )
    lexicon_bc = sc.broadcast(lexicon)
    parameters = WindowNetwork.from_counts(
        settings.shape, lexicon.token_counts
    ).parameters
    shard_id = F.pmod(F.xxhash64("text"), F.lit(settings.steps_per_epoch))
    for step in range(settings.epochs * settings.steps_per_epoch):
        parameters_bc = sc.broadcast(parameters)
        shard = texts.where(shard_id == step % settings.steps_per_epoch)
        schema = "offset int, n_words bigint, parameters array<float>"
        replicas = ship_library(shard).mapInArrow(
            partial(_train_replica, lexicon_bc, parameters_bc, settings, step), schema
        )
        averaged = (
            replicas.repartition("offset")
            .mapInArrow(_average_parameters, schema)
            .toArrow()
        )
        parameters = parameters.copy()
        for offset, values in zip(
            averaged["offset"].to_pylist(), averaged["parameters"]
        ):
            parameters[offset : offset + len(values)] = np.asarray(values.values)
        parameters_bc.destroy()
    lexicon_bc.destroy()
    return MaskedWordModel(lexicon, rare_counts, settings.shape, parameters)


@storing_result
def score_documents(
    docs: DataFrame,
    model: MaskedWordModel,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``. ``keep_text=False`` greatly reduces I/O.

    The pseudo-log-likelihood is the sum of each word's natural log-probability given its left and right context.
    The pseudo-perplexity is ``exp(-pseudo_log_likelihood / n_words)``, so lower is more predictable. Words are
    case-insensitive runs of letters and digits; unseen words get a count of 1. A text that is null or has no words
    gets a log-likelihood of 0 and a null perplexity.

    Texts are never truncated, and duplicate rows get the same result up to single-precision rounding.
    Empty input yields empty output; added columns overwrite existing columns of the same name.
    """
    row_id_col = temp_column_name()
    rare_words_col = temp_column_name()
    correction_col = temp_column_name()
    score_fn = partial(
        _score_batch,
        docs.sparkSession.sparkContext.broadcast(
            (model.lexicon, model.shape, model.parameters)
        ),
    )
    scored = add_text_columns(
        docs,
        text_col,
        f"n_words bigint, pseudo_log_likelihood double, {rare_words_col} array<bigint>",
        score_fn,
    )
    scored = scored.withColumn(row_id_col, F.monotonically_increasing_id())
    scored = materialize(scored if keep_text else scored.drop(text_col), "scored")

    # Words outside the lexicon were scored with a count of 1. Correct the scores using their actual counts.
    rare_words = skew_join(
        scored.select(row_id_col, F.explode(rare_words_col).alias("word")),
        model.rare_counts,
        ["word"],
    )
    corrections = rare_words.groupBy(row_id_col).agg(
        F.sum(F.log("n")).alias(correction_col)
    )
    log_likelihood = F.col("pseudo_log_likelihood") + F.coalesce(
        correction_col, F.lit(0)
    )
    scores = {
        "pseudo_log_likelihood": log_likelihood,
        "pseudo_perplexity": F.exp(F.try_divide(-log_likelihood, "n_words")),
    }
    return (
        scored.join(corrections, row_id_col, "left")
        .withColumns(scores)
        .drop(row_id_col, rare_words_col, correction_col)
    )


def _first_oov_token(n_tokens: int) -> int:
    return n_tokens - max(n_tokens // 4, 1)


def _hash_oov_tokens(words: Words, n_tokens: int) -> np.ndarray:
    first_oov = _first_oov_token(n_tokens)
    return first_oov + (
        words.suffix_hashes(_SUFFIX_LENGTH).astype(np.uint32) % (n_tokens - first_oov)
    ).astype(np.int32)


def _build_lexicon(
    texts: DataFrame, n_tokens: int, max_words: int
) -> tuple[Lexicon, DataFrame]:
    counts = ship_library(texts).mapInArrow(
        partial(_count_words, n_tokens), "word bigint, token int, n bigint"
    )
    counts = materialize(
        counts.groupBy("word", "token").agg(F.sum("n").alias("n")), "word-counts"
    )
    max_words = max(max_words, n_tokens)
    # A corpus of N words has fewer than sqrt(2N) distinct counts, so this histogram is small enough to collect.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    count_cutoff = np.asarray(histogram["n"])[
        np.cumsum(np.asarray(histogram["count"])) > max_words
    ].max(initial=1)
    candidates = counts.where(F.col("n") >= max(int(count_cutoff), 2))
    top_words = candidates.orderBy(F.desc("n"), "word").limit(max_words).toArrow()
    rare_counts = counts.where("n > 1").select("word", "n")
    for last in top_words[-1:].to_pylist():
        rare_counts = rare_counts.where(
            f"n < {last['n']} OR n = {last['n']} AND word > {last['word']}"
        )
    bucket_counts = counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()

    token_counts = np.ones(n_tokens)
    token_counts[np.asarray(bucket_counts["token"])] += np.asarray(bucket_counts["n"])
    vocab_words = top_words[: _first_oov_token(n_tokens) - 1]
    np.subtract.at(
        token_counts, np.asarray(vocab_words["token"]), np.asarray(vocab_words["n"])
    )
    token_counts[1 : 1 + len(vocab_words)] = np.asarray(vocab_words["n"])
    return (
        Lexicon(
            np.asarray(top_words["word"]), np.asarray(top_words["n"]), token_counts
        ),
        rare_counts,
    )


def _iter_word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words(batch["text"][rows].to_pylist())
        for batch in batches
        for rows in chunks(batch["text"])
    )


def _count_words(
    n_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunk(words: Words) -> pa.Table:
        word_idx, unique_hashes = pd.factorize(words.hashes().view(np.int64))
        tokens = np.empty(len(unique_hashes), np.int32)
        tokens[word_idx] = _hash_oov_tokens(words, n_tokens)
        return pa.table(
            {"word": unique_hashes, "token": tokens, "n": np.bincount(word_idx)}
        )

    return preaggregate_counts(
        map(count_chunk, _iter_word_chunks(batches)), ["word", "token"]
    )


class _Windows:
    """Context windows over a batch of tokenised texts, each padded on both sides with ``PAD_TOKEN``."""

    def __init__(self, tokens: np.ndarray, words: Words, reach: int):
        self._place = np.arange(len(tokens)) + reach * (words.text + 1)
        self._spaced = np.full(len(tokens) + reach * (len(words.counts) + 1), PAD_TOKEN)
        self._spaced[self._place] = tokens
        self._sides = np.array([*range(-reach, 0), *range(1, reach + 1)])

    def around(self, target_idx: np.ndarray) -> np.ndarray:
        """Return one row of context tokens per target word, excluding the target itself."""
        return self._spaced.take(self._place[target_idx, None] + self._sides)


def _train_replica(
    lexicon: Broadcast,
    start: Broadcast,
    settings: TrainingSettings,
    step: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica on one partition and yield its parameter slices with the number of training words."""
    network = WindowNetwork(settings.shape, start.value.copy())
    optimiser = Adam(
        network.parameters,
        settings.rate * (1 - step / (settings.epochs * settings.steps_per_epoch)),
    )
    rng = np.random.default_rng([step, TaskContext.get().partitionId()])
    n_words = 0
    for words in filter(len, _iter_word_chunks(batches)):
        tokens, _ = lexicon.value.encode(words)
        windows = _Windows(tokens, words, settings.shape.reach)
        masked_idx = rng.choice(
            len(tokens), int(np.ceil(settings.mask_rate * len(tokens))), replace=False
        )
        for batch_idx in np.array_split(
            masked_idx, -(-len(masked_idx) // _BATCH_WORDS)
        ):
            batch_idx = batch_idx[argsort_rows(tokens[batch_idx])]
            optimiser.step(
                network.gradient(windows.around(batch_idx), tokens[batch_idx])
            )
        n_words += len(masked_idx)
    if n_words:
        offsets = range(0, len(network.parameters), _PARAMETER_SLICE_SIZE)
        yield _build_parameter_batch(
            offsets, [n_words] * len(offsets), np.split(network.parameters, offsets[1:])
        )


def _average_parameters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each slice's weighted mean incrementally, so memory use is independent of the number of replicas."""
    weights = Counter()
    weighted_sums = defaultdict(float)
    for batch in batches:
        for offset, n_words, values in zip(*batch.columns):
            weights[offset.as_py()] += n_words.as_py()
            weighted_sums[offset.as_py()] += n_words.as_py() * np.asarray(
                values.values
            ).astype(float)
    if weights:
        yield _build_parameter_batch(
            weights,
            weights.values(),
            (weighted_sums[offset] / weight for offset, weight in weights.items()),
        )


def _build_parameter_batch(
    offsets: Iterable[int], n_words: Iterable[int], parameters: Iterable[np.ndarray]
) -> pa.RecordBatch:
    columns = [
        pa.array(list(offsets), pa.int32()),
        list(n_words),
        [part.astype(np.float32) for part in parameters],
    ]
    return pa.record_batch(columns, names=["offset", "n_words", "parameters"])


def _score_batch(broadcast: Broadcast, texts: list[bytes]) -> list:
    lexicon, shape, parameters = broadcast.value
    network = WindowNetwork(shape, parameters)
    words = Words(texts)
    tokens, counts = lexicon.encode(words)
    log_probabilities = np.log(np.maximum(counts, 1) / lexicon.token_counts[tokens])
    windows = _Windows(tokens, words, shape.reach)
    sorted_idx = argsort_rows(tokens)
    for start in range(0, len(tokens), _SCORING_BATCH_SIZE):
        batch_idx = sorted_idx[start : start + _SCORING_BATCH_SIZE]
        log_probabilities[batch_idx] += network.log_probabilities(
            windows.around(batch_idx), tokens[batch_idx]
        )
    rare_words = to_list_array(
        words.hashes().view(np.int64)[counts == 0], words.text[counts == 0], len(texts)
    )
    return [
        words.counts,
        np.bincount(words.text, log_probabilities, len(texts)),
        rare_words,
    ]
