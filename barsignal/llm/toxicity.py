"""Tag toxic words with a linear-chain conditional random field (CRF) and score documents from its marginals.

The CRF is trained on word-level labels. If only document labels are available, word labels are inferred first:
a word or prefix that is significantly overrepresented in toxic documents is a *cue*, and cues in toxic documents
are labelled toxic. Near-duplicates are downweighted to count as one document, or all their words would be cues.
Cue selection is then repeated on the toxic documents that have no cue yet, to detect rarer insults.

Forward-backward gives each word's probability of being toxic. Their sum is the expected number of toxic words.
A logistic regression on that count and the document length gives the probability that the document is toxic.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.folders import materialize, scratch_scope
from barsignal.llm.arrays import (
    change_mask,
    to_list_array,
    hash64,
    lengths_to_offsets,
    segment_ids,
    shift_right,
)
from barsignal.llm.batches import add_text_columns, chunks, text_to_bytes
from barsignal.llm.chain_crf import ChainCrf, fit_crf
from barsignal.llm.samples import bounded_sample
from barsignal.llm.words import Words

_TOXIC_TAG = 1
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_N_FEATURES = 1 << 19
_TRAINING_SEQUENCE_WORDS = 64
#: Minimum ratio of a cue's likelihood in a toxic document to that in a clean document of the same size.
_MIN_CUE_ODDS = 10.0
#: Per selection round, the factor by which a cue must be more significant than the best result expected by chance.
_CUE_MARGINS = (1.0, 5.0, 5.0)
#: Subtracted from each word's marginal so that small probabilities don't accumulate over a long clean text.
_NOISE_FLOOR = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF and the calibration coefficients that map its marginals to a document score."""

    crf: ChainCrf
    calibration: np.ndarray


@scratch_scope()
def train_on_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int = 6000, max_bytes: int = 12 << 20
) -> ToxicityModel:
    """Train a model on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic`` as 0 or 1).

    The model is fitted on a sample limited to ``max_docs`` documents, up to a third of them toxic, and
    ``max_bytes`` of text. Scores are calibrated to the toxic rate across all labels. Other label values and null
    ids are ignored, and duplicate rows count once. If there are no toxic examples, no document scores as toxic.
    """
    labels_df = labels.selectExpr("doc_id", "try_cast(toxic AS int) AS toxic")
    labels_df = materialize(
        labels_df.where("doc_id IS NOT NULL AND toxic IN (0, 1)").distinct(), "labels"
    )
    clean_df, toxic_df = (
        labels_df.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for label, limit in enumerate((max_docs - max_docs // 3, max_docs // 3))
    )
    df = docs.select("doc_id", text_to_bytes("text").alias("text")).join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    rows = bounded_sample(
        materialize(df.drop("doc_id"), "labelled-texts"), max_docs, max_bytes
    )
    sample = _TrainingSample(rows["text"])
    is_toxic = np.asarray(rows["toxic"]) == _TOXIC_TAG
    return _fit_model(
        sample,
        _label_toxic_words(sample, is_toxic),
        is_toxic,
        labels_df.agg(F.avg("toxic")).first()[0],
    )


def train_on_spans(
    examples: DataFrame, max_docs: int = 6000, max_bytes: int = 12 << 20
) -> ToxicityModel:
    """Train a model on rows with ``text`` and toxic ``spans`` (``start``, ``end``).

    The training sample is limited to ``max_docs`` rows and ``max_bytes`` of text.
    """
    rows = bounded_sample(
        examples.select(text_to_bytes("text").alias("text"), "spans"),
        max_docs,
        max_bytes,
    )
    sample = _TrainingSample(rows["text"])
    tags = np.zeros(len(sample.text), bool)
    for start, stop, spans in zip(
        sample.offsets, sample.offsets[1:], rows["spans"].to_pylist()
    ):
        for span in filter(None, spans or ()):
            low, high = start + sample.starts[start:stop].searchsorted(
                [span["start"] or 0, span["end"] or 0]
            )
            tags[low:high] = True
    is_toxic = np.bincount(sample.text, tags, len(rows)) > 0
    return _fit_model(sample, tags, is_toxic, is_toxic.mean() if len(rows) else None)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``toxic_spans``: runs of words with toxic probability above 0.5.

    Spans have a ``start`` and an exclusive ``end`` in code points. Null and empty texts have no spans and score
    like a text without toxic words. Texts are never truncated, and duplicate rows get the same result. Empty
    input gives empty output. Existing columns with the same names are overwritten.
    """
    score_fn = partial(_score_batch, docs.sparkSession.sparkContext.broadcast(model))
    return add_text_columns(
        docs,
        text_col,
        "toxicity double, toxic_spans array<struct<start int, end int>>",
        score_fn,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below the threshold, with all columns unchanged."""
    nested_df = docs.select(
        F.struct("*").alias("row"), text_to_bytes(text_col).alias("text")
    )
    return (
        score_toxicity(nested_df, model)
        .where(F.col("toxicity") < threshold)
        .select("row.*")
    )


def _features(words: Words) -> np.ndarray:
    """Return 32-bit hashed features per word: the word, its prefixes (to match inflections) and a bias term."""
    raw_hashes = [
        words.hashes(),
        *map(words.prefix_hashes, _PREFIX_LENGTHS),
        np.zeros(len(words), np.uint64),
    ]
    return np.array(
        [
            hashes.astype(np.uint32) + np.uint32(index)
            for index, hashes in enumerate(raw_hashes)
        ]
    )


class _TrainingSample:
    """Tokenized training texts, with each word's ``features``, ``text`` index and offset in its text (``starts``)."""

    def __init__(self, texts: pa.ChunkedArray):
        parts = []
        self.chunks = [slice(0, 0), *chunks(texts)]
        for chunk in self.chunks:
            words = Words(texts[chunk].to_pylist())
            parts.append(
                (
                    _features(words),
                    (words.starts - words.origins(words.text)).astype(np.int32),
                    words.counts,
                )
            )
        self.features, self.starts, self.counts = (
            np.concatenate(column, axis=-1) for column in zip(*parts)
        )
        self.offsets = lengths_to_offsets(self.counts)
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def occurrences(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given one hash per word, return the distinct hashes and the deduplicated (hash index, text index) pairs."""
        pairs = np.sort(hashes.astype(np.int64) << 31 | self.text)
        pairs = pairs[change_mask(pairs)]
        pair_hashes = (pairs >> 31).astype(np.uint32)
        text_ids = (pairs % (1 << 31)).astype(np.int32)
        is_new_hash = change_mask(pair_hashes)
        return (
            pair_hashes[is_new_hash],
            np.cumsum(is_new_hash, dtype=np.int32) - 1,
            text_ids,
        )


def _compute_sample_weights(sample: _TrainingSample) -> np.ndarray:
    """Weight each text by 1 / its near-duplicate count, estimated as the median document frequency of its 4-grams."""
    ngram_hashes = np.zeros(len(sample.text), np.uint64)
    for offset in range(4):
        ngram_hashes = hash64(ngram_hashes + np.roll(sample.features[0], offset))
    _, ngram_ids, text_ids = sample.occurrences(ngram_hashes.astype(np.uint32))
    packed_freqs = np.sort(
        text_ids.astype(np.int64) << 31 | np.bincount(ngram_ids)[ngram_ids]
    )
    n_ngrams = np.bincount(text_ids, minlength=len(sample.counts))
    weights = np.ones(len(sample.counts))
    median_indices = (lengths_to_offsets(n_ngrams)[:-1] + n_ngrams // 2)[n_ngrams > 0]
    weights[n_ngrams > 0] = 1 / (packed_freqs[median_indices] % (1 << 31))
    return weights


def _label_toxic_words(sample: _TrainingSample, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of cue words in toxic texts. Texts with a tagged word get zero weight in later rounds."""
    weights = _compute_sample_weights(sample)
    tags = np.zeros(len(sample.text), bool)
    for margin in _CUE_MARGINS:
        tags |= (
            _find_cue_words(sample, is_toxic, weights, margin) & is_toxic[sample.text]
        )
        weights[sample.text[tags]] = 0
    return tags


def _find_cue_words(
    sample: _TrainingSample, is_toxic: np.ndarray, weights: np.ndarray, margin: float
) -> np.ndarray:
    """Return a mask of cue words, using a likelihood-ratio test with a multiple-testing correction."""
    is_cue = np.zeros(len(sample.text), bool)
    for hashes in sample.features[:-1]:
        terms, term_ids, text_ids = sample.occurrences(hashes)
        toxic, clean = (
            np.bincount(term_ids, (weights * mask)[text_ids], len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        if not toxic.any() or not clean.any():
            break
        prior, total = toxic.sum() / (toxic.sum() + clean.sum()), np.maximum(
            toxic + clean, 1e-300
        )
        llr = sum(
            n * np.log(np.maximum(n / total, 1e-300) / p)
            for n, p in ((toxic, prior), (clean, 1 - prior))
        )
        n_tests = np.count_nonzero(total * -np.log(prior) >= np.log(len(terms)))
        meets_min_odds = toxic * (1 - prior) >= _MIN_CUE_ODDS * clean * prior
        is_cue |= np.isin(
            hashes, terms[meets_min_odds & (llr >= np.log(margin * max(n_tests, 20)))]
        )
    return is_cue


def _fit_model(
    sample: _TrainingSample,
    tags: np.ndarray,
    is_toxic: np.ndarray,
    toxic_rate: float | None,
) -> ToxicityModel:
    features = np.remainder(sample.features, _N_FEATURES, out=sample.features)
    is_text_start = change_mask(sample.text)
    is_seq_start = is_text_start | (
        np.arange(len(is_text_start)) % _TRAINING_SEQUENCE_WORDS == 0
    )
    crf = fit_crf(
        features,
        tags.astype(np.uint8),
        is_seq_start,
        (2, _N_FEATURES),
        n_steps=300,
        batch_sequences=192,
    )

    doc_features = []
    for chunk in sample.chunks:
        word_slice = slice(sample.offsets[chunk.start], sample.offsets[chunk.stop])
        marginals = crf.marginals(
            crf.scores(features[:, word_slice]), is_text_start[word_slice]
        )[_TOXIC_TAG]
        doc_features.append(_calibration_features(marginals, sample.counts[chunk]))
    return ToxicityModel(
        crf, _fit_calibration(np.vstack(doc_features), is_toxic, toxic_rate)
    )


def _calibration_features(marginals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return each text's log expected toxic word count, log length and intercept term.

    Smoothing inside the logarithm suppresses differences between negligible expected counts.
    """
    # Round off floating-point noise that depends on the text's position in its batch.
    expected = np.bincount(
        segment_ids(n_words), np.maximum(marginals - _NOISE_FLOOR, 0), len(n_words)
    ).round(6)
    return np.column_stack(
        [np.log(expected + 0.1), np.log1p(n_words / 1000), np.ones(len(n_words))]
    )


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, toxic_rate: float | None
) -> np.ndarray:
    """Fit a lightly L2-regularized logistic regression by Newton's method, weighting classes to their true rates."""
    if is_toxic.all() or not is_toxic.any():
        return np.array(
            [0, 0, np.log(len(is_toxic) + 2) * (1 if is_toxic.any() else -1)]
        )
    weights = np.where(
        is_toxic, toxic_rate / is_toxic.mean(), (1 - toxic_rate) / (1 - is_toxic.mean())
    )
    coefficients = np.zeros(3)
    penalty = np.diag([1.0, 1.0, 0.1])
    for _ in range(30):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - is_toxic)) + penalty @ coefficients
        hessian = features.T * (weights * scores * (1 - scores)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    if coefficients[1] > 0:
        # Refit without length: it may offset a few toxic words, but must never raise the score by itself.
        return _fit_calibration(features * [1, 0, 1], is_toxic, toxic_rate)
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_batch(broadcast: Broadcast, texts: list[bytes]) -> list:
    model: ToxicityModel = broadcast.value
    words = Words(texts)
    is_text_start = change_mask(words.text)
    marginals = model.crf.marginals(
        model.crf.scores(_features(words) & _N_FEATURES - 1), is_text_start
    )[_TOXIC_TAG]
    scores = _sigmoid(
        (_calibration_features(marginals, words.counts) * model.calibration).sum(axis=1)
    )

    is_toxic = marginals > 0.5
    continues_span = is_toxic & shift_right(is_toxic, False) & ~is_text_start
    first = np.flatnonzero(is_toxic & ~continues_span)
    last = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    offsets = words.origins(words.text[first])
    spans = pa.StructArray.from_arrays(
        [words.starts[first] - offsets, words.ends[last] - offsets], ["start", "end"]
    )
    return [scores, to_list_array(spans, words.text[first], len(texts))]
