"""Text quality classifier trained with positive-unlabelled (PU) learning, using trusted texts as positives.

The class prior of the unlabelled data is estimated first (Garg et al., 2021). A linear model then
minimises the non-negative PU risk (Kiryo et al., 2017). Scoring is a single pass over the corpus
without a shuffle.
"""

import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import map_text_groups, map_texts
from pagetide.llm.hashing import ngram_hashes, word_hashes
from pagetide.llm.sampling import balanced_sample, label_counts
from pagetide.llm.words import WORD
from pagetide.storage import materialize, row_count, short_lived_tables

WORD_BUCKETS = 256
_BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (string.ascii_uppercase, string.ascii_lowercase, string.digits)
    ),
    *(char.encode() for char in string.punctuation + " \n\t"),
    string.punctuation.encode().translate(None, b".,'\"-"),
    bytes(range(128, 256)),
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.float32,
)
# Smoothing terms added to every denominator, so very short texts cannot produce extreme ratios.
_PRIOR_BYTES, _PRIOR_WORDS = 60, 10
_MIN_STDDEV = 0.05
_STEPS = 300
_STEP_SIZE = 0.03
_WEIGHT_DECAY = 1e-3


def _repetition_features(text: bytes, hashes: np.ndarray) -> list[float]:
    """Return total and top n-gram repetition ratios (n = 1, 2, 5) and the duplicate-line ratio."""
    repeat_counts = []
    for n in (1, 2, 5):
        counts = np.unique(ngram_hashes(hashes, n), return_counts=True)[1] - 1
        repeat_counts += [counts.sum(), counts.max(initial=0)]
    duplicate_line_bytes = sum(
        len(line) * (count - 1) for line, count in Counter(text.split(b"\n")).items()
    )
    return [
        *np.divide(repeat_counts, len(hashes) + _PRIOR_WORDS),
        duplicate_line_bytes / (len(text) + _PRIOR_BYTES),
    ]


def text_features(text: bytes) -> np.ndarray:
    """Extract length, character-class, repetition and hashed word-frequency features from a full text.

    The first feature is 0 if and only if the text has no words.
    """
    hashes = word_hashes(text)
    data = np.frombuffer(text, np.uint8)
    chunks = np.array_split(data, len(data) // 2**20 + 1)
    byte_counts = sum(np.bincount(chunk, minlength=256) for chunk in chunks)
    smoothed_length = len(text) + _PRIOR_BYTES
    bucket_counts = np.bincount(
        (hashes % np.uint64(WORD_BUCKETS)).astype(int), minlength=WORD_BUCKETS
    )
    feature_groups = [
        [np.log1p(len(hashes)), len(hashes) / smoothed_length],
        np.sqrt(_BYTE_CLASS_MATRIX @ byte_counts.astype(np.float32) / smoothed_length),
        _repetition_features(text, hashes),
        bucket_counts / (len(hashes) + _PRIOR_WORDS),
    ]
    return np.concatenate(feature_groups, dtype=np.float32)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margins))


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], positive: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam. Weight decay skips the bias (last weight) and is stronger with few positives."""
    weights, first_moment, second_moment = np.zeros((3, positive.shape[1]), np.float32)
    weight_decay = _WEIGHT_DECAY + 0.5 / len(positive)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights)
        grad[:-1] += weight_decay * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
        weights = weights - _STEP_SIZE * first_moment / (1 - 0.9**step) / denominator
    return weights


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression, whose scores rank texts by quality."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _sigmoid(-(positive @ weights)) @ positive / len(positive)
        return (
            _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
            - positive_term
        )

    return _minimise_with_adam(compute_gradient, positive)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _sum_over_batches(
    corpus_df: DataFrame, aggregate_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `aggregate_fn` to each batch's text hashes and features, and sum the resulting vectors."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            partial_sums = aggregate_fn(
                batch["text_hash"].to_numpy(), _to_feature_matrix(batch["features"])
            )
            yield pa.record_batch(
                {
                    "at": np.arange(len(partial_sums)),
                    "part": partial_sums.astype(np.float64),
                }
            )

    sums_df = (
        corpus_df.mapInArrow(aggregate_batches, "at bigint, part double")
        .groupBy("at")
        .sum("part")
    )
    return np.array([total for _, total in sorted(sums_df.collect())])


def _compute_mean_and_stddev(corpus_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def sum_moments(_: np.ndarray, features: np.ndarray) -> np.ndarray:
        features_f64 = features.astype(np.float64)
        return np.concatenate([features_f64.sum(axis=0), (features_f64**2).sum(axis=0)])

    mean, mean_square = _sum_over_batches(corpus_df, sum_moments).reshape(
        2, -1
    ) / row_count(corpus_df)
    stddev = np.sqrt(np.maximum(mean_square - mean**2, _MIN_STDDEV**2))
    return mean.astype(np.float32), stddev.astype(np.float32)


def estimate_prior(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    unlabelled_hashes: np.ndarray,
    corpus_df: DataFrame,
    standardise: Callable[[np.ndarray], np.ndarray],
) -> float:
    """Return a conservative estimate of the positive class prior in the unlabelled `corpus_df`.

    At a threshold that only positives reach, the ratio of the unlabelled pass rate to the positive
    pass rate equals the prior. A model is fitted on each of two folds of the sample and scores the
    rest of the corpus, excluding its training rows via `unlabelled_hashes`. An overestimate would
    let low-quality texts pass, while a slight underestimate is harmless, so two standard errors
    are subtracted.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    recalls = np.linspace(0.5, 1, 26)

    def compute_pass_rates(fold: int) -> np.ndarray:
        weights = _fit_logistic_regression(positive[fold::2], unlabelled[fold::2])
        thresholds = np.quantile(positive[1 - fold :: 2] @ weights, 1 - recalls)

        def count_passing(text_hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
            margins = (
                standardise(features[~np.isin(text_hashes, unlabelled_hashes[fold::2])])
                @ weights
            )
            return np.append((margins >= thresholds[:, None]).sum(axis=1), len(margins))

        totals = _sum_over_batches(corpus_df, count_passing)
        return totals[:-1] / totals[-1]

    pass_rates = (compute_pass_rates(0) + compute_pass_rates(1)) / 2
    std_error = 0.5 * np.sqrt(1 / len(positive) + 1 / row_count(corpus_df))
    best_index = np.argmin((pass_rates + std_error) / recalls)
    return float(
        np.clip(
            (pass_rates[best_index] - 2 * std_error) / recalls[best_index], 0.01, 0.99
        )
    )


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the unlabelled risk minus the positives' contribution. A value below
    zero indicates overfitting, so that step performs gradient ascent on it instead.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = _sigmoid(positive @ weights)
        unlabelled_scores = _sigmoid(unlabelled @ weights)
        positive_grad = (
            prior * (positive_scores * (1 - positive_scores)) @ positive / len(positive)
        )
        unlabelled_grad = (
            (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(unlabelled)
        )
        negative_grad = unlabelled_grad - positive_grad
        if unlabelled_scores.mean() < prior * positive_scores.mean():
            return -negative_grad
        return negative_grad - positive_grad

    return _minimise_with_adam(compute_gradient, positive)


def _standardise_with_bias(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [(features - centre) / spread, np.ones((len(features), 1), np.float32)]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Scores fall back to `prior` when `weights` is None."""

    prior: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features = np.stack([text_features(text) for text in texts])
        scores = self.prior
        if self.weights is not None:
            scaled_features = _standardise_with_bias(features, self.centre, self.spread)
            # Sum row by row so that a score does not depend on the other rows in the batch.
            scores = _sigmoid(
                (scaled_features * self.weights).sum(axis=1, dtype=np.float64)
            )
        return np.where(features[:, 0] > 0, scores, 0.0)


def train_quality_model(
    trusted_df: DataFrame, unlabelled_df: DataFrame, max_examples: int = 12_000
) -> QualityModel:
    """Train a quality model on the `text` of trusted documents and of the corpus to be filtered.

    Feature means, standard deviations and the counts used to estimate the prior are computed over
    all distinct unlabelled texts. The weights are fitted on at most `max_examples` distinct texts,
    half from each input; only their features (1.3 kB each) are collected to the driver. Texts
    without words are ignored. If that leaves either input empty, the model scores 0.5 for every
    text that has words.
    """
    examples_df = (
        trusted_df.select(F.lit("trusted").alias("label"), "text")
        .union(unlabelled_df.select(F.lit("unlabelled"), "text"))
        .filter(F.col("text").rlike(WORD))
    )
    sample_df = balanced_sample(examples_df, label_counts(examples_df, 2), max_examples)
    feature_columns = [
        F.xxhash64("text").alias("text_hash"),
        map_texts(text_features, "text", "array<float>").alias("features"),
    ]
    sample_table = (
        sample_df.repartition(sample_df.sparkSession.sparkContext.defaultParallelism)
        .select((F.col("label") == "trusted").alias("trusted"), *feature_columns)
        .toArrow()
        .sort_by("text_hash")
    )
    is_trusted = sample_table["trusted"].to_numpy()
    if is_trusted.all() or not is_trusted.any():
        return QualityModel(0.5)
    features = _to_feature_matrix(sample_table["features"].combine_chunks())
    unlabelled_hashes = sample_table["text_hash"].to_numpy()[~is_trusted]
    with short_lived_tables(unlabelled_df.sparkSession):
        with_words_df = unlabelled_df.filter(F.col("text").rlike(WORD))
        corpus_df = materialize(
            with_words_df.select(*feature_columns).dropDuplicates(["text_hash"])
        )
        mean, stddev = _compute_mean_and_stddev(corpus_df)
        standardise = partial(_standardise_with_bias, centre=mean, spread=stddev)
        class_features = [
            standardise(features[mask]) for mask in (is_trusted, ~is_trusted)
        ]
        prior = estimate_prior(
            *class_features, unlabelled_hashes, corpus_df, standardise
        )
    return QualityModel(prior, mean, stddev, minimise_risk(*class_features, prior))


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Score text from 0 to 1 by similarity to the trusted texts. Null or wordless text scores 0."""
    return map_text_groups(model.scores, text, "double")


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows of `docs_df` that score at least `min_score`, unchanged and including duplicates."""
    return docs_df.filter(quality_score(model) >= min_score)
