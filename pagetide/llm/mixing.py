"""Resample a corpus to match target token proportions per domain, without Python UDFs.

Documents do not need domain labels. A naive Bayes classifier, trained on a labelled table, assigns
each document a posterior over the domains, and its tokens are attributed to them proportionally.
Projected gradient descent then fits one non-negative sampling rate per document, by least squares
between the expected token totals and the targets. Tokens are words.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.joins import document_key, unpack_documents, join_document_attributes
from pagetide.llm.sampling import balanced_sample, label_counts, uniform_draw
from pagetide.llm.words import WORD, null_to_empty
from pagetide.storage import materialize, materialize_measured, short_lived_tables

log = logging.getLogger(__name__)

# Together these cap the broadcast classifier weights at 32 MB.
WORD_BUCKETS = 2**16
MAX_DOMAINS = 64
_SMOOTHING = 0.5
_STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with the per-domain log-probability of each observed word `bucket`."""

    domains: list[str]
    weights: DataFrame


def _word_buckets(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode `text` into word positions (`at`) and hash buckets; no words yields one null pair."""
    words = F.regexp_extract_all(null_to_empty("text"), F.lit(WORD), 0)
    bucket = F.when(F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), WORD_BUCKETS))
    tokenised = df.select(*columns, words.alias("words"))
    exploded = tokenised.select("*", F.posexplode_outer("words").alias("at", "word"))
    return exploded.withColumn("bucket", bucket).drop("words", "word")


def train_domain_classifier(
    labelled_docs: DataFrame, domain_col: str, max_examples: int = 10_000
) -> DomainClassifier:
    """Train a classifier that predicts `domain_col` from `text`.

    Uses a class-balanced sample of at most `max_examples` rows, ignoring rows with a null domain
    or no words. Raises an error if there are more than `MAX_DOMAINS` domains.
    """
    examples = labelled_docs.select(
        F.col(domain_col).cast("string").alias("label"), "text"
    )
    examples = examples.filter(F.col("label").isNotNull() & F.col("text").rlike(WORD))
    domain_sizes = label_counts(examples, MAX_DOMAINS)
    counts_by_domain = F.array(
        *[F.count_if(F.col("label") == name) for name in domain_sizes]
    )
    bucket_counts, totals = materialize_measured(
        _word_buckets(balanced_sample(examples, domain_sizes, max_examples), "label")
        .groupBy("bucket")
        .agg(F.count("*"), counts_by_domain.cast("array<bigint>"))
        .toDF("bucket", "count", "counts"),
        F.array(
            F.count("*"), *[F.sum(F.col("counts")[i]) for i in range(len(domain_sizes))]
        ),
    )
    vocab_size, *totals = totals
    weights = [
        F.log(
            (F.col("counts")[i] + _SMOOTHING) / ((total or 0) + _SMOOTHING * vocab_size)
        )
        for i, total in enumerate(totals)
    ]
    weights_df = bucket_counts.select(
        "bucket", F.array(*weights).cast("array<double>").alias("weights")
    )
    return DomainClassifier(list(domain_sizes), weights_df)


def _posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Compute `n_tokens`, `posterior` and `mass` (tokens across all rows) per document `key`.

    Naive Bayes assumes independent words, so it is overconfident on long texts. Dividing the
    log-likelihood by the square root of the length keeps posteriors soft for mixed-domain texts.
    """
    log_likelihoods = [
        F.sum(F.col("weights")[i]) for i in range(len(classifier.domains))
    ]
    doc_totals = (
        _word_buckets(docs, document_key())
        .select("key.*", "at", "bucket")
        .join(F.broadcast(classifier.weights), "bucket", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count("at").alias("mass"),
            F.count_if(F.zeroifnull("at") == 0).alias("rows"),
            F.array(*map(F.zeroifnull, log_likelihoods))
            .cast("array<double>")
            .alias("evidence"),
        )
        .withColumn("n_tokens", (F.col("mass") / F.col("rows")).cast("bigint"))
    )
    temperature = F.col("rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    odds = F.transform(
        "evidence", lambda x: F.exp((x - F.array_max("evidence")) / temperature)
    )
    return (
        doc_totals.withColumn("odds", odds)
        .withColumn("total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            "n_tokens",
            "mass",
            F.transform("odds", lambda x: x / F.col("total")).alias("posterior"),
        )
    )


def _expected_domain_tokens(rate: Column, domain_count: int) -> Column:
    """Aggregate expected token counts at `rate`: the overall total, then one per domain."""
    tokens = [
        F.sum(rate * F.col("mass") * F.col("posterior")[i]) for i in range(domain_count)
    ]
    return F.array(
        F.sum(rate * F.col("mass")).cast("double"), *map(F.zeroifnull, tokens)
    )


def fit_rates(
    posteriors: DataFrame,
    base_totals: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Add a sampling `rate`, fitted to the token targets from each row's `mass` and `posterior`.

    Minimises the sum of (expected - target)^2 / base_total over the domains, where `base_totals`
    are the token counts before resampling. Rates start uniform and are clipped to [0, `max_rate`].
    With documents weighted by mass, the gradient has a Lipschitz constant of 1, so unit steps with
    momentum converge (Beck and Teboulle, 2009). Each step runs one aggregation; the rates stay on
    the executors and are materialized every few steps.
    Stops within `tolerance` of the targets, when progress stalls on infeasible targets, or after
    `max_steps`. Logs a warning if the final residual exceeds the tolerance.
    """
    initial_rate = (
        min(sum(targets) / sum(base_totals), max_rate) if sum(base_totals) else 1.0
    )
    rates = posteriors.withColumns(
        dict.fromkeys(["rate", "previous"], F.lit(float(initial_rate)))
    )
    totals = prev_totals = [initial_rate * total for total in base_totals]
    abs_tolerance = tolerance * sum(targets)
    with short_lived_tables(posteriors.sparkSession) as retain:
        for step in range(max_steps):
            has_stalled = (
                step > 0 and math.dist(totals, prev_totals) < abs_tolerance / 10
            )
            if has_stalled or math.dist(totals, targets) <= abs_tolerance:
                break
            momentum = step / (step + 3)
            lookahead = [
                curr + momentum * (curr - prev)
                for curr, prev in zip(totals, prev_totals)
            ]
            errors = F.lit(
                [
                    (a - t) / max(n, 1.0)
                    for a, t, n in zip(lookahead, targets, base_totals)
                ]
            )
            gradient = reduce(
                add, [F.col("posterior")[i] * errors[i] for i in range(len(lookahead))]
            )
            updated = (
                F.col("rate")
                + momentum * (F.col("rate") - F.col("previous"))
                - gradient
            )
            projected = F.least(F.greatest(updated, F.lit(0.0)), F.lit(float(max_rate)))
            rates = rates.withColumns({"previous": F.col("rate"), "rate": projected})
            if (step + 1) % _STEPS_PER_TABLE == 0:
                rates = materialize(rates)
            expected = rates.agg(
                _expected_domain_tokens(F.col("rate"), len(base_totals))
            ).collect()[0][0]
            prev_totals, totals = totals, expected[1:]
        if (residual := math.dist(totals, targets)) > abs_tolerance:
            log.warning(
                "The mixture misses its targets by %.0f tokens: expected %s, wanted %s",
                residual,
                [round(total) for total in totals],
                [round(target) for target in targets],
            )
        return retain(rates.drop("previous"))


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain mixture, with a token budget of `epochs` times the corpus size.

    `weights` are relative, and omitted domains get weight 0. By default, each domain is weighted by
    its corpus share to the power 1 / `temperature`, which upsamples small domains. Sampling rates
    are unbounded unless `max_rate` caps the expected number of copies per document.
    """

    weights: Mapping[str, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    max_rate: float = math.inf
    seed: int = 0

    def token_targets(self, base_totals: Mapping[str, float]) -> list[float]:
        if self.weights is None:
            weights = [
                total ** (1 / self.temperature) for total in base_totals.values()
            ]
        elif base_totals and not self.weights.keys() <= base_totals.keys():
            raise ValueError(
                f"Weights must be for the known domains: {', '.join(base_totals)}"
            )
        elif min(self.weights.values(), default=0) < 0 or not any(
            self.weights.values()
        ):
            raise ValueError("Weights must not be negative or all zero")
        else:
            weights = [self.weights.get(domain, 0.0) for domain in base_totals]
        scale = self.epochs * sum(base_totals.values()) / (sum(weights) or 1)
        return [weight * scale for weight in weights]


def _compute_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    domains = classifier.domains
    with short_lived_tables(docs.sparkSession) as retain:
        posteriors, (_, *base_totals) = materialize_measured(
            _posteriors(docs, classifier),
            _expected_domain_tokens(F.lit(1.0), len(domains)),
        )
        targets = mixture.token_targets(dict(zip(domains, base_totals)))
        rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
        copies = F.floor(rate + uniform_draw("key", F.lit(mixture.seed))).cast("int")
        domain_names = F.lit(domains).cast("array<string>")
        return retain(
            fit_rates(posteriors, base_totals, targets, mixture.max_rate).select(
                "key",
                "n_tokens",
                F.map_from_arrays(domain_names, "posterior").alias("domains"),
                rate.alias("rate"),
                copies.alias("copies"),
            )
        )


def with_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Add `n_tokens`, the `domains` posterior, the sampling `rate` and `copies` to each row.

    `copies` is the rate after seeded stochastic rounding. A text that is null or has no words gets
    a uniform posterior and rate 0. Duplicate rows each contribute their tokens and get the same
    result. If the classifier has no domains, nothing is rebalanced and texts with words get rate 1.
    """
    output_cols = {
        name: F.col(name) for name in ("n_tokens", "domains", "rate", "copies")
    }
    return unpack_documents(
        join_document_attributes(
            docs, _compute_sampling_rates(docs, classifier, mixture)
        ),
        **output_cols,
    )


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Repeat each row `copies` times (see `with_mixing_rates`), with a zero-based `copy` index."""
    copy_counts = (
        _compute_sampling_rates(docs, classifier, mixture)
        .select("key", "copies")
        .filter("copies > 0")
    )
    sampled = join_document_attributes(docs, copy_counts).dropna(subset="copies")
    replicated = sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return unpack_documents(replicated, copy=F.col("copy"))
