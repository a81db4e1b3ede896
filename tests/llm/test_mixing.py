"""Tests for mixing data to target weights, using synthetic domains with distinct vocabularies."""

import random
from collections import Counter

import numpy as np
import pytest

from pagetide.llm import plans
from pagetide.llm.mixing import (
    MixtureConfig,
    fit_rates,
    mix_documents,
    train_domain_classifier,
    with_mixing_rates,
)
from pagetide.sources.tables import literal_table
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import documents

DOMAINS = ["code", "law", "news"]


def generate_text(rng: random.Random, domains: list[str], num_words: int) -> str:
    return " ".join(
        f"{rng.choice(domains)}{rng.randrange(30)}" for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return literal_table(spark, rows, "source string, text string")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [
        (domain, generate_text(rng, [domain] * 8 + DOMAINS, 60))
        for domain in DOMAINS * 30
    ]
    return train_domain_classifier(
        make_labelled_df(spark, [*rows, (None, "a"), ("x", None)]), "source"
    )


def fit_and_collect_rates(spark, masses, posteriors, targets, max_rate):
    rows = [
        (n, int(mass), probs.tolist())
        for n, (mass, probs) in enumerate(zip(masses, posteriors))
    ]
    df = literal_table(spark, rows, "n int, mass bigint, posterior array<double>")
    rates_df = fit_rates(df, (masses @ posteriors).tolist(), targets.tolist(), max_rate)
    return np.array([row.rate for row in sorted(rates_df.collect())])


def test_soft_memberships_meet_targets_that_require_zero_rates(spark):
    rng = np.random.default_rng(0)
    masses = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 400)
    targets = masses.sum() * np.array([0.2, 0.4, 0.4])
    rates = fit_and_collect_rates(spark, masses, posteriors, targets, max_rate=8)
    assert (rates * masses) @ posteriors == pytest.approx(targets, rel=2e-3)
    assert rates.min() == 0 and rates.max() <= 8


def test_infeasible_targets_yield_least_squares_solution(spark):
    rng = np.random.default_rng(1)
    masses = rng.integers(1, 500, 60)
    posteriors = rng.dirichlet([2.0, 0.4], 60)
    input_tokens = masses @ posteriors
    targets = masses.sum() * np.array([0.0, 1.0])

    def loss(rates):
        return (((rates * masses) @ posteriors - targets) ** 2 / input_tokens).sum()

    optimal_rates = np.ones(60)
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors
            @ (((optimal_rates * masses) @ posteriors - targets) / input_tokens),
            0,
            2,
        )
    assert loss(
        fit_and_collect_rates(spark, masses, posteriors, targets, 2)
    ) == pytest.approx(loss(optimal_rates), rel=1e-3)


def test_sampling_matches_target_weights_and_is_deterministic(spark, classifier):
    rng = random.Random(1)
    labels = rng.choices(DOMAINS, [1, 2, 7], k=2000)
    docs = documents(
        spark, [(n, generate_text(rng, [label], 40)) for n, label in enumerate(labels)]
    )
    mixture = MixtureConfig({"code": 5, "law": 3, "news": 2}, epochs=0.5)
    sampled_rows = mix_documents(docs, classifier, mixture).collect()
    domain_counts = Counter(labels[row.doc_id] for row in sampled_rows)
    assert [domain_counts[domain] for domain in DOMAINS] == pytest.approx(
        [500, 300, 200], abs=40
    )
    assert len({(row.doc_id, row["copy"]) for row in sampled_rows}) == len(sampled_rows)
    assert_rows(mix_documents(docs.repartition(5), classifier, mixture), sampled_rows)


def test_handles_edge_case_rows_mixed_domains_and_column_name_collisions(
    spark, classifier
):
    mixed_text = " ".join(f"law{n} news{n}" for n in range(30))
    rows = [
        (1, None),
        (2, "?"),
        (None, mixed_text),
        (3, "code1 " * 100_000),
        (4, "law1"),
        (4, "law1"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    rates_df = with_mixing_rates(
        docs, classifier, MixtureConfig(temperature=1, epochs=2)
    )
    corpus.assert_clashing_columns_survive(rates_df)
    assert_rows(
        rates_df.select("doc_id", "n_tokens", "copies"),
        [(1, 0, 0), (2, 0, 0), (None, 60, 2), (3, 100_000, 2), (4, 1, 2), (4, 1, 2)],
    )
    domains = dict(rates_df.select("doc_id", "domains").collect())
    assert domains[None] == pytest.approx(
        {"code": 0, "law": 0.5, "news": 0.5}, abs=0.15
    )
    assert domains[1] == pytest.approx(dict.fromkeys(DOMAINS, 1 / 3))
    assert mix_documents(docs.limit(0), classifier).collect() == []


def test_rare_domain_meets_target_or_logs_shortfall(spark, classifier, caplog):
    rng = random.Random(2)
    rows = [
        (0, generate_text(rng, ["law"], 100)),
        (1, generate_text(rng, ["news"], 99_900)),
    ]
    docs = documents(spark, rows)
    rates = dict(with_mixing_rates(docs, classifier).select("doc_id", "rate").collect())
    assert 100 * rates[0] == pytest.approx(100_000 * 10 / (10 + 99_900**0.5), rel=0.01)
    assert "misses its targets" not in caplog.text
    with_mixing_rates(docs, classifier, MixtureConfig(max_rate=8))
    assert "misses its targets" in caplog.text


def test_does_not_rebalance_without_labels(spark):
    empty_classifier = train_domain_classifier(make_labelled_df(spark, []), "source")
    assert_rows(
        mix_documents(documents(spark, [(1, "a b")]), empty_classifier), [(1, "a b", 0)]
    )


@pytest.mark.parametrize("weights", [{"poetry": 1}, {"law": -1, "code": 2}, {"law": 0}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights must"):
        MixtureConfig(weights).token_targets({"code": 10.0, "law": 10.0})


def test_upsamples_low_resource_languages_in_standard_corpus(spark, data_dir):
    input_tokens = Counter()
    expected_tokens = Counter()
    for row in plans.mixing_rates(spark, data_dir).collect():
        input_tokens[row.lang] += row.n_tokens
        expected_tokens[row.lang] += row.n_tokens * row.rate
    scale = input_tokens.total() / sum(tokens**0.5 for tokens in input_tokens.values())
    assert expected_tokens == pytest.approx(
        {k: v**0.5 * scale for k, v in input_tokens.items()}, rel=0.01
    )
