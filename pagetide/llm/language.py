"""Two-stage document language identification: predict the family, then the language within it.

Both stages use linear SVMs over hashed character n-grams. Families are well separated, so they are
classified one-vs-rest. Within a family, one-vs-one classifiers learn what distinguishes each pair
of languages and vote on the result. Prediction takes a single pass with no shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import map_texts
from pagetide.llm.sampling import balanced_sample, label_counts

UNDETERMINED = "und"
# Closely related languages, by ISO 639-1 code. An unlisted language forms its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az ba kk ky tk tr tt ug uz",
}

HASH_BITS = 16
LONGEST_NGRAM = 4
MAX_LANGUAGES = 256
_PIECE_CHARS = 2**18
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
# Augment each training text with excerpts of these word counts to improve accuracy on short texts.
_EXCERPT_WORDS = (1, 2, 4, 8, 24)
_COST, _MAX_EPOCHS, _CONVERGED = 4.0, 15, 0.1
_SHARPNESS = 3.0

Features = tuple[np.ndarray, np.ndarray]


def _ngram_buckets(chunk: str) -> np.ndarray:
    codes = np.frombuffer(f" {chunk} ".lower().encode("utf-32-le"), np.uint32)
    is_separator = (codes < ord("a")) | ((codes > ord("z")) & (codes < 128))
    codes = np.where(is_separator, _SPACE, codes)[
        np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    ]
    hashes_by_order = [codes * _MULTIPLIER]
    for offset in range(1, LONGEST_NGRAM):
        prefix_hashes = hashes_by_order[-1][:-1]
        hashes_by_order.append(
            (prefix_hashes ^ (prefix_hashes >> np.uint32(15)) ^ codes[offset:])
            * _MULTIPLIER
        )
    return np.concatenate(hashes_by_order) >> np.uint32(32 - HASH_BITS)


def ngram_features(text: str) -> Features:
    """Return the full text's character n-gram buckets and the square roots of their frequencies."""
    buckets, counts = np.unique(_ngram_buckets(text[:_PIECE_CHARS]), return_counts=True)
    for start in range(_PIECE_CHARS, len(text), _PIECE_CHARS):
        merged = np.bincount(
            _ngram_buckets(text[start : start + _PIECE_CHARS]), None, 2**HASH_BITS
        )
        merged[buckets] += counts
        buckets = np.flatnonzero(merged)
        counts = merged[merged > 0]
    return buckets.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _training_features(data: bytes) -> list[Features]:
    text = data.decode(errors="replace")
    excerpts = []
    for i, length in enumerate(_EXCERPT_WORDS, 1):
        start = len(text) * i // (len(_EXCERPT_WORDS) + 1)
        excerpts.append(
            " ".join(text[start : start + 20 * length].split()[1:-1][:length])
        )
    return [ngram_features(example) for example in [text, *excerpts] if example]


def fit_svm(examples: Sequence[Features], labels: Sequence[int]) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(2**HASH_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng, ridge = np.random.default_rng(0), 0.5 / _COST
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (buckets, values), label = examples[i], labels[i]
            gradient = (
                label * float(weights.take(buckets) @ values) - 1 + ridge * duals[i]
            )
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[buckets] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _CONVERGED:
            break
    return weights


def _confidence(margin: float) -> float:
    return 0.5 * (1 + float(np.tanh(0.5 * _SHARPNESS * margin)))


@dataclass(frozen=True)
class Family:
    """One-vs-one classifier for related `languages`, with one `pair_weights` column per pair."""

    languages: list[str]
    pair_weights: np.ndarray

    def vote(self, features: Features) -> tuple[str, float]:
        """Return the top language by votes, then total margin, and its lowest pairwise confidence."""
        (buckets, values), n_languages = features, len(self.languages)
        margins = np.zeros((n_languages, n_languages))
        scores = values @ self.pair_weights.take(buckets, axis=0)
        for (i, j), margin in zip(combinations(range(n_languages), 2), scores):
            margins[i, j], margins[j, i] = margin, -margin
        best = np.lexsort([-margins.sum(axis=1), -(margins > 0).sum(axis=1)])[0]
        margins[best, best] = np.inf
        return self.languages[best], _confidence(margins[best].min())


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage classifier over `families`, with one `family_weights` column per family."""

    families: list[Family]
    family_weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        if not text or not self.families:
            return UNDETERMINED, 0.0
        buckets, values = features = ngram_features(text.decode(errors="replace"))
        margins = values @ self.family_weights.take(buckets, axis=0)
        best = int(margins.argmax())
        language, confidence = self.families[best].vote(features)
        return language, confidence / float(
            np.exp(_SHARPNESS * (margins - margins[best])).sum()
        )


def _stack_weights(weight_vectors: list[np.ndarray]) -> np.ndarray:
    return np.array(weight_vectors, np.float32).reshape(-1, 2**HASH_BITS).T.copy()


def _sampled_features(
    labeled_docs: DataFrame, max_examples: int
) -> dict[str, list[Features]]:
    df = labeled_docs.select(F.col("lang").alias("label"), "text")
    df = df.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = balanced_sample(df, label_counts(df, MAX_LANGUAGES), max_examples)
    features_schema = "array<struct<buckets: array<int>, values: array<float>>>"
    features_table = (
        sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
        .select(
            "label",
            F.xxhash64("text"),
            map_texts(_training_features, "text", features_schema),
        )
        .toArrow()
    )
    features_by_language: dict[str, list[Features]] = {}
    sorted_rows = sorted(
        zip(*features_table.columns), key=lambda row: (row[0].as_py(), row[1].as_py())
    )
    for language, _, vectors in sorted_rows:
        features_by_language.setdefault(language.as_py(), []).extend(
            (row["buckets"].values.to_numpy(), row["values"].values.to_numpy())
            for row in vectors
        )
    return features_by_language


def train_language_model(
    labeled_docs: DataFrame,
    max_examples: int = 2_000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on a balanced sample of up to `max_examples` rows.

    Rows with a null language or no letters are ignored. Only the sample's features are collected to
    the driver. Raises an error if there are more than `MAX_LANGUAGES` languages.
    """
    examples = _sampled_features(labeled_docs, max_examples)

    def fit_binary_classifier(
        positive_languages: Collection[str], languages: Collection[str]
    ) -> np.ndarray:
        labels = [
            1 if lang in positive_languages else -1
            for lang in languages
            for _ in examples[lang]
        ]
        return fit_svm(
            [example for lang in languages for example in examples[lang]], labels
        )

    def fit_family(languages: list[str]) -> Family:
        pair_weights = [
            fit_binary_classifier(pair[:1], pair) for pair in combinations(languages, 2)
        ]
        return Family(languages, _stack_weights(pair_weights))

    family_by_language = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in examples:
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    family_weights = [
        fit_binary_classifier(members, examples)
        for members in languages_by_family.values()
    ]
    return LanguageModel(
        list(map(fit_family, languages_by_family.values())),
        _stack_weights(family_weights),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and a confidence `score` from 0 to 1 to every row.

    Returns `und` and 0 if the text is null or has no letters, or if the model had no training data.
    """
    valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    prediction = map_texts(model.predict, valid_text, "lang_pred string, score double")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})
