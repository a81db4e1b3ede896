"""Logistic regression on hashed categorical edit features, shared by the bot and revert models."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.comments import comment_words
from pagetide.operators.changes import byte_change
from pagetide.storage import materialize_measured, scratch_folder

CONTENT_COLUMNS = ["edit_comment", "is_minor", "ns", "old_bytes", "new_bytes"]
NUM_HASH_FEATURES = 2**15
REGULARIZATION = 1e-4
MAX_ITERATIONS = 25


def categorical_feature(name: str, *values: Column) -> Column:
    """Encode a categorical feature as a `name:value` string, treating null as its own category."""
    string_values = [F.coalesce(value.cast("string"), F.lit("?")) for value in values]
    return F.concat_ws(":", F.lit(name), *string_values)


def signed_log_bucket(value: Column) -> Column:
    """Bucket a value by sign and log2 magnitude, so a linear model can fit non-linear effects."""
    return (F.signum(value) * F.ceil(F.log2(F.abs(value.cast("double")) + 1))).cast(
        "int"
    )


def content_features() -> Column:
    """Build the edit features that depend only on `CONTENT_COLUMNS`."""
    comment = F.col("edit_comment")
    base_features = F.array(
        categorical_feature("minor", F.col("is_minor")),
        categorical_feature("namespace", F.col("ns")),
        categorical_feature("size", signed_log_bucket(F.col("old_bytes"))),
        categorical_feature("change", signed_log_bucket(byte_change())),
        categorical_feature(
            "minor change", F.col("is_minor"), signed_log_bucket(byte_change())
        ),
        categorical_feature("comment length", signed_log_bucket(F.length(comment))),
        categorical_feature("names a section", comment.startswith("/*")),
        categorical_feature("has a number", comment.rlike("[0-9]")),
    )
    return F.concat(base_features, comment_words(comment))


def _with_hashed_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(df)


def _class_counts() -> Column:
    return F.struct(F.count_if(F.col("label")), F.count_if(~F.col("label")))


@dataclass(frozen=True)
class Classifier:
    """A trained classifier. Every row scores `base_rate` if the training data had only one class."""

    model: LogisticRegressionModel | None
    base_rate: float

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the `traits` array with a `score` between 0 and 1. Supports streaming DataFrames."""
        scored_df, score = df, F.lit(self.base_rate)
        if self.model:
            scored_df = self.model.transform(_with_hashed_features(df))
            score = vector_to_array(F.col("probability"))[1]
        return scored_df.select(*df.columns, score.alias("score")).drop("traits")


@dataclass(frozen=True)
class ScoringResult:
    """A classifier, its scored holdout rows, and their ROC AUC (None unless both classes occur)."""

    classifier: Classifier
    rows: DataFrame
    roc_auc: float | None


def train(train_df: DataFrame) -> Classifier:
    """Train a classifier to predict the boolean `label` from the `traits` array, skipping null labels."""
    labelled_df = _with_hashed_features(train_df.dropna(subset="label")).select(
        "features", "label"
    )
    labelled_df, (num_positives, num_negatives) = materialize_measured(
        labelled_df, _class_counts()
    )
    base_rate = (num_positives + 1) / (num_positives + num_negatives + 2)
    if not (num_positives and num_negatives):
        return Classifier(None, base_rate)
    estimator = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, standardization=False
    )
    model = estimator.fit(
        labelled_df.withColumn("label", F.col("label").cast("double"))
    )
    # Save and reload to drop the training summary, which holds the session and is not serializable.
    model_dir = f"{scratch_folder(train_df.sparkSession, 'classifier')}/model"
    model.save(model_dir)
    return Classifier(LogisticRegressionModel.load(model_dir), base_rate)


def evaluate(
    classifier: Classifier, holdout_df: DataFrame, label_col: str, score_col: str
) -> ScoringResult:
    """Score the holdout set and compute ROC AUC, naming the output columns `label_col` and `score_col`."""
    scored_df, class_counts = materialize_measured(
        classifier.score(holdout_df), _class_counts()
    )
    roc_auc = None
    if all(class_counts):
        labelled_df = scored_df.select("score", F.col("label").cast("double")).dropna()
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labelled_df
        )
    return ScoringResult(
        classifier,
        scored_df.withColumnsRenamed({"label": label_col, "score": score_col}),
        roc_auc,
    )
