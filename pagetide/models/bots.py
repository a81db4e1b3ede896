"""Detects automated edits from their content, so that unflagged bots can be excluded from trends."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from pagetide.models.classifier import ScoringResult, content_features, evaluate, train
from pagetide.operators import changes

log = logging.getLogger(__name__)


def score_bot_edits(events: DataFrame, cutoff: date | str) -> ScoringResult:
    """Train an `is_bot` classifier on edits before `cutoff` and assign later edits a `bot_score`.

    Editor identity is excluded from the features because the model must generalise to unseen bots.
    """
    edits_df = changes.edits(events, "event_time").withColumnRenamed("is_bot", "label")
    edits_df = edits_df.withColumn("traits", content_features())
    is_before_cutoff = changes.before(cutoff)
    holdout_df = edits_df.filter(~is_before_cutoff).select("seq", "label", "traits")
    result = evaluate(
        train(edits_df.filter(is_before_cutoff)), holdout_df, "is_bot", "bot_score"
    )
    log.info(
        "Bot model: area under the ROC curve from %s on is %s", cutoff, result.roc_auc
    )
    return result
