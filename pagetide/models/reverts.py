"""Predicts which edits will be reverted, so that patrollers can review those first."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.models.classifier import (
    CONTENT_COLUMNS,
    ScoringResult,
    content_features,
    evaluate,
    signed_log_bucket,
    train,
    categorical_feature,
)
from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE, byte_change
from pagetide.operators.ranking import first_per_group
from pagetide.operators.skew import salted_join
from pagetide.storage import materialize

log = logging.getLogger(__name__)

GUEST_PREFIX = "~"


def _with_revert_time(revisions_df: DataFrame) -> DataFrame:
    """Add `reverted_at`: the earliest time a child revision undid this revision's size change."""
    reverts_df = revisions_df.groupBy(
        F.col("parent_rev_id").alias("rev_id"), F.col("new_bytes").alias("old_bytes")
    ).agg(F.min("event_time").alias("reverted_at"))
    return revisions_df.join(reverts_df, ["rev_id", "old_bytes"], "left").withColumn(
        "reverted_at", F.when(byte_change() != 0, F.col("reverted_at"))
    )


def _with_editor_history(revisions_df: DataFrame) -> DataFrame:
    """Add the editor's cumulative counts of edits and reverted edits before the day of each edit."""
    edit_day = F.col("event_time").cast("date")
    revert_day = F.col("reverted_at").cast("date")
    revisions_df = revisions_df.withColumn("day", edit_day)
    edits_df = revisions_df.select("user_name", "day", F.lit(False).alias("is_revert"))
    reverts_df = revisions_df.dropna(subset="reverted_at").select(
        "user_name", F.greatest("day", revert_day), F.lit(True)
    )
    history_window = (
        Window.partitionBy("user_name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = (
        edits_df.union(reverts_df)
        .groupBy("user_name", "day")
        .agg(
            F.sum(F.count_if(~F.col("is_revert")))
            .over(history_window)
            .alias("earlier_edits"),
            F.sum(F.count_if("is_revert"))
            .over(history_window)
            .alias("earlier_reverts"),
        )
    )
    return salted_join(revisions_df, history_df, ["user_name", "day"], "left")


def _context_features() -> Column:
    """Build the edit features that depend on the editor and the page."""
    is_guest = F.col("user_name").startswith(GUEST_PREFIX)
    return F.array(
        categorical_feature("bot", F.col("is_bot")),
        categorical_feature("guest", is_guest),
        categorical_feature("guest change", is_guest, signed_log_bucket(byte_change())),
        categorical_feature("guest comment", is_guest, F.col("edit_comment") == ""),
        categorical_feature(
            "percent",
            signed_log_bucket(100 * F.try_divide(byte_change(), F.col("old_bytes"))),
        ),
        categorical_feature("page", *map(F.col, WIKI_PAGE)),
        categorical_feature(
            "record",
            signed_log_bucket(F.col("earlier_edits")),
            signed_log_bucket(F.col("earlier_reverts")),
        ),
    )


def score_revert_risk(events: DataFrame, cutoff: date | str) -> ScoringResult:
    """Train a revert classifier on edits before `cutoff` and assign later edits a `risk_score`.

    To avoid data leakage, no score depends on events after its edit. In particular, a training
    edit is labelled as reverted only if the revert happened before the cutoff.
    """
    valid_edits_df = changes.edits(
        events, "event_time", "rev_id", "old_bytes", "new_bytes"
    )
    revisions_df = _with_revert_time(
        first_per_group(valid_edits_df, ["rev_id"], ["seq"])
    )
    metadata_columns = ["rev_id", "event_time", *WIKI_PAGE, "user_name", "is_bot"]
    revisions_df = materialize(
        revisions_df.select(*metadata_columns, *CONTENT_COLUMNS, "reverted_at")
    )
    features = F.concat(content_features(), _context_features())
    edits_df = _with_editor_history(revisions_df).withColumn("traits", features)

    is_before_cutoff = changes.before(cutoff)
    is_reverted = F.col("reverted_at").isNotNull()
    is_reverted_before_cutoff = is_reverted & changes.before(cutoff, "reverted_at")
    classifier = train(
        edits_df.filter(is_before_cutoff).withColumn("label", is_reverted_before_cutoff)
    )
    holdout_df = edits_df.filter(~is_before_cutoff).select(
        "rev_id", is_reverted.alias("label"), "traits"
    )
    result = evaluate(classifier, holdout_df, "reverted", "risk_score")
    log.info(
        "Revert model: area under the ROC curve from %s on is %s",
        cutoff,
        result.roc_auc,
    )
    return result
