"""Recommends pages that each editor has not edited yet.

The probability that an editor edits a page is modelled as the probability of choosing its wiki,
estimated from the editor's history, times the page's share of that wiki's editors. The ranking
within a wiki is therefore the same for every editor, so the exact top k can be read from the top of
a few shared ranked lists without scoring every editor-page pair.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.ranking import top_per_group
from pagetide.operators.skew import salted_join
from pagetide.operators.timeline import Timeline, total
from pagetide.storage import materialize

log = logging.getLogger(__name__)

EDITED = ["user_name", *WIKI_PAGE]
# Smoothing prior: a pseudo-count of pages, distributed by global popularity, added for each editor.
COMMON_TASTE = 1.0
RANKS_PER_TASK = 100_000


@dataclass(frozen=True)
class Recommendations:
    """Recommended pages, and the number of editors with a hit for the model and a popularity baseline."""

    rows: DataFrame
    hits: int
    baseline_hits: int


def _page_list_keys() -> Column:
    """Explode a page into two list keys: one for its wiki, and an empty string for the global list."""
    return F.explode(F.array(F.concat(F.lit("wiki:"), F.col("wiki")), F.lit("")))


def _rank_pages_by_popularity(interactions_df: DataFrame) -> DataFrame:
    """Return each list's pages with their `rank` by editor count and `share` of the list's total."""
    editor_count = F.col("editors")
    pages_df = interactions_df.groupBy(*WIKI_PAGE).agg(F.count("*").alias("editors"))
    entries_df = pages_df.withColumn("list", _page_list_keys()).withColumn(
        "fewest", -editor_count
    )
    share = editor_count / (F.col("above") + editor_count + F.col("below"))
    return (
        Timeline.of(entries_df, ["list"], ["fewest", *WIKI_PAGE])
        .before(rank=total(F.lit(1)), above=total(editor_count))
        .after(below=total(editor_count))
        .rows.select("list", "rank", *WIKI_PAGE, editor_count, share.alias("share"))
    )


def _select_candidate_ranks(
    interactions_df: DataFrame, k: int, min_pages: int
) -> DataFrame:
    """Generate candidate ranks per editor and list, with the editor's affinity for the list as `taste`.

    If an editor has edited n of a list's pages, their top `k` unedited pages are within its first
    n + `k` ranks. A very active editor's ranks are split into blocks and distributed across tasks.
    """
    page_count = F.col("pages")
    block_start = F.col("first")
    max_rank = page_count + k - 1
    return (
        interactions_df.withColumn("list", _page_list_keys())
        .groupBy("user_name", "list")
        .agg(F.count("*").alias("pages"))
        .withColumn(
            "all_pages", F.max(page_count).over(Window.partitionBy("user_name"))
        )
        .filter(F.col("all_pages") >= min_pages)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(RANKS_PER_TASK)))
        )
        .repartition("user_name", block_start)
        .select(
            "user_name",
            "list",
            F.when(F.col("list") == "", 0).otherwise(page_count).alias("taste"),
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + RANKS_PER_TASK - 1, max_rank)
                )
            ).alias("rank"),
        )
    )


def _count_hits(recommendations_df: DataFrame, holdout_df: DataFrame) -> int:
    return (
        holdout_df.join(recommendations_df, EDITED, "left_semi")
        .select("user_name")
        .distinct()
        .count()
    )


def recommend_pages(
    events: DataFrame, cutoff: date | str, k: int = 10, min_pages: int = 3
) -> Recommendations:
    """Recommend `k` pages to each editor who edited at least `min_pages` pages before `cutoff`.

    Later edits are held out and used only to count hits.
    """
    edits_df = changes.human_edits(events, *EDITED, "event_time")
    is_before_cutoff = changes.before(cutoff)
    interactions_df = materialize(
        edits_df.filter(is_before_cutoff).select(*EDITED).distinct()
    )
    candidate_ranks_df = materialize(
        _select_candidate_ranks(interactions_df, k, min_pages)
    )
    score = (
        F.col("taste") * F.col("share")
        + COMMON_TASTE * F.col("editors") / interactions_df.count()
    )
    candidates_df = materialize(
        salted_join(
            candidate_ranks_df,
            _rank_pages_by_popularity(interactions_df),
            ["list", "rank"],
        )
        .groupBy(*EDITED)
        .agg(
            F.max(score).alias("score"),
            F.min(F.when(F.col("list") == "", F.col("rank"))).alias("overall_rank"),
        )
        .join(interactions_df, EDITED, "left_anti")
    )
    top_k_df = materialize(
        top_per_group(candidates_df, ["user_name"], [F.desc("score"), *WIKI_PAGE], k)
    )
    baseline_df = top_per_group(
        candidates_df.dropna(), ["user_name"], ["overall_rank"], k
    )

    holdout_df = edits_df.filter(~is_before_cutoff).select(*EDITED).distinct()
    hits = _count_hits(top_k_df, holdout_df)
    baseline_hits = _count_hits(baseline_df, holdout_df)
    log.info(
        "Suggestions came true for %d editors, the popular pages for %d",
        hits,
        baseline_hits,
    )
    return Recommendations(
        top_k_df.select("user_name", "place", *WIKI_PAGE), hits, baseline_hits
    )
