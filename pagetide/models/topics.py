"""Extracts topics from edit comments per language and tracks their weekly trends.

Topics come from density peak clustering (Rodriguez and Laio, 2014) on the word co-occurrence
graph: each word's parent is the more frequent word it is most strongly associated with, and a word
without a parent is the root of a topic. This needs neither a topic count nor stop words, since a
word that appears everywhere has no significant association. All languages are handled in one job.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.comments import (
    comment_words,
    strip_section_marker,
    tokenize_comment,
)
from pagetide.functions.dates import week_start
from pagetide.operators import changes
from pagetide.operators.graphs import follow_links
from pagetide.operators.ranking import top_per_group
from pagetide.operators.skew import salted_join
from pagetide.storage import materialize

# Two words are associated if they are adjacent at least twice, have a lift of at least three, and
# the pair is statistically significant given the total number of pairs in their language.
MIN_COOCCURRENCES = 2
MIN_LIFT = 3.0
KEYWORDS_PER_TOPIC = 6
# A topic is rising if its share grew by more than three standard errors. Many topics and weeks are
# tested at once, so a threshold of two would give frequent false positives.
RISING_SCORE = 3.0
UNKNOWN_LANGUAGE = "und"
UNASSIGNED = "(unassigned)"

WORD = ["lang_code", "word"]
TOPIC = ["lang_code", "topic"]


def tokenize_comments(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Tokenize non-bot edit comments and tag each with its language and week.

    `words` covers the whole comment, while `written` excludes the section marker.
    """
    languages = (
        sites.groupBy("wiki").agg(F.min("lang_code").alias("lang_code")).dropna()
    )
    return (
        changes.human_edits(events, "edit_comment", "event_time")
        .filter(F.trim("edit_comment") != "")
        .join(languages, "wiki", "left")
        .fillna({"lang_code": UNKNOWN_LANGUAGE})
        .select(
            "seq",
            "lang_code",
            week_start(F.col("event_time")).alias("week"),
            comment_words(F.col("edit_comment")).alias("words"),
            tokenize_comment(strip_section_marker(F.col("edit_comment"))).alias(
                "written"
            ),
        )
    )


def _count_cooccurrences(comments: DataFrame) -> DataFrame:
    """Count adjacent (`word`, `other`) pairs per language, in both directions."""
    words = F.col("written")
    bigrams = F.arrays_zip(
        *[F.slice(words, start, F.size(words) - 1) for start in (1, 2)]
    )
    symmetric_pairs = F.stack(F.lit(2), "left", "right", "right", "left").alias(
        "word", "other"
    )
    return (
        comments.filter(F.size(words) > 1)
        .select("lang_code", F.inline(bigrams).alias("left", "right"))
        .select("lang_code", symmetric_pairs)
        .groupBy(*WORD, "other")
        .agg(F.count("*").alias("together"))
    )


def learn_topics(comments: DataFrame) -> DataFrame:
    """Cluster co-occurring words, returning each word's `topic` (its root word) and `uses`."""
    pairs = materialize(_count_cooccurrences(comments))
    word_counts = materialize(pairs.groupBy(*WORD).agg(F.sum("together").alias("uses")))
    language_totals = word_counts.groupBy("lang_code").agg(
        F.sum("uses").alias("all_uses")
    )
    vocabulary = salted_join(word_counts, language_totals, ["lang_code"])

    frequent_pairs = pairs.filter(F.col("together") >= MIN_COOCCURRENCES)
    pairs_with_counts = materialize(salted_join(frequent_pairs, vocabulary, WORD))
    other_counts = word_counts.toDF("lang_code", "other", "other_uses")
    expected = F.col("uses") / F.col("all_uses") * F.col("other_uses")
    observed = F.col("together")
    # Poisson log-likelihood ratio of association versus independence.
    llr = observed * F.ln(observed / expected) - (observed - expected)
    parents = (
        salted_join(pairs_with_counts, other_counts, ["lang_code", "other"])
        .filter(F.struct("other_uses", "other") > F.struct("uses", "word"))
        .filter((observed >= MIN_LIFT * expected) & (llr >= F.ln("all_uses")))
        .groupBy(*WORD)
        .agg(F.max_by("other", F.struct(llr, "other")).alias("leader"))
    )
    parent = F.when(
        F.isnotnull("leader"), F.struct("lang_code", F.col("leader").alias("word"))
    )
    links = word_counts.join(parents, WORD, "left").select(
        F.struct(*WORD).alias("node"), parent.alias("next")
    )
    word_topics = follow_links(links).select(
        "node.*", F.col("last.word").alias("topic")
    )
    return word_topics.join(word_counts, WORD)


def _build_topic_vocabulary(comments: DataFrame) -> DataFrame:
    """Return each word's `topic`, its `uses`, and the `weight` of its vote for that topic.

    A word with no associations is its own topic if it is used as a single-word comment, like
    "typo", and is dropped otherwise. It gets a lower weight because it can appear in any context.
    """
    word_topics = materialize(learn_topics(comments))
    multiword_topics = (
        word_topics.filter(F.col("word") != F.col("topic")).select(*TOPIC).distinct()
    )
    clustered_words = materialize(
        salted_join(word_topics, multiword_topics, TOPIC, "left_semi")
    )
    standalone_words = (
        comments.filter(F.size(F.array_distinct("written")) == 1)
        .groupBy("lang_code", F.col("written")[0].alias("word"))
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") >= MIN_COOCCURRENCES)
        .join(clustered_words, WORD, "left_anti")
        .withColumns({"topic": F.col("word"), "weight": F.lit(1)})
    )
    return clustered_words.withColumn("weight", F.lit(2)).unionByName(standalone_words)


def _keywords(vocabulary: DataFrame) -> DataFrame:
    """Return the most frequent words of each topic."""
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        top_per_group(vocabulary, TOPIC, [F.desc("uses"), "word"], KEYWORDS_PER_TOPIC)
        .groupBy(*TOPIC)
        .agg(F.array_join(ranked_words, " ").alias("keywords"))
    )


def _count_weekly_comments(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Assign each comment a topic by weighted word vote, or `UNASSIGNED`, and count per week."""
    tokens = comments.select(
        "seq", "lang_code", "week", F.explode_outer("words").alias("word")
    )
    return (
        salted_join(tokens, vocabulary, WORD, "left")
        .fillna({"topic": UNASSIGNED, "weight": 0})
        .groupBy("seq", "week", *TOPIC)
        .agg(F.sum("weight").alias("votes"))
        .groupBy("seq", "week", "lang_code")
        .agg(F.max_by("topic", F.struct("votes", "topic")).alias("topic"))
        .groupBy(*TOPIC, "week")
        .agg(F.count("*").alias("comments"))
    )


def _fill_missing_weeks(weekly: DataFrame) -> DataFrame:
    """Zero-fill each topic over its language's weeks, and add the weekly comment `total`."""
    totals = weekly.groupBy("lang_code", "week").agg(F.sum("comments").alias("total"))
    calendars = (
        totals.withColumn("total_before", _previous_week_value("total", "lang_code"))
        .groupBy("lang_code")
        .agg(F.collect_list(F.struct("week", "total", "total_before")).alias("weeks"))
    )
    counts = F.sort_array(F.collect_list(F.struct("week", "comments"))).alias("counts")
    topics = materialize(weekly.groupBy(*TOPIC).agg(counts))
    return (
        salted_join(topics, calendars, ["lang_code"])
        .select(*TOPIC, "counts", F.inline("weeks"))
        .withColumn(
            "comments", F.zeroifnull(F.map_from_entries("counts")[F.col("week")])
        )
        .drop("counts")
    )


def _previous_week_value(column: str, *keys: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(F.unix_date("week"))
    return F.sum(column).over(window.rangeBetween(-7, -7))


def topic_trends(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each topic's keywords, weekly share of its language's comments, and rising flag.

    Every non-bot comment counts once: under `UNASSIGNED` if it has no topic, and under
    `UNKNOWN_LANGUAGE` if its wiki has no language. `share_change` is relative to the previous
    calendar week, and is null if the language had no comments that week.
    """
    comments = materialize(tokenize_comments(events, sites))
    vocabulary = materialize(_build_topic_vocabulary(comments))
    weekly = _fill_missing_weeks(
        materialize(_count_weekly_comments(comments, vocabulary))
    )

    count = F.col("comments")
    prev_count = F.zeroifnull(_previous_week_value("comments", *TOPIC))
    total = F.col("total")
    prev_total = F.col("total_before")
    pooled_share = (count + prev_count) / (total + prev_total)
    standard_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / total + 1 / prev_total)
    )
    change = count / total - prev_count / prev_total
    # Apply a continuity correction so that small counts are not flagged as a trend.
    is_rising = (
        change - (1 / total + 1 / prev_total) / 2 > RISING_SCORE * standard_error
    )
    return weekly.join(_keywords(vocabulary), TOPIC, "left").select(
        *TOPIC,
        "keywords",
        "week",
        "comments",
        (count / total).alias("share"),
        change.alias("share_change"),
        (is_rising & (F.col("topic") != UNASSIGNED))
        .eqNullSafe(True)
        .alias("is_rising"),
    )
