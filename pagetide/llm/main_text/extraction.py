"""Trains a DOM node classifier and uses it to extract main text in one pass without a shuffle."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.batches import map_text_groups, map_texts
from pagetide.llm.boosting import BoostedTrees, fit_boosted_trees
from pagetide.llm.main_text.dom import parse_html
from pagetide.llm.main_text.features import node_features
from pagetide.llm.main_text.layouts import generate_synthetic_page
from pagetide.llm.sampling import balanced_sample
from pagetide.storage import materialize, row_count

TREES, DEPTH, LEARNING_RATE = 120, 5, 0.2


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 3_000) -> DataFrame:
    """Generate annotated `html` pages to train on, alone or combined with other pages."""
    seeds = spark.range(num_pages).select(F.col("id").cast("string").alias("seed"))
    html = map_texts(lambda seed: generate_synthetic_page(int(seed)), "seed", "string")
    return materialize(seeds.select(html.alias("html")))


def _sample_training_examples(page: bytes, most: int) -> list[np.ndarray]:
    """Sample feature rows for up to `most` nodes.

    The last value in each row is the label: whether the node's subtree contains annotated text.
    """
    dom = parse_html(page.decode(errors="replace"))
    annotated_before = np.searchsorted(dom.annotated, np.arange(len(dom.tags) + 1))
    labels = annotated_before[dom.ends] > annotated_before[:-1]
    rows = np.column_stack([node_features([dom]), labels])
    return list(np.random.default_rng(len(page)).permutation(rows)[:most])


def train_extractor(
    annotated_pages: DataFrame, max_pages: int = 3_000, nodes_per_page: int = 24
) -> BoostedTrees:
    """Train on `html` whose main text is delimited by `dom.MAIN_STARTS` and `dom.MAIN_ENDS`.

    Samples up to `max_pages` pages and `nodes_per_page` nodes from each. Only their feature rows
    are collected to the driver. Raises `ValueError` if there are no training pages.
    """
    if not (num_pages := row_count(annotated_pages)):
        raise ValueError("There are no pages to learn from")
    pages = annotated_pages.select(
        F.lit("page").alias("label"), F.col("html").alias("text")
    )
    examples = map_texts(
        partial(_sample_training_examples, most=nodes_per_page),
        "text",
        "array<array<float>>",
    )
    nodes = (
        balanced_sample(pages, {"page": num_pages}, max_pages)
        .repartition(annotated_pages.sparkSession.sparkContext.defaultParallelism)
        .select(F.xxhash64("text").alias("order"), examples.alias("nodes"))
        .toArrow()
        .sort_by("order")["nodes"]
        .combine_chunks()
        .flatten()
    )
    rows = nodes.flatten().to_numpy().reshape(len(nodes), -1)
    return fit_boosted_trees(
        rows[:, :-1].copy(), rows[:, -1], TREES, DEPTH, LEARNING_RATE
    )


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the most likely main-text node mask, where a selected node's parent is also selected.

    High-scoring paragraphs can therefore outweigh an uncertain section, while a plausible paragraph
    is dropped if its section is clearly boilerplate. Parents must precede their children.
    """
    subtree_scores = list(log_odds)
    for node in range(len(subtree_scores) - 1, 0, -1):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    selected = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        selected[node] = selected[node] and selected[parent]
    return selected


def extract_main_texts(model: BoostedTrees, pages: list[bytes]) -> list[str]:
    doms = [parse_html(page.decode(errors="replace")) for page in pages]
    log_odds = model.log_odds(node_features(doms))
    texts = []
    for dom, page_log_odds in zip(
        doms, np.split(log_odds, np.cumsum([len(dom.tags) for dom in doms]))
    ):
        selected = decode(dom.parents, page_log_odds.tolist())
        texts.append(
            "\n\n".join(
                text for text, keep in zip(dom.texts, selected) if keep and text
            )
        )
    return texts


def with_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a `text` column with the main text extracted from each page's full `html`.

    Blocks are in document order, separated by blank lines. The text is empty for null or empty HTML
    and for pages without an article. Identical pages produce identical text.
    """
    text = map_text_groups(
        lambda batch: extract_main_texts(model, batch), "html", "string"
    )
    return pages.withColumn("text", text)
