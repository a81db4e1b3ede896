"""Graph analytics on editors and pages. Bots are excluded because they would connect everything.

Pages and editors use the `seq` of their first edit as a surrogate key. It is unique without any
coordination between tasks and avoids repeatedly shuffling long names.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.graphs import connected_components, page_rank
from pagetide.operators.set_joins import overlapping_pairs, similar_pairs
from pagetide.operators.skew import salted_join
from pagetide.operators.timeline import Timeline, nearest
from pagetide.storage import materialize


@dataclass(frozen=True)
class EditGraph:
    """Bipartite editor-page graph. `links` has one row per (`editor_id`, `page_id`) edge."""

    editors: DataFrame
    pages: DataFrame
    links: DataFrame


def _first_edits(
    events: DataFrame, editor_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the first edit `seq` of each editor-page pair, and an `editor_id` lookup table."""
    first_edits = materialize(
        changes.human_edits(events, *WIKI_PAGE, "user_name")
        .groupBy(*WIKI_PAGE, "user_name")
        .agg(F.min("seq").alias("seq"))
    )
    return first_edits, materialize(
        first_edits.groupBy(*editor_keys).agg(F.min("seq").alias("editor_id"))
    )


def edit_graph(events: DataFrame, *, editors_per_wiki: bool = False) -> EditGraph:
    """Build the edit graph. With `editors_per_wiki`, an account is a separate node in each wiki."""
    editor_keys = ["wiki", "user_name"] if editors_per_wiki else ["user_name"]
    first_edits, editors = _first_edits(events, editor_keys)
    first_seq = F.min("seq")
    pages = materialize(
        first_edits.groupBy(*WIKI_PAGE).agg(
            first_seq.alias("page_id"), F.count("*").alias("editors")
        )
    )
    page_editors = materialize(
        salted_join(first_edits, pages, WIKI_PAGE).select(*editor_keys, "page_id")
    )
    edges = materialize(
        salted_join(page_editors, editors, editor_keys).select("editor_id", "page_id")
    )
    return EditGraph(editors, pages, edges)


def _join_node_attributes(
    pairs: DataFrame, nodes: DataFrame, node_id: str
) -> DataFrame:
    """Join the rows of `nodes` to both sides of each pair, as struct columns `a` and `b`."""
    for side in "ab":
        attributes = nodes.select(
            F.col(node_id).alias(f"set_{side}"), F.struct("*").alias(side)
        )
        pairs = salted_join(materialize(pairs), attributes, [f"set_{side}"])
    return pairs


def related_pages(events: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find all pairs of pages in the same wiki with at least `min_shared` editors in common.

    `overlap` is the Jaccard similarity of the two pages' editor sets.
    """
    graph = edit_graph(events, editors_per_wiki=True)
    page_editors = graph.links.select("page_id", "editor_id").toDF("set_id", "member")
    pairs = overlapping_pairs(page_editors, min_shared)
    shared = F.col("shared")
    return _join_node_attributes(pairs, graph.pages, "page_id").select(
        "a.wiki",
        F.least("a.title", "b.title").alias("title_a"),
        F.greatest("a.title", "b.title").alias("title_b"),
        shared.alias("shared_editors"),
        (shared / (F.col("a.editors") + F.col("b.editors") - shared)).alias("overlap"),
    )


def similar_editors(
    events: DataFrame, min_overlap: float = 0.6, min_pages: int = 5
) -> DataFrame:
    """Find all account pairs with high Jaccard similarity of edited pages (possible sockpuppets)."""
    graph = edit_graph(events)
    editor_pages = graph.links.select("editor_id", "page_id").toDF("set_id", "member")
    pairs = similar_pairs(editor_pages, min_overlap, min_pages)
    return _join_node_attributes(pairs, graph.editors, "editor_id").select(
        F.least("a.user_name", "b.user_name").alias("user_a"),
        F.greatest("a.user_name", "b.user_name").alias("user_b"),
        F.col("shared").alias("shared_pages"),
        F.col("jaccard").alias("overlap"),
    )


def editor_groups(events: DataFrame) -> DataFrame:
    """Assign each editor to a connected component of the co-editing graph.

    Each page links its editors to a single anchor editor, which avoids generating all pairs.
    """
    first_edits, editors = _first_edits(events, ["user_name"])
    page_editors = materialize(
        salted_join(first_edits, editors, ["user_name"]).drop("user_name", "seq")
    )
    anchors = materialize(
        page_editors.groupBy(*WIKI_PAGE).agg(F.min("editor_id").alias("anchor"))
    )
    edges = salted_join(page_editors, anchors, WIKI_PAGE).select("editor_id", "anchor")
    components = connected_components(edges.toDF("a", "b")).toDF("editor_id", "label")
    anchor_page_counts = anchors.groupBy(F.col("anchor").alias("editor_id")).count()
    members = materialize(
        editors.join(components, "editor_id", "left")
        .join(anchor_page_counts, "editor_id", "left")
        .select("user_name", F.coalesce("label", "editor_id").alias("label"), "count")
    )
    groups = members.groupBy("label").agg(
        F.min("user_name").alias("group_name"),
        F.count("*").alias("group_editors"),
        F.sum("count").alias("group_pages"),
    )
    return salted_join(members.drop("count"), groups, ["label"]).drop("label")


def compute_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over pages, with edges between pages edited consecutively by one editor."""
    edits = materialize(
        changes.human_edits(events, *WIKI_PAGE, "user_name", "event_time").select(
            *WIKI_PAGE, "user_name", "event_time", "seq"
        )
    )
    pages = materialize(edits.groupBy(*WIKI_PAGE).agg(F.min("seq").alias("node")))
    node_edits = salted_join(edits, pages, WIKI_PAGE).drop(*WIKI_PAGE)
    edges = (
        Timeline.of(node_edits, ["user_name"], ["event_time", "seq"])
        .before(source=nearest(F.col("node")))
        .rows.filter(F.col("source") != F.col("node"))
        .groupBy("source", F.col("node").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(pages, edges, iterations, damping).drop("node")
