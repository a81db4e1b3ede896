"""Graph analytics on edits: lineage, similarity, connected components and PageRank."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import lineage, networks
from pagetide.plans.sql_parts import edits_with, human_edits_with
from pagetide.sources.tables import read_table

EDITED_PAGES_SQL = f"""(
    SELECT DISTINCT wiki, title, user_name FROM {human_edits_with("wiki", "title", "user_name")}
)"""


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow parent links to find each revision's root, depth and chain size."""
    return lineage.chain_revisions(read_table(spark, data_dir, "change_events"))


REVISION_CHAINS_SQL = """
WITH RECURSIVE kept AS (
    SELECT rev_id, CASE WHEN parent_rev_id < rev_id THEN parent_rev_id END AS parent
    FROM change_events WHERE rev_id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY rev_id)
), chains AS (
    SELECT rev_id, rev_id AS root_rev_id, 0::BIGINT AS hops
    FROM kept WHERE parent IS NULL OR parent NOT IN (SELECT rev_id FROM kept)
    UNION ALL
    SELECT kept.rev_id, root_rev_id, hops + 1 FROM chains JOIN kept ON parent = chains.rev_id
)
SELECT *, count(*) OVER (PARTITION BY root_rev_id) AS chain_size FROM chains
"""


def resolve_page_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page move to the page's final title."""
    return lineage.resolve_final_titles(
        read_table(spark, data_dir, "change_events")
    ).drop("event_time")


RESOLVE_PAGE_MOVES_SQL = """
WITH RECURSIVE moves AS (
    SELECT wiki, title, move_target, min(seq) AS seq,
           row_number() OVER (ORDER BY meta.dt, min(seq)) AS move_no
    FROM change_events
    WHERE change_type = 'log' AND log_action = 'move' AND wiki IS NOT NULL AND title IS NOT NULL
      AND move_target IS NOT NULL AND meta.dt IS NOT NULL
    GROUP BY wiki, title, move_target, meta.dt
), linked AS (
    SELECT *, (SELECT min(move_no) FROM moves
               WHERE wiki = m.wiki AND title = m.move_target AND move_no > m.move_no) AS successor
    FROM moves m
), walks AS (
    SELECT seq, wiki, title, move_target, successor, 1::BIGINT AS steps FROM linked
    UNION ALL
    SELECT w.seq, w.wiki, w.title, l.move_target, l.successor, steps + 1
    FROM walks w JOIN linked l ON l.move_no = w.successor
)
SELECT seq, wiki, title, move_target AS final_title, steps AS hops
FROM walks WHERE successor IS NULL
"""


def edits_by_final_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits by each page's final title, including edits made before a rename."""
    return lineage.merge_renamed_edits(read_table(spark, data_dir, "change_events"))


EDITS_BY_FINAL_TITLE_SQL = f"""
WITH moves AS (
    SELECT resolved.*, meta.dt AS moved_at
    FROM ({RESOLVE_PAGE_MOVES_SQL}) resolved JOIN change_events USING (seq)
), renamed AS (
    SELECT e.wiki, e.title, coalesce(m.final_title, e.title) AS final_title
    FROM {edits_with("wiki", "title", "event_time")} e
    LEFT JOIN moves m ON m.wiki = e.wiki AND m.title = e.title
     AND (moved_at, m.seq) > (event_time, e.seq)
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY moved_at, m.seq) = 1
)
SELECT wiki, final_title, count(*) AS edits,
       count(*) FILTER (title <> final_title) AS edits_under_other_titles
FROM renamed GROUP BY ALL
"""


def coedited_page_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs within a wiki that share at least three non-bot editors."""
    return networks.related_pages(read_table(spark, data_dir, "change_events"))


COEDITED_PAGE_PAIRS_SQL = f"""
WITH edited AS (
    SELECT *, count(*) OVER (PARTITION BY wiki, title) AS editors FROM {EDITED_PAGES_SQL}
)
SELECT wiki, a.title AS title_a, b.title AS title_b, count(*) AS shared_editors,
       count(*) / (a.editors + b.editors - count(*)) AS overlap
FROM edited a JOIN edited b USING (wiki, user_name) WHERE a.title < b.title
GROUP BY wiki, a.title, b.title, a.editors, b.editors HAVING count(*) >= 3
"""


def approx_similar_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editor pairs whose page sets have high Jaccard similarity, with no false negatives."""
    return networks.similar_editors(read_table(spark, data_dir, "change_events"))


APPROX_SIMILAR_EDITORS_SQL = f"""
WITH edited AS (
    SELECT *, count(*) OVER (PARTITION BY user_name) AS size
    FROM {EDITED_PAGES_SQL} QUALIFY size >= 5
)
SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) AS shared_pages,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM edited a JOIN edited b USING (wiki, title) WHERE a.user_name < b.user_name
GROUP BY user_a, user_b, a.size, b.size HAVING overlap >= 0.6
"""


def editor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components of editors linked by co-edited pages."""
    return networks.editor_groups(read_table(spark, data_dir, "change_events"))


def page_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank from editors' transitions between pages."""
    return networks.compute_pagerank(read_table(spark, data_dir, "change_events"))
