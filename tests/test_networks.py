"""Test graph queries that have no SQL equivalent against Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from pagetide.plans import graphs
from pagetide.plans.sql_parts import human_edits_with
from tests import samples
from tests.comparison import assert_rows, fetch
from tests.samples import event


@pytest.fixture(scope="module")
def islands_dir(spark, tmp_path_factory):
    """Write edits for a chain of three editors, one linked only by a bot, and one in dewiki."""
    edits = [
        ("Cy", "A"),
        ("Bo", "A"),
        ("Bo", "B"),
        ("🌋", "B"),
        ("🌋", "B"),
        ("Ｚ", "C"),
    ]
    rows = [
        event(n, n % 2, user_name=user, title=title)
        for n, (user, title) in enumerate(edits)
    ]
    rows += [
        event(10 + n, user_name="Bot", title=t, is_bot=True) for n, t in enumerate("BC")
    ]
    rows += [event(20, wiki="dewiki"), event(21, None, title="D", user_name="Cy")]
    return samples.write_tables(tmp_path_factory.mktemp("islands"), change_events=rows)


@pytest.fixture(params=["islands_dir", "awkward_dir", "data_dir"])
def folder(request, small_slices):
    return request.getfixturevalue(request.param)


def test_editor_components(spark, folder):
    neighbours = defaultdict(set)
    for wiki, title, user in fetch(f"FROM {graphs.EDITED_PAGES_SQL}", folder):
        neighbours[user].add((wiki, title))
        neighbours[wiki, title].add(user)

    expected, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        users = [node for node in component if isinstance(node, str)]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    assert_rows(graphs.editor_components(spark, folder), expected)


def test_page_attention_rank(spark, folder):
    edits_sql = human_edits_with("wiki", "title", "user_name", "event_time")
    sql = f"SELECT user_name, wiki, title FROM {edits_sql} ORDER BY user_name, event_time, seq"
    edits = fetch(sql, folder)
    edges = Counter(
        (a[1:], b[1:]) for a, b in pairwise(edits) if a[0] == b[0] and a != b
    )
    out_weight = Counter(source for source, _ in edges.elements())
    pages = {edit[1:] for edit in edits}

    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        dangling_mass = sum(scores[page] for page in pages if page not in out_weight)
        contributions = dict.fromkeys(pages, dangling_mass / len(pages))
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    expected = [(*page, score) for page, score in scores.items()]
    assert_rows(graphs.page_attention_rank(spark, folder), expected)
