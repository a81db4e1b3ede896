"""Example-based tests for reports whose patterns are too rare to occur in random events."""

from pagetide.analytics.editing import mutual_reverts
from pagetide.analytics.lineage import resolve_final_titles, merge_renamed_edits
from tests import samples
from tests.comparison import assert_rows
from tests.samples import event


def make_revision(
    seq: int,
    rev_id: int,
    parent_id: int,
    user: str,
    old_bytes: int,
    new_bytes: int,
    title: str = "A",
):
    sizes = {"old_bytes": old_bytes, "new_bytes": new_bytes}
    return event(
        seq,
        rev_id=rev_id,
        parent_rev_id=parent_id,
        user_name=user,
        title=title,
        **sizes
    )


def move(seq: int, minutes: float, title: str, target: str):
    log_fields = {"change_type": "log", "log_action": "move"}
    return event(seq, minutes, title=title, move_target=target, **log_fields)


def test_edit_war_requires_reverts_in_both_directions(spark, small_slices):
    edit_war = [
        make_revision(1, 1, 0, "Bo", 10, 20),
        make_revision(2, 2, 1, "Ada", 20, 10),
    ]
    edit_war += [make_revision(seq, seq, 2, "Bo", 10, 20) for seq in range(100, 140)]
    duplicate = make_revision(3, 2, 1, "Ada", 20, 10)
    one_way_revert = make_revision(4, 4, 1, "Cy", 20, 10)
    self_revert = make_revision(5, 5, 1, "Bo", 20, 10)
    other_page_edit = make_revision(6, 6, 1, "Ada", 20, 10, title="B")
    same_size = [
        make_revision(n, n, n - 1, user, 5, 5) for n, user in enumerate("XYX", start=10)
    ]
    rows = [
        *edit_war,
        duplicate,
        one_way_revert,
        self_revert,
        other_page_edit,
        *same_size,
    ]
    reverts_df = mutual_reverts(samples.table(spark, "change_events", rows))
    assert_rows(reverts_df, [("enwiki", "A", "Ada", "Bo", 1, 40)])


def test_title_lineage_handles_reverted_moves_and_reused_titles(spark):
    moves = [move(1, 10, "A", "B"), move(2, 20, "B", "A"), move(3, 30, "A", "C")]
    edits = [
        event(10, 0),
        event(11, 15, title="B"),
        event(12, 40),
        event(13, 40, title="C"),
    ]
    events_df = samples.table(
        spark, "change_events", [*moves, move(4, 10, "A", "B"), *edits]
    )
    resolved_df = resolve_final_titles(events_df).select("seq", "final_title", "hops")
    assert_rows(resolved_df, [(1, "C", 3), (2, "C", 2), (3, "C", 1)])
    assert_rows(
        merge_renamed_edits(events_df), [("enwiki", "C", 3, 2), ("enwiki", "A", 1, 0)]
    )
