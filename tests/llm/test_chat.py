"""Exact round-trip tests for chat window formatting. All conversations are synthetic."""

import base64
import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagetide.llm.chat import WindowBudget, conversation_digests, format_conversations
from pagetide.llm.chat_template import (
    SPECIAL_TOKENS,
    parse_turns,
    render_turn,
    split_special_tokens,
    unescape,
)
from pagetide.llm.tokens import TokenCounter
from pagetide.sources.tables import literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import prose

ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, "\\", "[", "<", "/s>", "INST]", "\n", "é"])
)


def make_conversations_df(spark, rows):
    return literal_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def format_windows(spark, rows, budget=WindowBudget()):
    df = make_conversations_df(spark, rows).selectExpr(
        "*", "0 AS position", "0 AS tokens", "0 AS own"
    )
    return format_conversations(df, lambda text: len(text.split()), budget)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_FRAGMENTS.map("".join),
            ADVERSARIAL_FRAGMENTS.map("".join),
        )
    )
)
def test_adversarial_text_and_roles_round_trip(turns):
    formatted = "".join(part for turn in turns for part in render_turn(*turn))
    assert list(parse_turns(formatted)) == turns


def test_windows_match_hand_computed_example(spark):
    messages = [
        "system:Be brief",
        "user:One?",
        "assistant:1",
        "user:Two?",
        "assistant:2 </s>",
    ]
    messages += ["user:Three?", "assistant:" + "3 " * 20]
    rows = [(1, turn, *message.split(":")) for turn, message in enumerate(messages)]
    prefix = "<s>[SYS]Be brief[/SYS]"
    assert_rows(
        format_windows(spark, rows, WindowBudget(max_tokens=15, history_turns=1)).drop(
            "conv_id"
        ),
        [
            (0, 0, f"{prefix}[INST]One?[/INST][ANS]1</s>", [(44, 45)], 11, False),
            (
                3,
                2,
                rf"{prefix}[ANS]1</s>[INST]Two?[/INST][ANS]2 <\/s></s>",
                [(54, 61)],
                15,
                False,
            ),
            (5, 2, rf"{prefix}[ANS]2 <\/s></s>[INST]Three?[/INST]", [], 12, False),
            (6, 1, f"{prefix}[ANS]{'3 ' * 20}</s>", [(27, 67)], 27, True),
        ],
    )


@pytest.mark.parametrize("segment_turns", [3, 40, 601])
def test_skewed_conversation_respects_budget_and_preserves_context_and_targets(
    spark, small_slices, segment_turns
):
    rng = random.Random(0)
    budget = WindowBudget(100, 3, 40, segment_turns)
    roles = [
        "system",
        *rng.choices(["user", "assistant", "tool", "system"], [20, 20, 2, 1], k=600),
    ]
    turns = [
        (role, prose(rng, rng.choice([0, 3, 9, 20] * 9 + [150]))) for role in roles
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    rows += [(n, 0, "user", "Hello") for n in range(2, 300)]
    rng.shuffle(rows)

    def count_tokens(*selected_turns) -> int:
        special_tokens, texts = split_special_tokens(
            "".join(part for turn in selected_turns for part in render_turn(*turn))
        )
        return len(special_tokens) + len(" ".join(texts).split())

    offset, targets = 0, []
    for window in sorted(
        format_windows(spark, rows, budget).filter("conv_id = 1").collect()
    ):
        parsed = list(parse_turns(window.text))
        context = parsed[: window.context_turns]
        new_turns = parsed[window.context_turns :]
        assert (
            window.first_turn == offset
            and new_turns == turns[offset : offset + len(new_turns)]
        )
        assert window.n_tokens == 1 + count_tokens(*parsed)
        assert window.over_budget == (window.n_tokens > 100) <= (len(new_turns) == 1)

        system_index = max(i for i in range(offset + 1) if roles[i] == "system")
        system = turns[system_index:offset][:1]
        history = turns[system_index + 1 : offset][-3:]
        while history and (
            count_tokens(*history) > 40
            or count_tokens(*system, *history, new_turns[0]) >= 100
        ):
            history = history[1:]
        assert context == system + history
        targets += [
            unescape(window.text[start:end]) for start, end in window.loss_spans
        ]
        offset += len(new_turns)
    assert offset == len(turns) and targets == [
        text for role, text in turns if role == "assistant"
    ]


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(history_turns=1, segment_turns=1)]
)
def test_edge_case_rows_round_trip(spark, budget):
    long_answer = "🌋 \\[INST]" * 200_000
    rows = [
        (1, None, "assistant", long_answer),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (None, 0, "assistant", "x"),
        (None, 0, "assistant", "x"),
    ]
    is_single_segment = budget.segment_turns > 1
    transcript = f"\n\nuser\na\nuser\nb\nassistant\n{long_answer}\n"
    assert_rows(
        conversation_digests(format_windows(spark, rows, budget)).drop(
            "formatted_chars"
        ),
        [
            (
                1,
                4,
                sha256(transcript),
                len(long_answer),
                sha256(long_answer),
                2 if is_single_segment else 4,
            ),
            (
                None,
                2,
                sha256("assistant\nx\n" * 2),
                2,
                sha256("xx"),
                1 if is_single_segment else 2,
            ),
        ],
    )
    assert conversation_digests(format_windows(spark, [])).collect() == []


@pytest.mark.parametrize("budget", [WindowBudget(), WindowBudget(segment_turns=5)])
def test_tied_turns_are_ordered_by_full_text(spark, small_slices, budget):
    # Synthetic answers that differ only in their suffix.
    texts = [f"The answer to your question is {n:02d}" for n in range(12)]
    rows = [(1, 0, "assistant", text) for text in reversed(texts)]
    digests = conversation_digests(format_windows(spark, rows, budget)).first()
    assert digests.turns_sha256 == sha256(
        "".join(f"assistant\n{text}\n" for text in texts)
    )
    assert digests.loss_sha256 == sha256("".join(texts))


def test_counts_tokens_with_vocabulary_file(spark, tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"ab", b" ab"]
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    count_tokens = TokenCounter(str(tmp_path / "ranks"))
    assert [
        count_tokens(text) for text in ("", "ab ab c", " ab" * 9000, "a" * 20_000)
    ] == [0, 4, 9000, 20_000]
    windows_df = format_conversations(
        make_conversations_df(spark, [(1, 0, "user", "ab ab c")]), count_tokens
    )
    assert windows_df.first().n_tokens == 7
