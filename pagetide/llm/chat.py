"""Format conversations as training windows of complete turns that fit a token budget.

Window boundaries are found from prefix sums of per-turn token counts. A continuation window repeats
the system turn and recent history as context, masked from the loss so that each assistant response
is trained on exactly once. Very long conversations are split into independently windowed segments,
so no conversation has to fit in a single task. All other conversation text is shuffled only once.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import map_sorted_groups
from pagetide.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    SYSTEM,
    parse_turns,
    render_turn,
    split_special_tokens,
    unescape,
)
from pagetide.llm.joins import join_lookup
from pagetide.llm.words import null_to_empty
from pagetide.operators.timeline import Timeline, nearest, total

# The parts of a segment, in sort order.
_SYSTEM_TURN, _HISTORY, _OWN = range(3)
_WINDOW_SCHEMA = (
    "first_turn bigint, context_turns int, text string, "
    "loss_spans array<struct<start: int, end: int>>, n_tokens bigint, over_budget boolean"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


class Turn(NamedTuple):
    """A turn in a segment. `own` is False for context copied from an earlier segment."""

    own: bool
    role: str
    text: str
    tokens: int


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: `max_tokens` in total, `history_turns` and `history_tokens` for history.

    A window boundary is also forced after every `segment_turns` turns of a conversation.
    """

    max_tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 1_024

    def __post_init__(self) -> None:
        if self.history_turns > self.segment_turns:
            raise ValueError("The history cannot be longer than a segment")

    def windows(self, segment: int, turns: list[Turn]) -> Iterator[tuple]:
        """Yield the windows of one segment. Context-only turns must come first in `turns`."""
        prefix_sums = [0, *accumulate(turn.tokens for turn in turns)]
        system_indices = [i for i, turn in enumerate(turns) if turn.role == SYSTEM]
        start = sum(not turn.own for turn in turns)
        turn_offset = segment * self.segment_turns - start
        while start < len(turns):
            n_system_turns = bisect_right(system_indices, start)
            system_index = system_indices[n_system_turns - 1] if n_system_turns else -1
            system_turns = [turns[system_index]] if 0 <= system_index < start else []
            available_tokens = (
                self.max_tokens - 1 - sum(turn.tokens for turn in system_turns)
            )
            history_budget = min(
                self.history_tokens, available_tokens - turns[start].tokens
            )
            earliest = max(
                bisect_left(prefix_sums, prefix_sums[start] - history_budget),
                start - self.history_turns,
            )
            history_start = min(max(earliest, system_index + 1), start)
            end = max(
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1,
                start + 1,
            )
            if end < len(turns):
                # End on an assistant turn to keep the next prompt and its response in one window.
                response_ends = (
                    i for i in range(end, start, -1) if turns[i - 1].role == ASSISTANT
                )
                end = next(response_ends, end)
            yield turn_offset + start, *self._render(
                system_turns + turns[history_start:start], turns[start:end]
            )
            start = end

    def _render(self, context: list[Turn], new_turns: list[Turn]) -> tuple:
        parts = [BOS_TOKEN]
        loss_spans = []
        length = len(BOS_TOKEN)
        for i, turn in enumerate(context + new_turns):
            opening, body, closing = render_turn(turn.role, turn.text)
            if i >= len(context) and turn.role == ASSISTANT:
                loss_spans.append(
                    (length + len(opening), length + len(opening) + len(body))
                )
            parts += [opening, body, closing]
            length += len(opening) + len(body) + len(closing)
        n_tokens = 1 + sum(turn.tokens for turn in context + new_turns)
        return (
            len(context),
            "".join(parts),
            loss_spans,
            n_tokens,
            n_tokens > self.max_tokens,
        )


def _segment_entry(segment: Column, part: int, message: Column) -> Column:
    return F.struct(
        segment.alias("segment"), F.lit(part).alias("part"), message.alias("said")
    )


def _split_into_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to segments, copying each one's last turns and active system turn to the next."""
    message = F.col("said")
    segment_size = budget.segment_turns
    system_message = F.when(message["role"] == SYSTEM, message)
    timeline = Timeline.of(turns, ["conv_id"], ["order", "said"])
    numbered = timeline.before(
        position=total(F.lit(1)), system=nearest(system_message)
    ).rows
    segment = F.floor(F.col("position") / segment_size)
    remaining_turns = segment_size - F.col("position") % segment_size
    active_system = F.coalesce(system_message, "system")
    entries = F.array(
        _segment_entry(segment, _OWN, message),
        F.when(
            remaining_turns <= budget.history_turns,
            _segment_entry(segment + 1, _HISTORY, message),
        ),
        F.when(
            (remaining_turns == 1) & active_system.isNotNull(),
            _segment_entry(segment + 1, _SYSTEM_TURN, active_system),
        ),
    )
    return numbered.select("conv_id", "order", F.inline(F.array_compact(entries)))


def _segment_conversations(conversations: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return each conversation's messages (`said`) with their `segment`, `part` and `order`."""
    role, text = (
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    )
    sort_key = F.struct(F.isnull("turn"), "turn")
    join_key = F.struct("conv_id").alias("key")
    turns = conversations.select(
        join_key, sort_key.alias("order"), F.struct(role, text).alias("said")
    )
    long_conversations = (
        conversations.groupBy(join_key)
        .count()
        .filter(F.col("count") > budget.segment_turns)
    )
    turns = join_lookup(turns, long_conversations, ["key"], "left")
    short_conv_turns, long_conv_turns = (
        turns.filter(F.isnull("count") == is_short).select(
            "key.conv_id", "order", "said"
        )
        for is_short in (True, False)
    )
    single_segment_turns = short_conv_turns.select(
        "conv_id", "order", F.lit(0), F.lit(_OWN), "said"
    )
    return _split_into_segments(long_conv_turns, budget).union(single_segment_turns)


def format_conversations(
    conversations: DataFrame,
    count_tokens: Callable[[str], int],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Return one row per training window of `conversations` (`conv_id`, `turn`, `role`, `text`).

    Each row has `first_turn` (position of the first new turn), `context_turns` (number of repeated
    turns before it), `text`, `loss_spans` (end-exclusive code point offsets of the new assistant
    responses) and `n_tokens` (each special token counts as one). Turns are never truncated or
    dropped: an oversized turn gets its own window, flagged `over_budget`.

    Turns are sorted by `turn`, nulls last, with ties broken by role and then full text. Duplicate
    rows are kept as separate turns. A null role or text is treated as empty, and rows with a null
    `conv_id` form a single conversation.
    """

    def build_turn(part: int, role: str, text: str) -> Turn:
        special_tokens, texts = split_special_tokens("".join(render_turn(role, text)))
        return Turn(
            part == _OWN,
            role,
            text,
            len(special_tokens) + sum(map(count_tokens, texts)),
        )

    def build_windows(key: tuple, rows: Iterable[tuple]) -> Iterator[tuple]:
        conv_id, segment = key
        turns = [build_turn(part, **message) for _, part, message in rows]
        return ((conv_id, *window) for window in budget.windows(segment, turns))

    segments = _segment_conversations(conversations, budget)
    schema = f"conv_id {dict(segments.dtypes)['conv_id']}, {_WINDOW_SCHEMA}"
    sort_columns = ["part", "order", "said"]
    return map_sorted_groups(
        segments, ["conv_id", "segment"], sort_columns, build_windows, schema
    )


def _digest(key: tuple, windows: Iterable[tuple]) -> Iterator[tuple]:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for _, context_turns, text, loss_spans in windows:
        for role, content in islice(parse_turns(text), context_turns, None):
            turns_hasher.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in loss_spans:
            target = unescape(text[span["start"] : span["end"]])
            loss_hasher.update(target.encode())
            loss_chars += len(target)
        formatted_chars = formatted_chars + len(text)
        n_windows = n_windows + 1
    digests = n_turns, turns_hasher.hexdigest(), loss_chars, loss_hasher.hexdigest()
    yield *key, *digests, formatted_chars, n_windows


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute checksums of each conversation from its windows to verify formatting is lossless.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline, and
    `loss_sha256` hashes the unescaped text in the loss spans. Hashing is order-dependent, so a
    conversation's windows stream through a single task, with only a few in memory at a time.
    """
    df = windows.select("conv_id", "first_turn", "context_turns", "text", "loss_spans")
    schema = f"conv_id {dict(df.dtypes)['conv_id']}, {_DIGEST_SCHEMA}"
    return map_sorted_groups(df, ["conv_id"], ["first_turn"], _digest, schema)
