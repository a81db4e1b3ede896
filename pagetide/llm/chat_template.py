"""A chat template that delimits every turn and can always be parsed back losslessly.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][ANS]Hello.</s>[ROLE]tool[SAYS]42[/ROLE]

Message text and role names are escaped by doubling backslashes and inserting a backslash after the
first character of any special token, so content cannot close its own turn or spoof another role.
"""

import re
from collections.abc import Iterator
from itertools import chain

BOS_TOKEN = "<s>"
SYSTEM, ASSISTANT = "system", "assistant"
_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_ROLE_ENDS = "[/ROLE]"
SPECIAL_TOKENS = [BOS_TOKEN, *chain(*_ROLE_MARKERS.values()), _ROLE, _SAYS, _ROLE_ENDS]

_SPECIAL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.S)
_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _ROLE_MARKERS.items()
}


def escape(text: str) -> str:
    return _SPECIAL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the opening marker, escaped text and closing marker of a turn."""
    opening, closing = _ROLE_MARKERS.get(role) or (
        f"{_ROLE}{escape(role)}{_SAYS}",
        _ROLE_ENDS,
    )
    return opening, escape(text), closing


def split_special_tokens(formatted: str) -> tuple[list[str], list[str]]:
    """Split formatted text into its special tokens and the escaped text following each one."""
    parts = _SPECIAL_TOKEN_PATTERN.split(formatted)
    return parts[1::2], parts[2::2]


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    custom_role = ""
    for token, text in zip(*split_special_tokens(formatted)):
        if token == _ROLE:
            custom_role = unescape(text)
        elif token == _SAYS or token in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER.get(token, custom_role), unescape(text)
