"""A chat template that round-trips losslessly for any message content.

    <s>[ROLE]system[TEXT]Be brief.[/ROLE][INST]Hi[/INST][ANSWER]Hello</s>

Control strings in a role or content are escaped with a backslash after their first character to prevent turn injection.
"""

import re
from collections.abc import Mapping, Sequence

START = "<s>"
# Opening and closing markers per role. Other role names are written between the first two GENERIC_ROLE_MARKERS.
ROLE_MARKERS = {"user": ("[INST]", "[/INST]"), "assistant": ("[ANSWER]", "</s>")}
GENERIC_ROLE_MARKERS = "[ROLE]", "[TEXT]", "[/ROLE]"
CONTROL_STRINGS = (
    START,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *GENERIC_ROLE_MARKERS,
)

_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_UNESCAPED = re.compile(rf"[<\[](?=\\*+(?:{_CONTROL_SUFFIXES}))")
_ESCAPE = re.compile(rf"(?<=[<\[])\\(?=\\*+(?:{_CONTROL_SUFFIXES}))")
_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")


def render(turns: Sequence[Mapping[str, str]]) -> str:
    """Serialize turns, each with a ``role`` and ``content``, to a single string."""
    parts = [START]
    for turn in turns:
        role = turn["role"]
        opening, closing = ROLE_MARKERS.get(role) or (
            GENERIC_ROLE_MARKERS[0] + escape(role) + GENERIC_ROLE_MARKERS[1],
            GENERIC_ROLE_MARKERS[2],
        )
        parts += opening, escape(turn["content"]), closing
    return "".join(parts)


def parse(text: str) -> list[dict[str, str]]:
    """Parse the output of :func:`render` back into turns."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    parts = _CONTROL.split(text)
    return [
        {
            "role": role_by_marker.get(control) or unescape(before),
            "content": unescape(after),
        }
        for before, control, after in zip(parts[::2], parts[1::2], parts[2::2])
        if control in role_by_marker or control == GENERIC_ROLE_MARKERS[1]
    ]


def escape(text: str) -> str:
    return _UNESCAPED.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPE.sub("", text) if "\\" in text else text
