"""Chat template that delimits turns with markers and escapes text to prevent marker injection.

A turn is `<|im_start|>`, its role, a newline, its text and `<|im_end|>`. Escaping adds a backslash
after every `<` that is followed by zero or more backslashes and `|`. It is fully reversible and
leaves no `<|`, so escaped text cannot contain a special token of this or a similar template.
"""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MARKER_START = re.compile(r"<(?=\\*\|)")
_ESCAPED_MARKER_START = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    return _MARKER_START.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARKER_START.sub("<", text)


def encode_role(role: str) -> str:
    """Return the role line, percent-encoding the role so it cannot contain a marker or newline."""
    return f"{quote(role, safe='')}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of each turn."""
    turns = (
        turn.removeprefix(TURN_START).partition("\n")
        for turn in formatted.split(TURN_END)
    )
    return [
        (unquote(role), unescape(text)) for role, separator, text in turns if separator
    ]
