"""Lossless ChatML-style formatting and parsing, with escaping to prevent turn marker injection."""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MARKER_START_RE = re.compile(r"<(\\*\|)")
_ESCAPED_MARKER_START_RE = re.compile(r"<\\(\\*\|)")


def escape(text: str) -> str:
    r"""Escape ``<|`` as ``<\|``, adding another backslash to already escaped sequences."""
    return _MARKER_START_RE.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _ESCAPED_MARKER_START_RE.sub(r"<\1", text)


def format_turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """Format a turn as ``(header, body, footer)``, percent-encoding the role."""
    return f"{TURN_START}{quote(role, safe='')}\n", escape(text), f"{TURN_END}\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    turns = []
    for turn in formatted.split(TURN_START)[1:]:
        role, _, body = turn.removesuffix(f"{TURN_END}\n").partition("\n")
        turns.append((unquote(role), unescape(body)))
    return turns
