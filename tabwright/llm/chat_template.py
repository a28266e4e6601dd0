"""SQL expressions for a chat template that prevents delimiter injection.

A turn consists of ``### role:``, a newline, the text, ``</turn>`` and a newline. Within roles and texts, every
backslash, every ``#`` after another ``#``, and every ``/`` after ``<`` is escaped with a backslash. Escaped content
cannot contain a delimiter, and removing the backslash before each escaped character restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "### "
ROLE_END = ":\n"
TURN_END = "</turn>\n"

_UNSAFE_IN_TEXT = r"\\|(?<=#)#|(?<=<)/"
_UNSAFE_IN_ROLE = rf"{_UNSAFE_IN_TEXT}|\n"


def turn_header(role: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.regexp_replace(role, _UNSAFE_IN_ROLE, r"\\$0"),
        F.lit(ROLE_END),
    )


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(
        turn_header(role),
        F.regexp_replace(text, _UNSAFE_IN_TEXT, r"\\$0"),
        F.lit(TURN_END),
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(conversation: Column) -> Column:
    """Parse a rendered conversation into an array of structs with the ``role`` and ``text`` of each turn."""
    turns = F.array_remove(F.split(conversation, TURN_END), "")
    split_turns = F.transform(
        turns,
        lambda turn: F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2),
    )
    return F.transform(
        split_turns,
        lambda turn: F.struct(
            unescape(turn[0]).alias("role"), unescape(turn[1]).alias("text")
        ),
    )
