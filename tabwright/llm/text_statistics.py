"""Counts that describe a text, computed inside its own row by SQL functions alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

WHITESPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"

# Each window's hash above its position, as one number, because plain numbers sort far faster than structs.
_SORTED_KEYS_SQL = """
    sort_array(transform(
        slice(words, 3, size(words)), (third, at) -> shiftleft(xxhash64(words[at], words[at + 1], third), 31) | at))
"""
# Only the windows that share their hash with a neighbour are then sorted by their words, which decide.
_CANDIDATE_WINDOWS_SQL = """
    sort_array(transform(
        transform(
            filter(keys, (key, i) ->
                shiftright(key ^ get(keys, i - 1), 31) = 0 OR shiftright(key ^ get(keys, i + 1), 31) = 0),
            key -> int(key & 2147483647)),
        at -> struct(array_join(slice(words, at + 1, 3), ' ') AS text, at)))
"""
_REPEAT_WORDS_SQL = """
    size(array_distinct(flatten(transform(
        filter(windows, (window, i) -> window.text IN (get(windows, i - 1).text, get(windows, i + 1).text)),
        window -> array(window.at, window.at + 1, window.at + 2)))))
"""


def text_statistics(texts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and these counts over each whole ``text``, which must not be null:

    - ``n_words`` and ``word_chars``: runs between ASCII white space, and the code points in them;
    - ``n_symbols`` and ``n_capitals``: characters of ``SYMBOLS``, and upper-case letters;
    - ``n_lines`` and ``n_dup_lines``: lines with a word, and those of them that equal an earlier line;
    - ``n_repeat_words``: words in any window of three that occurs twice or more, its first occurrence included.

    The work per text is O(n log n), and nothing is shuffled.
    """
    split = texts.selectExpr(
        *keep,
        f"array_remove(split(text, r'[{WHITESPACE}]'), '') AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'[^{WHITESPACE}]') AS lines",
        f"bigint(regexp_count(text, r'{SYMBOLS}')) AS n_symbols",
        r"bigint(regexp_count(text, r'\p{Lu}')) AS n_capitals",
    )
    keyed = split.selectExpr("*", f"{_SORTED_KEYS_SQL} AS keys")
    return keyed.selectExpr("*", f"{_CANDIDATE_WINDOWS_SQL} AS windows").selectExpr(
        *keep,
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "n_symbols",
        "n_capitals",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint({_REPEAT_WORDS_SQL}) AS n_repeat_words",
    )
