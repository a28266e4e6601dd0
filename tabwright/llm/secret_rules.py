"""Secret detection rules, and the SQL expressions that locate and mask their matches."""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regular expression that must not match the empty string.

    ``group`` is the capture group containing the secret and must end where the match ends. Matches are found left to
    right without overlap; those whose secret is shorter than ``min_length`` are then dropped. By default a span covers
    only the secret, which suits masking. With ``whole_match``, it also covers the preceding part of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Fingerprint of the rule definition, so editing a rule triggers a rescan without a manual version bump."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: Column) -> Column:
        """Return the ``start`` and exclusive ``end`` offsets of every secret, in code points."""
        pattern = F.lit(self.pattern)

        def get_span_length(match: Column, secret: Column) -> Column:
            return F.when(
                F.length(secret) >= self.min_length,
                F.length(match if self.whole_match else secret),
            )

        def locate_spans(matches: Column) -> Column:
            # Each end offset is the cumulative length of the matches so far and the gaps before them.
            gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
            ends = _prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
                ),
                operator.add,
            )
            secrets = (
                F.regexp_extract_all(text, pattern, self.group)
                if self.group
                else matches
            )
            spans = F.zip_with(
                ends,
                F.zip_with(matches, secrets, get_span_length),
                lambda end, length: _span(end - length, end),
            )
            valid_spans = F.filter(spans, lambda span: span.start.isNotNull())
            return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

        return _evaluate_once(F.regexp_extract_all(text, pattern, 0), locate_spans)


# Credential assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus PEM private key bodies, passwords in URLs, and HTTP bearer tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"PRIVATE KEY-----\r?\n([A-Za-z0-9+/=\r\n]+)",
        group=1,
        min_length=40,
    ),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
    Rule("bearer", r"Bearer\x20+([A-Za-z0-9._~+/=-]{20,})", group=1),
)

# Rules for reporting, where the span of a credential assignment starts at its keyword.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span in ``text`` with ``mask``. Spans must be sorted; overlapping spans are merged into one mask."""
    gap_ends = F.array_append(spans.start, F.length(text))
    gap_starts = F.array_prepend(_prefix_scan(spans.end, F.greatest), 0)
    gaps = F.filter(
        F.zip_with(gap_starts, gap_ends, _span), lambda gap: gap.start <= gap.end
    )

    # Array slicing is linear in the slice length, whereas ``substring`` scans from the start of the text on every call.
    def extract_unmasked_segments(characters: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap.start + 1, gap.end - gap.start), ""
            ),
        )

    return F.array_join(
        _evaluate_once(F.split(text, ""), extract_unmasked_segments), mask
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, in O(log n) passes (Hillis-Steele)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )
