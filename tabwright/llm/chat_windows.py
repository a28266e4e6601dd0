"""Split conversations into training windows that fit a token budget, without splitting any turn.

Each subsequent window starts with the conversation's system turn and recent history, so assistant responses keep
their context. Repeated turns are masked out of the loss, so every assistant text is a training target exactly once.
"""

from __future__ import annotations

import hashlib
import itertools
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm.batches import (
    Batches,
    to_byte_buffers,
    iter_rows,
    slice_batches,
    map_batches,
    text_or_empty,
    to_batches,
)
from tabwright.llm.chat_template import (
    TURN_END,
    parse_turns,
    render_turn,
    turn_header,
    unescape,
)
from tabwright.llm.joins import split_by_bloom_filter
from tabwright.llm.tokenizing import TextEncoder
from tabwright.llm.word_cache import TOKEN_DTYPE
from tabwright.runtime.scratch import ScratchFolder

SYSTEM = "system"
ASSISTANT = "assistant"

_LAST_SECTION = 2**63 - 1
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window_no": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "n_repeated": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowSettings:
    """Window limits: ``budget`` tokens in total, with history capped by ``history_tokens`` and ``history_turns``.

    A new window also starts at every turn number that is a multiple of ``section_turns``, so the sections of a very
    long conversation can be processed by different tasks.
    """

    budget: int = 2048
    history_tokens: int = 512
    history_turns: int = 2
    section_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("The history must be shorter than a section")


def format_windows(
    turns: DataFrame, encoder: TextEncoder, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` rows with ``chat_template`` and split them into windows.

    Returns ``conv_id``, the sort keys ``section`` and ``window_no``, ``text``, ``n_tokens``, ``n_repeated`` (the
    number of leading repeated turns) and ``loss_spans`` (the code point ranges of the new assistant texts).

    A null role or text is treated as empty. Turns are sorted by number with nulls last, then by role and text; ties
    and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. If there are several system turns,
    the first is carried forward. A turn that does not fit alongside the system turn is not truncated, so its window's
    ``n_tokens`` exceeds the budget.
    """
    broadcast_encoder = encoder.broadcast(turns.sparkSession)

    def count_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "rendered"):
            offsets = to_byte_buffers(
                broadcast_encoder.value.encode(batch["rendered"])
            )[1]
            yield batch.append_column(
                "tokens", pa.array(np.diff(offsets) // TOKEN_DTYPE.itemsize)
            )

    def split_into_windows(batches: Batches) -> Batches:
        windows = (
            {
                "conv_id": conv_id,
                "section": section,
                "window_no": window_no,
                **_build_window(repeated, new),
            }
            for (conv_id, section), rows in itertools.groupby(
                iter_rows(count_tokens(batches)), itemgetter(*keys)
            )
            for window_no, (repeated, new) in enumerate(_spans(rows, settings))
        )
        return to_batches(windows, _WINDOW_SCHEMA, lambda window: len(window["text"]))

    keys = ("conv_id", "section")
    sections = (
        _assign_sections(turns, settings)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "order")
    )
    role = F.col("order.role")
    text = F.col("order.text")
    header_length = F.length(turn_header(role)).alias("header")
    rendered = sections.select(
        *keys,
        "is_context",
        role,
        header_length,
        render_turn(role, text).alias("rendered"),
    )
    return map_batches(rendered, split_into_windows, from_arrow_schema(_WINDOW_SCHEMA))


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse and unescape each window's text, adding its new ``turns`` and the ``loss_text`` in its loss spans."""
    parsed = parse_turns(F.col("text"))
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span.start + 1, span.end - span.start)),
    )
    new_turns = F.filter(parsed, lambda _, index: index >= F.col("n_repeated"))
    return windows.withColumns(
        {"turns": new_turns, "loss_text": F.array_join(targets, "")}
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute digests of each conversation's parsed windows, to verify that formatting was lossless.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline per turn), ``loss_chars``,
    ``loss_sha256``, ``formatted_chars`` and ``n_windows``. SHA-256 is sequential, so each conversation is streamed
    through a single task.
    """

    def compute_digests(batches: Batches) -> Batches:
        conversations = itertools.groupby(iter_rows(batches), itemgetter("conv_id"))
        return to_batches(
            itertools.starmap(_digest_conversation, conversations), _DIGEST_SCHEMA
        )

    # Most conversations fit in one window and can be hashed without a shuffle.
    multi_window_ids = (
        windows.groupBy("conv_id").count().where("count > 1").select("conv_id")
    )
    maybe_multi_window, single_window = split_by_bloom_filter(
        windows,
        *ScratchFolder(windows.sparkSession, "longer").store_counted(multi_window_ids),
        ["conv_id"],
    )
    repartitioned = maybe_multi_window.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window_no"
    )
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return map_batches(
        _select_digest_inputs(repartitioned), compute_digests, schema
    ).union(map_batches(_select_digest_inputs(single_window), compute_digests, schema))


def _select_digest_inputs(windows: DataFrame) -> DataFrame:
    """Select the per-window values used to compute the conversation digests."""
    return parse_windows(windows).selectExpr(
        "conv_id",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS listing",
        "loss_text",
        "length(text) AS formatted_chars",
    )


def _assign_sections(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Assign each turn to its section, and copy it as context into any later section that may repeat it."""
    section_size = settings.section_turns
    turn = F.col("turn").cast("bigint")
    sort_key = F.struct(
        turn.isNull(),
        turn.alias("turn"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    assigned = turns.select(
        F.col("conv_id").cast("bigint"), sort_key.alias("order")
    ).selectExpr(
        "conv_id",
        f"coalesce(order.turn div {section_size}, {_LAST_SECTION}) AS section",
        "order",
    )
    lookahead = f"try_add(order.turn, {settings.history_turns}) div {section_size}"
    history = assigned.where(
        f"{lookahead} > section AND order.role != '{SYSTEM}'"
    ).withColumn("section", F.expr(lookahead))
    system_turns = assigned.where(f"order.role = '{SYSTEM}'").groupBy(
        F.col("conv_id").alias("owner")
    )
    first_system_turns = system_turns.agg(
        F.min(F.struct("section", "order")).alias("system")
    )
    is_later_section = F.expr("conv_id <=> owner AND section > system.section")
    later_sections = (
        assigned.select("conv_id", "section")
        .distinct()
        .join(first_system_turns, is_later_section)
    )
    context = history.union(later_sections.select("conv_id", "section", "system.order"))
    return assigned.withColumn("is_context", F.lit(False)).union(
        context.withColumn("is_context", F.lit(True))
    )


def _spans(
    rows: Iterator[dict], settings: WindowSettings
) -> Iterator[tuple[list[dict], list[dict]]]:
    """Yield the repeated turns and the new turns for each window in a section.

    Duplicate turn numbers can make a section arbitrarily long, so it is processed in chunks, with context carried
    over from one chunk to the next.
    """
    turns, system_idx = [], None
    for chunk in itertools.batched(rows, 2 * settings.section_turns):
        context_start = max(
            len(turns) - settings.history_turns,
            0 if system_idx is None else system_idx + 1,
        )
        context = [
            *([] if system_idx is None else [turns[system_idx]]),
            *turns[context_start:],
        ]
        turns, start = [*context, *chunk], len(context) + sum(
            turn["is_context"] for turn in chunk
        )
        system_idx = next(
            (i for i, turn in enumerate(turns) if turn["role"] == SYSTEM), None
        )
        offsets = [0, *itertools.accumulate(turn["tokens"] for turn in turns)]
        while start < len(turns):
            prefix, min_start = (
                ([turns[system_idx]], system_idx + 1)
                if system_idx is not None and system_idx < start
                else ([], 0)
            )
            remaining_budget = settings.budget - sum(turn["tokens"] for turn in prefix)
            history_budget = max(
                0,
                min(settings.history_tokens, remaining_budget - turns[start]["tokens"]),
            )
            history_start = max(
                bisect_left(offsets, offsets[start] - history_budget),
                start - settings.history_turns,
                min_start,
            )
            stop = max(
                bisect_right(offsets, offsets[history_start] + remaining_budget) - 1,
                start + 1,
            )
            yield prefix + turns[history_start:start], turns[start:stop]
            start = stop


def _build_window(repeated_turns: list[dict], new_turns: list[dict]) -> dict:
    spans = []
    offset = sum(len(turn["rendered"]) for turn in repeated_turns)
    for turn in new_turns:
        if turn["role"] == ASSISTANT:
            spans.append(
                {
                    "start": offset + turn["header"],
                    "end": offset + len(turn["rendered"]) - len(TURN_END),
                }
            )
        offset += len(turn["rendered"])
    return {
        "text": "".join(turn["rendered"] for turn in repeated_turns + new_turns),
        "n_tokens": sum(turn["tokens"] for turn in repeated_turns + new_turns),
        "n_repeated": len(repeated_turns),
        "loss_spans": spans,
    }


def _digest_conversation(conv_id: int | None, windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for window in windows:
        turns_hash.update(window["listing"].encode())
        loss_hash.update(window["loss_text"].encode())
        totals.update(
            n_turns=window["n_turns"], formatted_chars=window["formatted_chars"]
        )
        totals.update(loss_chars=len(window["loss_text"]), n_windows=1)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
