"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwright.llm.tokenizing import vocabulary_path
from tabwright.runtime.small_tables import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "Two WORDS",
    "trailing blanks  ",
    "it's  <|endoftext|> a\r\nb\x0bc\x0cd\x1ce\x00f",
    "caf\u00e9 cafe\u0301 \u00a0x \u2003y \u0085z \u3000\u4e2d\u6587 \U0001f600\U0001f600 \u0130\u03a3, end.",
    "a" * 20_000,
    "ab " * 5_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key path blob spans rules ids length start offset size token root component_id block digest words kept "
    "distance origin cohort place section order leaf vector id page payload refers_to count text_hash a.b"
).split()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    extra_columns = [
        F.create_map(F.lit("a"), F.lit(1)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        create_local_df(spark, rows, schema).repartition(3).select("*", *extra_columns)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [
        (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return make_df(spark, full_rows, DOCUMENT_SCHEMA)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign non-sequential ids to the given and edge-case texts; add a duplicate row, a duplicate id and a null id."""
    rows = [
        ((7919 * i) % 10_007 - 50, text)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text under a used id"),
        (None, "a text without an id"),
    ]


def write_tables(output_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka to ri men sa lo ne vu di pa chi or",
) -> str:
    def make_word() -> str:
        return "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))

    return "".join(
        make_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_ids_to_bytes(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def shingle_sets(rows: Iterable[tuple], n: int) -> dict[int, set]:
    shingles_by_doc = {}
    for doc_id, text, *_ in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingles = {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, 1))
        } - {()}
        if doc_id is not None:
            shingles_by_doc.setdefault(doc_id, set()).update(shingles)
    return shingles_by_doc


def brute_force_jaccard_pairs(
    sets: dict[int, set], percent: int
) -> dict[tuple[int, int], float]:
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in candidates
        if 100 * overlap >= percent * union
    }


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
