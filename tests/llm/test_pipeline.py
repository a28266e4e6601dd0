import random
import zlib

import pytest

import corpus_pipeline
from tabwright.llm import joins
from tests.llm.support import (
    make_documents_df,
    make_df,
    sorted_rows,
    random_text,
    write_tables,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    "broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "sieved"]
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    text = random_text(random.Random(2), 100)
    rows = [*with_edge_case_rows([text]), (None, text)]
    docs_df = make_documents_df(spark, rows)
    input_dir = write_tables(tmp_path, labels=make_df(spark, [], LABEL_SCHEMA))
    *output_dfs, packed_df = [
        stage(spark, docs_df, input_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in output_dfs)
    filtered, sampled, deduplicated, redacted = (
        df.select("doc_id", "text").collect() for df in output_dfs
    )
    assert sorted_rows(filtered) == sorted_rows(row for row in rows if row[1] == text)
    assert sorted_rows(sampled) == sorted_rows(rows)
    # A long run of "a" is redacted because it is a valid hexadecimal string.
    assert sorted_rows(redacted) == sorted_rows(
        (key, "[REDACTED]" if t == "a" * 20_000 else t) for key, t in rows
    )
    assert sorted((row.doc_id for row in deduplicated), key=repr) == sorted(
        [*dict(rows), None], key=repr
    )
    assert packed_df.filter("piece = 0").count() == len(rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        documents=make_documents_df(spark, []),
        labels=make_df(spark, [], LABEL_SCHEMA),
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
