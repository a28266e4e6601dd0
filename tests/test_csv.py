import pandas as pd
import pytest

from tabwright.plans import ingest
from tabwright.runtime.small_tables import create_local_df
from tabwright.schema import CSV_LINES_SCHEMA, MEASUREMENTS
from tabwright.sources import deliveries
from tabwright.sources.csv_files import read_table, write_table
from tests import brute_force
from tests.brute_force import BOM
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_numeric_df,
    read_csv_folder,
    to_pandas,
    collect_column,
)

# Synthetic CSV lines, many of them intentionally malformed.
HEADER = f'{BOM}X11_mean, "id" ,Field.note,SOIL_bdod_0.5cm\r'
EXPECTED_BY_LINE = {
    '1.5,1,"a, ""b""",2\r': (1, 1.5, 2.0),
    f'{BOM} +.5e1 ," -2 ",,-inf': (-2, 5.0, -INF),
    "N/A,9223372036854775807": (2**63 - 1, None, None),
    '7.,3,"' + 'x,""' * 20_000 + '",None': (3, 7.0, None),
    '1,4,"open,2': "open_quote",
    "oops,oops,,,": "extra_cells",
    "1,9223372036854775808,,2": "bad_id",
    "1,5.0,,2": "bad_id",
    "1": "bad_id",
    " ": "bad_id",
    HEADER: "bad_id",
    '"1,5",6,,2': "bad_number",
    "1d,7,,2": "bad_number",
    "Infinity,8,,2": "bad_number",
    "\N{ARABIC-INDIC DIGIT ONE},9,,2": "bad_number",
}


def make_lines_df(spark, files: dict):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return create_local_df(spark, rows[::-1], CSV_LINES_SCHEMA)


def test_accepts_valid_lines_and_rejects_malformed_lines(spark):
    validated_df = deliveries.validate_lines(
        make_lines_df(
            spark, {"a": [None, "\r", HEADER, *EXPECTED_BY_LINE], "blank": ["", None]}
        )
    )
    results = {
        row.line_no: row.reason
        for row in deliveries.get_rejected_lines(validated_df).collect()
    }
    for row in deliveries.get_accepted_samples(validated_df).collect():
        results[row.line_no] = (row.id, row.x11_mean, row.soil_bdod_0_5cm)
    assert results == dict(enumerate(EXPECTED_BY_LINE.values(), start=4))
    line_counts = sorted(
        map(tuple, deliveries.count_lines_by_file(validated_df).collect())
    )
    assert line_counts == [("a", 18, 2, 4, 11, 4 * 163 - 2), ("blank", 2, 2, 0, 0, 0)]


def test_schema_inference_edge_cases(spark):
    header = 'n,gap,"wide",text'
    files = {
        "bare": ["a,b"],
        "mixed": [header, "1,2,3,4", header, f"+5,,{2**63},x", "1,2,3,4,5"],
    }
    assert sorted(
        map(tuple, deliveries.infer_schemas(make_lines_df(spark, files)).collect())
    ) == [
        ("bare", 1, "a", 0, 0, "double"),
        ("bare", 2, "b", 0, 0, "double"),
        ("mixed", 1, "n", 2, 0, "bigint"),
        ("mixed", 2, "gap", 2, 1, "double"),
        ("mixed", 3, "wide", 2, 0, "double"),
        ("mixed", 4, "text", 2, 0, "string"),
    ]


@pytest.mark.parametrize(
    "header_budget",
    [deliveries.MAX_BROADCAST_HEADER_BYTES, 0],
    ids=["broadcast", "sliced"],
)
def test_loaded_rows_match_reference_parser(
    spark, data_dir, tables, tmp_path, monkeypatch, header_budget
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_HEADER_BYTES", header_budget)
    monkeypatch.setattr(deliveries, "_LINES_PER_SLICE", 10)
    accepted, rejected = brute_force.judged_lines(tables["csv_lines"])
    assert_same_rows(
        ingest.load_csv_files(spark, data_dir, str(tmp_path)), accepted, tolerance=0
    )
    assert_same_rows(pd.read_parquet(tmp_path / "quarantine.parquet"), rejected)
    assert (
        tuple(pd.read_parquet(tmp_path / "samples.parquet").columns[3:]) == MEASUREMENTS
    )


def test_rejected_lines_match_reference_parser(spark, data_dir, tables):
    assert_same_rows(
        ingest.rejected_csv_lines(spark, data_dir),
        brute_force.judged_lines(tables["csv_lines"])[1],
    )


def test_inferred_schemas_match_reference_parser(spark, data_dir, tables):
    expected = []
    for name, header, lines in brute_force.parse_files(tables["csv_lines"]):
        rows = [
            fields
            for _, is_header, fields in lines
            if fields and not is_header and len(fields) <= len(header)
        ]
        for index, column in enumerate(header):
            non_null = [
                row[index]
                for row in rows
                if index < len(row) and row[index] not in brute_force.NULL_TOKENS
            ]
            is_bigint = len(non_null) == len(rows) > 0 and all(
                map(brute_force.is_integer, non_null)
            )
            data_type = (
                "bigint"
                if is_bigint
                else "double" if all(map(brute_force.is_number, non_null)) else "string"
            )
            expected.append(
                (
                    name,
                    index + 1,
                    column,
                    len(rows),
                    len(rows) - len(non_null),
                    data_type,
                )
            )
    actual = ingest.infer_csv_schema(spark, data_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_load_csv_folder_preserves_line_numbers_across_file_splits(
    spark, tables, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 9000)
    for name, file_lines in (
        tables["csv_lines"].sort_values("line_no").groupby("file_name")
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            "\n".join(file_lines.line_text.fillna("")).encode()
        )
    actual = to_pandas(ingest.load_csv_folder(spark, str(tmp_path)))
    actual["file_name"] = actual.file_name.str.split(f"{tmp_path}/").str[1]
    assert_same_rows(
        actual, brute_force.judged_lines(tables["csv_lines"])[0], tolerance=0
    )


@pytest.mark.parametrize("tasks", [(1, 64), (64, 1)])
def test_line_numbers_are_stable_when_file_partitioning_changes(
    spark, tmp_path, configure, tasks
):
    for file_no in range(8):
        (tmp_path / f"{file_no}.csv").write_text(
            "".join(f"{file_no} {line}\n" for line in range(1, 5))
        )
    configure("spark.sql.files.minPartitionNum", tasks[0])
    lines_df = deliveries.read_lines(spark, str(tmp_path))
    configure("spark.sql.files.minPartitionNum", tasks[1])
    actual = sorted(
        (row.file_name[-5:], row.line_no, row.line_text) for row in lines_df.collect()
    )
    assert actual == [
        (f"{file_no}.csv", line, f"{file_no} {line}")
        for file_no in range(8)
        for line in range(1, 5)
    ]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, INF, -INF, None, NAN]
    text = ' Blade, "dry" \\ mm\N{SUPERSCRIPT TWO} '
    df = make_numeric_df(spark, **{"a.b": values}).selectExpr(
        f"id + {2**62} AS id", "`a.b`", f"r'{text}' AS note"
    )
    write_table(df.repartition(3), str(tmp_path / "table"))
    reloaded_df = read_table(spark, str(tmp_path / "table"), df.schema)
    assert reloaded_df.count() == len(reloaded_df.select("note", "id").collect()) == 7
    assert collect_column(reloaded_df, "a.b") == [*values[:-1], None]
    assert collect_column(reloaded_df, "id") == [
        2**62 + offset for offset in range(1, 8)
    ]
    assert (
        set(collect_column(reloaded_df, "note"))
        == set(read_csv_folder(tmp_path / "table").note)
        == {text}
    )


def test_import_csv_table_infers_column_types(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        f"{BOM}id,SOIL_0.5cm,X11_mean,Note\n1,NA,inf,dry\n2, 3 ,1e2,None\n3,4,,5\n"
    )
    df = ingest.import_csv_table(spark, str(tmp_path / "train.csv"), str(tmp_path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("soil_0_5cm", "double"),
        ("x11_mean", "double"),
        ("note", "string"),
    ]
    assert sorted(map(tuple, df.collect())) == [
        (1, None, INF, "dry"),
        (2, 3, 100, None),
        (3, 4, None, "5"),
    ]
    assert (tmp_path / "train_samples.parquet").is_dir()
