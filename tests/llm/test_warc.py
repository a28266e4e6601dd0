import gzip
import random

import pytest

from tabwright.llm import warc
from tabwright.llm.files import new_file
from tests.llm.support import sha256

SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(index: int, content: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:n:{index}\r\nContent-Length: {len(content)}"
    return header.encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    # These archives are deliberately corrupted for the test.
    valid_records = make_warc_record(0, b"fine") * 2
    archives = {
        "cut stream": gzip.compress(
            valid_records + make_warc_record(1, random.Random(1).randbytes(90_000))
        )[:-9000],
        "cut record": gzip.compress(
            valid_records + make_warc_record(1, b"x" * 99)[:-20]
        ),
        "junk after": gzip.compress(valid_records + b"junk"),
        "no length": gzip.compress(valid_records + b"WARC/1.1\r\n\r\n"),
        "not gzip": valid_records,
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    paths = [
        None,
        *(str(tmp_path / f"{name}.warc.gz") for name in [*archives, "not gzip"]),
    ]
    paths_df = spark.createDataFrame([(path,) for path in paths], "path string")
    report = warc.normalise_archives(paths_df, str(tmp_path / "out")).collect()
    assert sorted(row.records for row in report) == [0, 2, 2, 2, 2] and all(
        row.error for row in report
    )
    assert (
        warc.read_records(
            warc.read_index(spark, str(tmp_path / "out")), str(tmp_path / "out")
        ).count()
        == 8
    )


def test_new_file_is_atomic_under_failed_and_speculative_attempts(tmp_path):
    uri = f"file:{tmp_path}/archive"
    with new_file(uri) as slow_attempt, new_file(uri) as speculative_attempt:
        for attempt in (slow_attempt, speculative_attempt):
            attempt.write(b"whole")
        assert not (tmp_path / "archive").exists()
    with pytest.raises(InterruptedError), new_file(uri) as failed_attempt:
        failed_attempt.write(b"wh")
        raise InterruptedError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
