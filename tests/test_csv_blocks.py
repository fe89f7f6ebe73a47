"""Large CSV files read in blocks give the records of the whole file."""

from __future__ import annotations

import random

import pytest

from revmart.sources.csv_landing import read_csv_landing
from revmart.sources.csv_records import csv_records


@pytest.fixture
def small_blocks(spark):
    """Blocks of 1,500 bytes, so that small files have many."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _made_up_csv(rng: random.Random) -> bytes:
    """Text made up for the test: plain and quoted fields, stray quotes, line breaks within quotes, blank lines."""
    plain = ["a", "", " x ", 'in"ch', "é中😀", "1.5", "lone\rreturn"]
    quoted = ['"a,b"', '"say ""hi"""', '"two\nlines"', '"three\r\n\nlines"', '""', '"end"x', '"' + "long\n" * 700 + '"']
    weights = [4] * len(plain) + [2] * (len(quoted) - 1) + [0.05]
    ends = ["\n", "\r\n", "\n\n"]
    lines = (",".join(rng.choices(plain + quoted, weights, k=rng.randint(1, 12))) + rng.choice(ends) for _ in range(60))
    return "".join(["order_id,qty\n", *lines]).encode()


def _tables(spark, folder, large):
    """File facts by path, and lines by path and number."""
    files, lines = (df.collect() for df in read_csv_landing(spark, folder, large))
    paths = {f.file_id: f.path for f in files}
    return {f.path: f for f in files}, {(paths[x.file_id], x.line_no): tuple(x) for x in lines}


def test_blocks_give_the_records_of_whole_files(spark, tmp_path, small_blocks):
    rng = random.Random(4)
    drops = {f"sales {i}.csv": _made_up_csv(rng) for i in range(4)}
    drops["mark.csv"] = b"\xef\xbb\xbf" + drops["sales 0.csv"]
    drops["no end.csv"] = drops["sales 1.csv"] + b'"never closed\n' + b"x,y\n" * 500
    drops["latin.csv"] = drops["sales 2.csv"] + "caf\xe9\n".encode("latin-1")
    drops["blank.csv"] = b"\n" * 2000
    drops["copy.csv"] = drops["sales 3.csv"]
    drops["small.csv"], drops["empty.csv"] = b"a,b\n1,2\n", b""
    for name, content in drops.items():
        (tmp_path / name).write_bytes(content)

    whole, whole_lines = _tables(spark, str(tmp_path), 1 << 30)
    files, lines = _tables(spark, str(tmp_path), 100)
    assert len(whole) == len(drops) and lines == whole_lines
    for path, file in files.items():
        assert (file.size_bytes, file.header_line, file.file_name) == (len(drops[path]), whole[path].header_line, path)
    assert sum(path == "sales 3.csv" for path, _ in lines) == len(list(csv_records(drops["sales 3.csv"]))) - 1

    digests = {path: file.content_md5 for path, file in files.items()}
    assert digests["copy.csv"] == digests["sales 3.csv"] and len(set(digests.values())) == len(drops) - 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    assert {path: file.content_md5 for path, file in _tables(spark, str(tmp_path), 100)[0].items()} == digests
