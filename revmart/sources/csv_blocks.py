"""Large CSV files, read in blocks side by side.

A line break within quotes does not end a record, so whether a line starts a record depends on all text
before it.  Each block is therefore read for both cases, starting outside and within quotes.  One row per block
then says how many records it starts and whether it ends within quotes; going through these rows in order gives every
block its case and its first record's number.  Only records that span several lines are put together by a shuffle.

The records are those that ``csv_records`` finds in the whole file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.session import written
from revmart.sources.csv_records import csv_records
from revmart.sources.sizing import broadcast_if_small

#: A line that starts outside quotes and ends within them: whole fields, then one that is still open.
_LEFT_OPEN = re.compile(rb'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+', re.DOTALL)
_BLANK = (b"", b"\r")

# Fields with two values hold one for a block that starts outside quotes, and one for a block that starts within.
_LINES = "file bigint, block bigint, n bigint, line binary, started array<bigint>, part array<boolean>, open array<boolean>"
_LINES_ARROW = pa.schema(
    [
        ("file", pa.int64()),
        ("block", pa.int64()),
        ("n", pa.int64()),
        ("line", pa.binary()),
        ("started", pa.list_(pa.int64())),
        ("part", pa.list_(pa.bool_())),
        ("open", pa.list_(pa.bool_())),
    ]
)
_STARTS = "file bigint, block bigint, quoted int, records_before bigint, lines_before bigint, whole boolean"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block and the records started in it; a task reads its blocks in order."""
    at = None
    for batch in batches:
        rows = []
        for file, block, line in zip(*(column.to_pylist() for column in batch.columns)):
            if at != (file, block):
                at, n, started, open_ = (file, block), 0, [0, 0], [False, True]
            before = open_
            if line not in _BLANK:
                started = [count + (not quoted) for count, quoted in zip(started, before)]
            if b'"' in line:
                open_ = [_LEFT_OPEN.fullmatch(b'"' + line if quoted else line) is not None for quoted in before]
            rows.append((file, block, n, line, started, [a or b for a, b in zip(before, open_)], open_))
            n += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _LINES_ARROW)], schema=_LINES_ARROW)


def _block_starts(blocks: pd.DataFrame) -> pd.DataFrame:
    """How each block of one file starts. ``whole`` is false for files that are not UTF-8, end within quotes or have no records."""
    blocks = blocks.sort_values("block")
    quoted, records, lines, rows = 0, 0, 0, []
    for b in blocks.itertuples():
        rows.append((b.file, b.block, quoted, records, lines))
        records, lines, quoted = records + b.started[quoted], lines + b.n_lines, int(b.open[quoted])
    whole = bool(blocks["utf8"].all()) and not quoted and records > 0
    return pd.DataFrame([(*row, whole) for row in rows], columns=["file", "block", "quoted", "records_before", "lines_before", "whole"])


def _split_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # The line break in front keeps a byte-order mark within the file from being taken for one at its start.
        text = b"\n" + b"".join(record + b"\n" for record in batch.column("record").to_pylist())
        fields = pa.array(list(csv_records(text)), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("line_no"), fields], ["file", "line_no", "fields"])


def records_of_large_files(facts: DataFrame, root: str, above: int) -> DataFrame:
    """Records of the files under ``root`` with more than ``above`` bytes.

    ``facts`` has file (a hash of the full path), path, delivered_at and size_bytes of these files.  One row per record:
    path, delivered_at, size_bytes, content_md5, line_no (0 for the header) and fields.  A damaged file has a row 0
    without fields and a row 1 with one empty field.  ``content_md5`` is made from hashes of the numbered lines, as MD5
    itself can't be computed in parts; it does not depend on how the file is cut.
    """
    key = F.xxhash64("_metadata.file_path").alias("file")
    text = facts.sparkSession.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    read = text.where(F.col("_metadata.file_size") > above).select(
        key, F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line")
    )
    lines = written(read.mapInArrow(_number_lines, _LINES), "csv-lines")
    blocks = lines.groupBy("file", "block").agg(
        F.max_by("started", "n").alias("started"),
        F.max_by("open", "n").alias("open"),
        F.count("*").alias("n_lines"),
        F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("utf8"),
    )
    starts = written(blocks.groupBy("file").applyInPandas(_block_starts, _STARTS), "csv-blocks")
    placed = lines.join(broadcast_if_small(starts), ["file", "block"])
    number = F.col("lines_before") + F.col("n")
    digests = placed.groupBy("file").agg(
        F.bit_xor(F.xxhash64(F.lit(0), number, "line")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), number, "line")).alias("b")
    )

    in_case = placed.where("whole").select(
        "file",
        (F.col("records_before") + F.get("started", F.col("quoted")) - 1).alias("line_no"),
        F.get("part", F.col("quoted")).alias("part"),
        number.alias("number"),
        "line",
    )
    single = in_case.where(~F.col("part") & ~F.col("line").isin(*map(F.lit, _BLANK))).select("file", "line_no", F.col("line").alias("record"))
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("number", "line"))), lambda x: x["line"].cast("string"))
    several = in_case.where("part").groupBy("file", "line_no").agg(F.array_join(pieces, "\n").cast("binary").alias("record"))
    records = single.unionByName(several).mapInArrow(_split_fields, "file bigint, line_no bigint, fields array<string>")

    damaged = starts.where(~F.col("whole")).select("file").distinct()
    damaged = damaged.select("file", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))).alias("line_no"))
    damaged = damaged.withColumn("fields", F.when(F.col("line_no") == 1, F.array(F.lit(""))))
    files = facts.join(digests, "file").withColumn("content_md5", F.md5(F.concat_ws(":", "size_bytes", "a", "b").cast("binary")))
    files = files.select("file", "path", "delivered_at", "size_bytes", "content_md5")
    return records.unionByName(damaged).join(broadcast_if_small(files), "file").drop("file")
