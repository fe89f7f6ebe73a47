"""Reading discovered files into sales rows.

Lines arrive already split into fields, all text.  A file's header decides
which field lands in which sales column: a column takes the field under the
header name equal to it, and columns still unmatched take the unmatched
header positions in order, so a renamed column (``quantity``) still loads
while reordered columns land where their names say.

The alignment is computed once per *file* (ten positions).  Lines of files
whose header is the standard ten names in order take their columns as they
are; only lines of other files are picked through the positions, in the
same single pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.functions.findings import SALES_COLUMNS
from revmart.functions.parsing import null_tokens_to_null
from revmart.sources.sizing import broadcast_if_small

LINEAGE_COLUMNS = ["file_id", "line_no", "feed_id", "path", "_source_file", "_file_hash"]
RAW_COLUMNS = LINEAGE_COLUMNS + SALES_COLUMNS


def with_readability(files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``max_fields``, ``first_wide_line`` and ``readable``.

    A file is unreadable when it has no bytes or when some line carries more
    fields than its header has names.  Shorter lines are padded and fine.
    """
    # One row per file, with a short list of its line widths: joined to the files in one step, also where they arrive as a stream.
    widths = order_lines.groupBy("file_id", "n_fields").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first")
    )
    stats = widths.groupBy("file_id").agg(
        F.sum("_n").alias("n_lines"),
        F.max("n_fields").alias("max_fields"),
        F.collect_list(F.struct("n_fields", "_first")).alias("_widths"),
    )
    out = files.join(stats, "file_id", "left")
    h = F.size("header_names")
    wide = F.filter("_widths", lambda w: w["n_fields"] > h)
    out = out.withColumns(
        {
            "n_lines": F.coalesce("n_lines", F.lit(0)).cast("bigint"),
            "first_wide_line": F.array_min(F.transform(wide, lambda w: w["_first"])),
            "widest_line_fields": F.array_max(F.transform(wide, lambda w: w["n_fields"])),
        }
    ).drop("_widths")
    too_wide = F.coalesce(F.col("max_fields"), F.lit(0)) > F.size("header_names")
    return out.withColumn("readable", (F.col("size_bytes") > 0) & ~too_wide)


def column_positions(header_names: Column) -> Column:
    """For each of the ten sales columns, the 1-based header position it reads.

    Exact (case-sensitive) name matches win; unmatched columns take the
    unmatched header positions in order; null when none is left.
    """
    matched = F.array(*[F.array_position(header_names, c).cast("int") for c in SALES_COLUMNS])
    free = F.array_except(F.sequence(F.lit(1), F.greatest(F.size(header_names), F.lit(1))), matched)
    free = F.filter(free, lambda p: p <= F.size(header_names))

    def pick(i: int) -> Column:
        own = F.get(matched, i)
        # Rank of this column among the unmatched ones, counting from 1.
        rank = F.size(F.filter(F.slice(matched, 1, i + 1), lambda p: p == 0))
        return F.when(own > 0, own).otherwise(F.get(free, rank - 1))

    return F.array(*[pick(i) for i in range(len(SALES_COLUMNS))])


def line_fields_for_reordered(identity: Column) -> Column:
    """All fields of a line (ten columns, then extras) for files with a non-standard header; null otherwise."""
    fields = F.concat(F.array(*[F.col(c) for c in SALES_COLUMNS]), F.col("extra_fields"))
    return F.when(~identity, fields)


def picked_sales_columns(identity: Column, positions: list[Column], fields: Column) -> list[Column]:
    """The ten raw sales fields of a line, through its file's header positions.

    Lines of files whose header is exactly the ten names in order (the usual
    case) take their columns directly; the others pick from ``fields`` by
    position.
    """
    return [
        F.when(identity, F.col(c)).otherwise(F.get(fields, p - 1)).alias(c) for c, p in zip(SALES_COLUMNS, positions)
    ]


def scan_sales_files(files: DataFrame, order_lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Read every readable file of ``files`` into raw sales rows.

    ``files`` is a discovered-file frame (it needs ``header_names`` and
    ``readable``).  Each line becomes one row with the ten sales columns as
    text (null tokens mapped to null) and its lineage: file, line, feed,
    path, file name and content hash.  File-level columns named in ``carry``
    are appended to every row.  The file side has one row per file; it is
    broadcast when a bounded count shows it small, so the lines are never
    shuffled just to meet their file.  Pass a materialized (checkpointed)
    file frame to keep that count cheap.
    """
    positions = column_positions(F.col("header_names"))
    meta = files.where("readable").select(
        "file_id",
        "feed_id",
        "path",
        F.col("file_name").alias("_source_file"),
        F.col("file_hash").alias("_file_hash"),
        (positions == F.array(*[F.lit(i) for i in range(1, 11)])).alias("_identity"),
        *[F.get(positions, i).alias(f"_p{i}") for i in range(len(SALES_COLUMNS))],
        *carry,
    )
    # One row per file: broadcast after a bounded size check, else shuffle.
    joined = order_lines.join(meta if files.isStreaming else broadcast_if_small(meta), "file_id")
    lineage = ["file_id", "line_no", "feed_id", "path", "_source_file", "_file_hash"]
    # The field array of reordered files is built once per line in its own
    # projection, then the ten columns pick from it.
    with_fields = joined.select(
        *lineage,
        *SALES_COLUMNS,
        "_identity",
        *[f"_p{i}" for i in range(len(SALES_COLUMNS))],
        line_fields_for_reordered(F.col("_identity")).alias("_fields"),
        *carry,
    )
    picked = with_fields.select(
        *lineage,
        *picked_sales_columns(
            F.col("_identity"), [F.col(f"_p{i}") for i in range(len(SALES_COLUMNS))], F.col("_fields")
        ),
        *carry,
    )
    # Null tokens are mapped in a second projection over the picked values;
    # Spark keeps the two apart rather than repeat each lookup, so each
    # generated method stays small enough for the JIT to compile.
    return picked.select(*lineage, *[null_tokens_to_null(F.col(c)).alias(c) for c in SALES_COLUMNS], *carry)
