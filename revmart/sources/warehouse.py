"""The warehouse: raw sales, their spare copies, quality log, quarantine, registry and marts as Parquet.

Layout under one root folder::

    <table>/_attempt=A/_batch_id=N/   what attempt A wrote for batch N
    commits/                          one row per finished batch: the attempt that counts
    marts/<name>/version=V/<part>=P/  parts of a mart, written by build or refresh V
    marts/_published/                 one row per mart and part that a version brought

A run writes everything under a fresh attempt and names the attempt in ``commits`` last.
Readers follow the newest commit of each batch, so what a stopped run left is never seen,
whatever a later run of the same batch writes, or if it has nothing to write.  Marts work
alike: a part counts once its row is published, and one write publishes all marts of a
refresh together.  Nothing is ever overwritten.  This assumes one writer at a time.
"""

from __future__ import annotations

import time
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revmart.operators.scan import RAW_COLUMNS
from revmart.sources.sizing import broadcast_if_small
from revmart.sources.tables import FILE_REGISTRY, QUALITY_LOG

RAW = "raw_sales"
COPIES = "order_copies"
QUALITY = "quality_log"
QUARANTINE = "quarantine"
REGISTRY = "file_registry"
WITHDRAWN = "withdrawn_files"
COMMITS = "commits"

_RAW_SCHEMA = ", ".join(f"{c} {'bigint' if c in ('file_id', 'line_no', 'feed_id') else 'string'}" for c in RAW_COLUMNS)
TABLES = {
    RAW: _RAW_SCHEMA,
    COPIES: _RAW_SCHEMA,
    QUALITY: QUALITY_LOG,
    QUARANTINE: "file_id bigint, feed_id bigint, path string, header_fields int, dup_rate double, reason string",
    REGISTRY: FILE_REGISTRY,
    WITHDRAWN: "feed_id bigint, file_name string, file_hash string",
}
COMMIT_SCHEMA = "batch_id bigint, attempt string, committed_at bigint"
PUBLISHED_SCHEMA = "mart string, part string, version string, whole boolean, filled boolean"

#: Rows that the files of a mart hold on average at least, and files that one task writes side by side at most,
#: for rows to be written where they are.
ROWS_PER_FILE = 5_000
OPEN_FILES = 100

#: Nightly batches count up from 1; batches of streams have ids from here on.
STREAM_BATCHES = 1 << 31
#: Batches that hold what another system's registry and quality log brought.
SEEDED_REGISTRY, SEEDED_LOG = -1, -2


def stream_number(writer: str) -> int:
    """Number of a stream among all that write: its batch ids start at this number times ``STREAM_BATCHES``."""
    return 1 + zlib.crc32(writer.encode()) % (1 << 30)


def stream_batch_id(writer: str, epoch: int) -> int:
    """Batch id of a stream's micro-batch: no other stream and no nightly load has it, and a retry gets it again."""
    return stream_number(writer) * STREAM_BATCHES + epoch


def _fills_files(df: DataFrame, part: str) -> bool:
    """Whether files written by each task for itself hold enough rows on average, and are few enough to be open together."""
    files = df.groupBy(F.spark_partition_id().alias("_task"), part).agg(F.count(F.lit(1)).alias("_rows"))
    tasks = files.groupBy("_task").agg(F.count(F.lit(1)).alias("_files"), F.sum("_rows").alias("_rows"))
    most, total, rows = tasks.agg(F.max("_files"), F.sum("_files"), F.sum("_rows")).first()
    return bool(total) and most <= OPEN_FILES and rows >= total * ROWS_PER_FILE


@contextmanager
def _files_open_at_once(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task write to this many files side by side; otherwise it sorts its rows by file first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows of ``schema`` where nothing was ever written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _with_fields(schema: str | StructType, more: str = "") -> StructType:
    own = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([*own, *StructType.fromDDL(more)]) if more else own


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop-compatible path)."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # --- batches ---------------------------------------------------------

    @staticmethod
    def new_attempt() -> str:
        """Name for one try at loading; nothing it writes counts before ``commit``."""
        return uuid.uuid4().hex

    def write(self, attempt: str, table: str, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write rows of ``table`` under an attempt; they name their ``_batch_id`` unless one is given for all."""
        fields = _with_fields(TABLES[table])
        kept = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
        batch = F.col("_batch_id") if batch_id is None else F.lit(batch_id)
        rows.select(*kept, batch.cast("bigint").alias("_batch_id")).write.partitionBy("_batch_id").parquet(
            f"{self.path(table)}/_attempt={attempt}"
        )

    def commit(self, attempt: str, *batch_ids: int) -> None:
        """Make the attempt's rows the ones that count for these batches, in one step."""
        rows = [(batch, attempt, time.time_ns()) for batch in batch_ids]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(COMMITS))

    def commits(self) -> DataFrame:
        """The attempt that counts for each finished batch."""
        rows = read_or_empty(self.spark, self.path(COMMITS), COMMIT_SCHEMA)
        return rows.groupBy(F.col("batch_id").alias("_batch_id")).agg(F.max_by("attempt", "committed_at").alias("_attempt"))

    def read(self, table: str) -> DataFrame:
        """Rows of finished batches, with their ``_batch_id``."""
        schema = _with_fields(TABLES[table], "_attempt string, _batch_id bigint")
        rows = read_or_empty(self.spark, self.path(table), schema)
        # One row per batch: sent to the rows, which stay where they are.
        commits = broadcast_if_small(self.commits())
        return rows.join(commits, ["_batch_id", "_attempt"], "left_semi").select(*(f.name for f in schema if f.name != "_attempt"))

    def seed(self, registry: DataFrame | None = None, quality_log: DataFrame | None = None) -> None:
        """Start from an existing registry and quality log (e.g. from an older system)."""
        for table, rows, batch in ((REGISTRY, registry, SEEDED_REGISTRY), (QUALITY, quality_log, SEEDED_LOG)):
            if rows is not None:
                attempt = self.new_attempt()
                self.write(attempt, table, rows, batch)
                self.commit(attempt, batch)

    # --- tables ----------------------------------------------------------

    def registry(self) -> DataFrame:
        """Current registry: per feed and file name, the row loaded last."""
        newest = F.max_by(F.struct("file_hash", "loaded_at", "batch_id"), F.struct("loaded_at", "batch_id")).alias("_r")
        return self.read(REGISTRY).groupBy("feed_id", "file_name").agg(newest).select("feed_id", "file_name", "_r.*")

    def raw_sales(self) -> DataFrame:
        """Raw sales, one row per order id, with the batch that added it; rows of withdrawn files are gone."""
        return self._present(self.read(RAW))

    def order_copies(self) -> DataFrame:
        """Later copies of loaded orders, one per file: what takes their place if the loaded file is withdrawn."""
        return self._present(self.read(COPIES))

    def withdrawn_files(self) -> DataFrame:
        """Files taken out again (feed_id, file_name, file_hash); loads skip them while their content is the same."""
        return self.read(WITHDRAWN).drop("_batch_id").distinct()

    def _present(self, rows: DataFrame) -> DataFrame:
        gone = self.withdrawn_files().select("feed_id", F.col("file_name").alias("_source_file"), F.col("file_hash").alias("_file_hash"))
        return rows.join(broadcast_if_small(gone), gone.columns, "left_anti").select(*rows.columns)

    def next_batch(self) -> int:
        """A batch number that no nightly load has had."""
        used = self.commits().select(F.col("_batch_id").alias("b")).union(self.read(REGISTRY).select("batch_id"))
        return int(used.where(F.col("b") < STREAM_BATCHES).agg(F.max("b")).first()[0] or 0) + 1

    def quality_log(self) -> DataFrame:
        return self.read(QUALITY).select(*QUALITY_LOG.fieldNames())

    def quarantine(self) -> DataFrame:
        return self.read(QUARANTINE)

    # --- marts -----------------------------------------------------------

    def _version_path(self, name: str, version: str) -> str:
        return f"{self.path('marts')}/{name}/version={version}"

    def write_mart(self, df: DataFrame, name: str, version: str, part: str, in_place: bool = False) -> DataFrame:
        """Write parts of a mart under a version that ``publish`` makes current, and read them back.

        With ``in_place`` no row is shuffled if each task holds enough rows of its parts to fill files by itself.
        """
        path = self._version_path(name, version)
        if in_place and _fills_files(df, part):
            with _files_open_at_once(self.spark, OPEN_FILES):
                df.write.mode("errorifexists").partitionBy(part).parquet(path)
        else:
            # Rows of a part come together in few files; Spark divides large parts again.
            df.hint("rebalance", part).write.mode("errorifexists").partitionBy(part).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, version: str, marts: dict[str, str], replaced: dict[str, list] | None = None) -> None:
        """Make a version current in all marts (name to part column) in one write.

        ``replaced`` lists for each mart the parts that the version stands for, empty ones included; without it, it stands for all.
        """
        rows = []
        for name, part in marts.items():
            written = self.spark.read.schema(f"{part} string").parquet(self._version_path(name, version))
            filled = {r[0] for r in written.select(part).distinct().collect()}
            touched = filled if replaced is None else filled | {str(p) for p in replaced[name]}
            rows += [(name, p, version, False, p in filled) for p in touched]
            if replaced is None:
                rows.append((name, None, version, True, False))
        self.spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("marts/_published"))

    def read_mart(self, name: str, schema: StructType, part: str, only: list | None = None) -> DataFrame:
        """The current parts of a mart, or ``only`` those listed; no other file is read."""
        published = read_or_empty(self.spark, self.path("marts/_published"), PUBLISHED_SCHEMA).where(F.col("mart") == name)
        start = published.where("whole").agg(F.max("version")).first()[0]
        if start is None:
            raise RuntimeError(f"mart {name} has not been built")
        parts = published.where(F.col("part").isNotNull() & (F.col("version") >= start))
        if only is not None:
            parts = parts.where(F.col("part").isin([str(p) for p in only]))
        newest = parts.groupBy("part").agg(F.max(F.struct("version", "filled")).alias("v")).where("v.filled")
        paths = [f"{self._version_path(name, r.v.version)}/{part}={r.part}" for r in newest.collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path('marts')}/{name}").parquet(*paths).select(*schema.names)
