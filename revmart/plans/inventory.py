"""The file inventory: every discovered file with all its file-level facts.

Most jobs start from the same questions about each file - is it registered
with this content, can it be read, is it quarantined, when does it count as
having arrived - so they are answered once here, on the file listing, and
carried onto line rows by a single join in ``loadable_rows``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.operators.dedup import rebuild_raw
from revmart.operators.discovery import DEFAULT_NOW, arrival_key, discover_files, with_registry_status
from revmart.operators.scan import scan_sales_files, with_readability
from revmart.session import checkpoint_root
from revmart.sources.tables import Landing
from revmart.plans.landing_sql import LANDING_CTES_SQL, SALES_SQL_COLUMNS as _SALES

EMPTY_REGISTRY_SCHEMA = "feed_id bigint, file_name string, file_hash string, loaded_at timestamp_ntz, batch_id bigint"


def file_inventory(drop_files: DataFrame, order_lines: DataFrame, registry: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Discovered files with registry status, readability, quarantine flag and arrival key.

    Columns added to ``discover_files``: ``registered``, ``registered_batch``,
    ``reason``, ``n_lines``, ``max_fields``, ``first_wide_line``,
    ``widest_line_fields``, ``readable``, ``quarantined`` (a readable file whose
    header does not have exactly ten names), ``pending`` and ``_arrival``.
    """
    files = with_registry_status(discover_files(drop_files, now), registry)
    files = with_readability(files, order_lines)
    return files.withColumns(
        {
            "quarantined": F.col("readable") & (F.size("header_names") != 10),
            "pending": ~F.col("registered"),
            "_arrival": arrival_key(F.col("registered"), F.col("registered_batch"), F.col("path")),
        }
    )


def loadable_rows(inventory: DataFrame, order_lines: DataFrame, carry: tuple[str, ...] = ("_arrival", "pending")) -> DataFrame:
    """Scanned rows of readable, non-quarantined files, with file-level columns ``carry``."""
    return scan_sales_files(inventory.where(~F.col("quarantined")), order_lines, carry)


@dataclass(frozen=True)
class DropState:
    """A landing area as a run at ``now`` sees it, with the registry it starts from."""

    drop_files: DataFrame
    order_lines: DataFrame
    registry: DataFrame
    now: dt.datetime = DEFAULT_NOW

    @classmethod
    def from_landing(cls, landing: Landing, now: dt.datetime = DEFAULT_NOW, registry: DataFrame | None = None) -> DropState:
        return cls(
            landing.drop_files,
            landing.order_lines,
            landing.file_registry if registry is None else registry,
            now,
        )

    @cached_property
    def _inventory(self) -> DataFrame:
        # One row per file: small next to the lines and read by several
        # steps of a job, so it is computed once and written to the shared
        # checkpoint folder (nothing stays cached in the session).
        checkpoint_root(self.drop_files.sparkSession)
        return file_inventory(self.drop_files, self.order_lines, self.registry, self.now).checkpoint()

    def inventory(self) -> DataFrame:
        """The file inventory, materialized once per state."""
        return self._inventory

    def scanned(self) -> DataFrame:
        """All readable discovered files' rows (quarantined included), as read."""
        return scan_sales_files(self.inventory(), self.order_lines, ("_arrival", "pending", "quarantined"))

    def loadable(self) -> DataFrame:
        return loadable_rows(self.inventory(), self.order_lines)

    def raw(self) -> DataFrame:
        """Raw sales rebuilt from all discovered files, first arrival per order id."""
        return rebuild_raw(self.loadable())

    def raw_with_origin(self) -> DataFrame:
        """Rebuilt raw sales plus ``pending`` (the row's file is not registered)."""
        from revmart.operators.dedup import first_row_per_order

        return first_row_per_order(self.loadable())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same steps, used by the test-suite to check
# the DataFrame implementation.

DISCOVER_FILES_SQL = (
    "WITH "
    + LANDING_CTES_SQL
    + """
SELECT file_id, feed_id, path, file_name, folder, delivered_at, size_bytes, file_hash, file_date, header_names
FROM discovered"""
)

PENDING_FILES_SQL = (
    "WITH "
    + LANDING_CTES_SQL
    + """
SELECT file_id, feed_id, path, file_name, file_hash, reason FROM inventory WHERE NOT registered"""
)

SCAN_SALES_FILES_SQL = (
    "WITH "
    + LANDING_CTES_SQL
    + """
SELECT file_id, line_no, feed_id, path, _source_file, _file_hash, """
    + ", ".join(_SALES)
    + """ FROM scanned"""
)

RAW_SALES_SQL = (
    "WITH "
    + LANDING_CTES_SQL
    + """
SELECT file_id, line_no, feed_id, path, _source_file, _file_hash, """
    + ", ".join(_SALES)
    + """ FROM raw_sales"""
)
