"""A store that is replaced as a whole: readers see the last complete edition or none.

Every publication writes its tables into a new folder of its own.  When all of them are there,
one row naming that folder is added to the small table ``editions``; that row is the switch.
Readers follow the latest row, so a publication that stops half-way changes nothing for them,
and nothing that is being read is overwritten or removed.  Earlier editions stay readable until
their folders are deleted by whoever runs the store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.sources.store import StoreMissingError, scan_table, table_path

EDITIONS_TABLE = "editions"
EDITION_SCHEMA = "released_at timestamp, edition string"


def new_edition(store: str) -> str:
    """A folder of its own for the tables of the next edition."""
    return table_path(store, f"edition-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")


def release(spark: SparkSession, store: str, edition: str) -> None:
    """Make a completely written edition the current one."""
    row = (dt.datetime.now(dt.timezone.utc), edition.rstrip("/").rsplit("/", 1)[-1])
    spark.createDataFrame([row], EDITION_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(store, EDITIONS_TABLE))


def editions(spark: SparkSession, store: str) -> DataFrame:
    """Every released edition and when it was released."""
    return scan_table(spark, store, EDITIONS_TABLE)


def current_edition(spark: SparkSession, store: str) -> str:
    """The folder of the edition released last; ``StoreMissingError`` if none ever was."""
    try:
        latest = editions(spark, store).orderBy(F.desc("released_at"), F.desc("edition")).first()
    except AnalysisException as exc:
        raise StoreMissingError(f"no edition was released in {store}") from exc
    if latest is None:
        raise StoreMissingError(f"no edition was released in {store}")
    return table_path(store, latest.edition)


def scan_current(spark: SparkSession, store: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table of the current edition by its fixed name."""
    return scan_table(spark, current_edition(spark, store), name, columns)
