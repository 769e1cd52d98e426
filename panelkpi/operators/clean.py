"""From raw text rows to the typed provider-by-month panel.

Each raw row gets exactly one fate, decided from its own cells:

* ``total_row``      - its untrimmed, upper-cased code is ``TOTAL`` (a null code never is);
* ``undated``        - its period does not name a month;
* ``rate_over_100``  - its derived Type 1 rate exceeds 100;
* kept (null)        - everything else, duplicates and revisions included.

The panel and the quarantine are filters of the same classification, so every raw row
lands in exactly one of them, and the checks see the dated rows before the last removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkpi.config import (
    ADMISSION_PARTS,
    ATTENDANCE_PARTS,
    BREACH_PARTS,
    CLEAN_NAMES,
    LABEL_COLUMNS,
    MAX_RATE,
    MEASURE_COLUMNS,
    PANEL_COLUMNS,
    TOTAL_MARKER,
)
from panelkpi.functions.cache import cache_per_context
from panelkpi.functions.dates import parse_period
from panelkpi.functions.numbers import parse_whole_number, rate_tenths_even
from panelkpi.functions.text import normalise_label

TOTAL_ROW = "total_row"
UNDATED = "undated"
RATE_OVER_100 = "rate_over_100"
REASONS = (TOTAL_ROW, UNDATED, RATE_OVER_100)


def is_total_row(org_code: Column, marker: str = TOTAL_MARKER) -> Column:
    """True for a total line; a null code never is one.  The code is not trimmed first."""
    return F.coalesce(F.upper(org_code) == F.lit(marker), F.lit(False))


def removal_reason(max_rate: float = MAX_RATE) -> Column:
    """Why the panel removes a raw row (null when it is kept), from the row's raw text."""
    rate = rate_tenths_even(parse_whole_number(F.col("att_type1")), parse_whole_number(F.col("over4hr_type1")))
    return _reason(is_total_row(F.col("org_code")), parse_period(F.col("period")), rate, max_rate)


def _reason(total: Column, date: Column, rate: Column, max_rate: float) -> Column:
    return (
        F.when(total, F.lit(TOTAL_ROW))
        .when(date.isNull(), F.lit(UNDATED))
        .when(rate > F.lit(max_rate), F.lit(RATE_OVER_100))
    )


def _sum_as_zero(cols: tuple[str, ...]) -> Column:
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return total


def typed_rows(raw: DataFrame, max_rate: float = MAX_RATE, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Type, date, normalise and derive every raw row, and classify it.

    Output: any non-clean columns of ``raw`` (such as ``source_file``), the panel columns,
    and ``reason`` (null when the row is kept).  Labels are trimmed of all Unicode white
    space and upper-cased; ``period`` is kept as submitted; measures that are not whole
    numbers become null; totals count nulls as 0; null 12-hour waits become 0.

    Parsing happens in one projection and deriving in the next, so each cell is parsed
    once however many derived columns use it.  ``keep_raw`` names raw columns to carry
    along unchanged as ``raw_<name>``, for the quarantine.
    """
    kept_text = [F.col(c).alias(f"raw_{c}") for c in keep_raw]
    passthrough = [c for c in raw.columns if c not in CLEAN_NAMES] + [f"raw_{c}" for c in keep_raw]
    spark = raw.sparkSession
    typed = raw.select(*[c for c in raw.columns if c not in CLEAN_NAMES], *kept_text, *_parsed_columns(spark))
    derived = typed.select(*passthrough, *_derived_columns(spark))
    return derived.select(
        *passthrough, *PANEL_COLUMNS, _reason(F.col("_total"), F.col("date"), F.col("type1_4hr_pct"), max_rate).alias("reason")
    )


@cache_per_context
def _parsed_columns() -> list[Column]:
    return [
        F.col("period"),
        *[normalise_label(F.col(c)).alias(c) for c in LABEL_COLUMNS[1:]],
        *[parse_whole_number(F.col(c)).alias(c) for c in MEASURE_COLUMNS],
        parse_period(F.col("period")).alias("date"),
        is_total_row(F.col("org_code")).alias("_total"),
    ]


@cache_per_context
def _derived_columns() -> list[Column]:
    return [
        *[F.col(c) for c in CLEAN_NAMES if c != "wait_12hr_plus_dta"],
        F.coalesce(F.col("wait_12hr_plus_dta"), F.lit(0).cast("bigint")).alias("wait_12hr_plus_dta"),
        F.col("date"),
        _sum_as_zero(ATTENDANCE_PARTS).alias("total_attendances"),
        _sum_as_zero(BREACH_PARTS).alias("total_over4hr"),
        rate_tenths_even(F.col("att_type1"), F.col("over4hr_type1")).alias("type1_4hr_pct"),
        _sum_as_zero(ADMISSION_PARTS).alias("total_emerg_adm"),
        F.col("_total"),
    ]


def order_panel(df: DataFrame, leading: tuple[str, ...] = ()) -> DataFrame:
    """Panel columns in their published order, after optional leading columns."""
    return df.select(*leading, *PANEL_COLUMNS)


def dated_rows(rows: DataFrame) -> DataFrame:
    """Rows of the derived panel before the over-100 removal: what the ingest checks see."""
    return rows.where(F.col("reason").isNull() | (F.col("reason") == F.lit(RATE_OVER_100)))


def panel_rows(rows: DataFrame) -> DataFrame:
    """Rows kept in the final panel."""
    return rows.where(F.col("reason").isNull())


QUARANTINE_TEXT = ("org_code", "org_name", "att_type1", "over4hr_type1")


def quarantine_from_typed(rows: DataFrame) -> DataFrame:
    """The quarantine from rows typed with ``keep_raw=QUARANTINE_TEXT``: raw text and reason."""
    return rows.where(F.col("reason").isNotNull()).select(
        "source_file", "period", *[F.col(f"raw_{c}").alias(c) for c in QUARANTINE_TEXT], "reason"
    )


def rejected_rows(raw: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Quarantine: every raw row the panel removes, as raw text, with its reason."""
    return raw.select(
        "source_file",
        "period",
        "org_code",
        "org_name",
        "att_type1",
        "over4hr_type1",
        removal_reason(max_rate).alias("reason"),
    ).where(F.col("reason").isNotNull())
