"""Building the panel from a folder of submission tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelkpi.config import PANEL_COLUMNS
from panelkpi.operators.clean import dated_rows, panel_rows, typed_rows
from panelkpi.operators.national import national_monthly
from panelkpi.sources.csv_folder import read_csv_folder
from panelkpi.sources.submissions import Submissions, raw_submissions, read_expected_figures, read_submissions


@dataclass
class Load:
    """One load of the submission tables and the frames derived from them (all lazy).

    With ``csv_folder``, the submissions are its CSV files instead of the tables in ``folder``.
    """

    spark: SparkSession
    folder: str
    csv_folder: str | None = None

    @cached_property
    def subs(self) -> Submissions:
        if self.csv_folder:
            return read_csv_folder(self.spark, self.csv_folder)
        return read_submissions(self.spark, self.folder)

    @cached_property
    def raw(self) -> DataFrame:
        """Raw text rows under clean names (``source_file`` first)."""
        return raw_submissions(self.subs)

    @cached_property
    def rows(self) -> DataFrame:
        """Every raw row typed, derived and classified (``reason`` null when kept)."""
        return typed_rows(self.raw)

    @cached_property
    def dated_with_source(self) -> DataFrame:
        return dated_rows(self.rows).select("source_file", *PANEL_COLUMNS)

    @property
    def dated(self) -> DataFrame:
        """The derived panel before the over-100 removal."""
        return self.dated_with_source.select(*PANEL_COLUMNS)

    @cached_property
    def panel_with_source(self) -> DataFrame:
        return panel_rows(self.rows).select("source_file", *PANEL_COLUMNS)

    @property
    def panel(self) -> DataFrame:
        """The final provider-by-month panel."""
        return self.panel_with_source.select(*PANEL_COLUMNS)

    @property
    def national(self) -> DataFrame:
        return national_monthly(self.panel)

    @property
    def expected(self) -> DataFrame:
        return read_expected_figures(self.spark, self.folder)


def load(spark: SparkSession, folder: str, csv_folder: str | None = None) -> Load:
    return Load(spark, folder, csv_folder)
