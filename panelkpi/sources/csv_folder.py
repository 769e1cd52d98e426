"""A folder of monthly CSV submissions, read as the same file and line tables.

A file's first line is its header, whatever it says; every later line is data, a repeated
header included.  Lines are parsed by Spark's CSV reader without typing, into as many text
columns as the widest line may have; a ragged line simply has fewer cells.  The result is the
``Submissions`` shape (``files``: source_file, received_at, header; ``lines``: source_file,
cells), so files with reordered, padded, missing or extra columns are bound by name exactly as
the stored submission tables are.

Lines end in LF or CRLF.  Line breaks inside quoted cells are kept as they are; only a carriage
return at the very end of a line counts as part of its line end.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkpi.session import checkpoint_dir
from panelkpi.sources.store import NO_NULL_TOKEN
from panelkpi.sources.submissions import NAMED_FILES, MissingLabelHeaderError, Submissions, read_submissions

# A quoted cell may run over several lines, so lines are cut by the parser and at LF only.
_PARSER = {"escape": '"', "nullValue": NO_NULL_TOKEN, "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _text_columns(width: int) -> StructType:
    return StructType([StructField(f"c{i}", StringType()) for i in range(width)])


def _file_name() -> Column:
    """The name of the file a row comes from; Spark gives it as part of a URI."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _present_cells(cells: Column) -> Column:
    """Cells up to the last one the line has; an empty cell inside the line stays as ``""``."""
    last = F.array_max(F.transform(cells, lambda c, i: F.when(c.isNotNull(), i + 1).otherwise(0)))
    return F.transform(F.slice(cells, 1, last), lambda c: F.coalesce(c, F.lit("")))


def _first_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Per file: when it arrived, its first line that is not empty, and at least its widest line's number of cells."""
    lines = spark.read.option("pathGlobFilter", pattern).text(folder).where("value != ''").select(
        _file_name().alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        # No line has more cells than commas and one.
        (F.length("value") - F.length(F.replace("value", F.lit(","), F.lit(""))) + 1).alias("cells"),
        # The lines of a file's first block are read in order by one task.
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"),
        "value",
    )
    return lines.groupBy("source_file", "received_at").agg(F.min_by("value", "place").alias("line"), F.max("cells").alias("width"))


def _header(line: Column, width: int) -> Column:
    """The cells of a header line, without a byte-order mark; an error if a quoted cell goes on in the next line."""
    line = F.regexp_replace(line, "^\uFEFF", "")
    whole = F.length(F.replace(line, F.lit('"'), F.lit(""))) % 2 == F.length(line) % 2
    cells = F.from_csv(line, _text_columns(width).simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), {k: str(v) for k, v in _PARSER.items()} | {"maxColumns": str(width + 1)})
    broken = F.raise_error(F.concat(F.lit("line break inside the header of "), "source_file")).cast("array<string>")
    return F.when(whole, _present_cells(F.array(*[cells[f"c{i}"] for i in range(width)]))).otherwise(broken)


def _lines(spark: SparkSession, folder: str, pattern: str, width: int) -> DataFrame:
    parsed = (
        spark.read.schema(_text_columns(width))
        .options(**_PARSER, header=True, enforceSchema=True, multiLine=True, lineSep="\n", maxColumns=width + 1, maxCharsPerColumn=-1)
        .option("pathGlobFilter", pattern)
        .csv(folder)
    )
    # The carriage return of a CRLF line end is left on the last cell; an empty line then holds nothing else.
    cells = _present_cells(F.array(*[F.col(f"c{i}") for i in range(width)]))
    last = F.size("cells") - 1
    ended = F.transform("cells", lambda c, i: F.when(i == last, F.regexp_replace(c, "\r$", "")).otherwise(c))
    named = parsed.select(_file_name().alias("source_file"), cells.alias("cells"))
    return named.where(F.col("cells") != F.array(F.lit("\r"))).select("source_file", ended.alias("cells"))


def _check_every_file_has_lines(spark: SparkSession, folder: str, pattern: str, files: DataFrame) -> None:
    """Raise naming the files that hold no line at all, which a reader of lines never sees."""
    listed = {unquote(path.rsplit("/", 1)[-1]) for path in spark.read.option("pathGlobFilter", pattern).text(folder).inputFiles()}
    if len(listed) == files.count():
        return
    missing = sorted(listed - {r.source_file for r in files.select("source_file").toLocalIterator()})
    raise MissingLabelHeaderError(f"{len(missing)} file(s) have no header line: {', '.join(missing[:NAMED_FILES])}")


def read_csv_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> Submissions:
    """Read every matching CSV file of ``folder`` (not recursive) as submission tables.

    An empty file is an error that names it.  Files without the label headers are found when
    the lines are bound to their columns.
    """
    checkpoint_dir(spark)
    first = _first_lines(spark, folder, pattern).checkpoint()  # a row for each file
    _check_every_file_has_lines(spark, folder, pattern, first)
    width = first.agg(F.max("width")).first()[0] or 1
    files = first.select("source_file", "received_at", _header(F.col("line"), width).alias("header"))
    return Submissions(files=files, lines=_lines(spark, folder, pattern, width))


def ingest_csv_folder(spark: SparkSession, folder: str, out: str, pattern: str = "*.csv") -> Submissions:
    """Store the CSV files of ``folder`` as ``submission_files`` and ``submission_lines`` under ``out``."""
    read = read_csv_folder(spark, folder, pattern)
    read.files.write.mode("overwrite").parquet(f"{out}/submission_files.parquet")
    read.lines.write.mode("overwrite").parquet(f"{out}/submission_lines.parquet")
    return read_submissions(spark, out)
