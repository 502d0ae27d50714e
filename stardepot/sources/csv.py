"""CSV files with a header: read by header name, also over many files, and write one file for hand-off.

Reading binds columns by their header names, never by position, and keeps
text exactly (no trimming, quotes doubled inside quoted fields). Every value
is read as text and typed afterwards, so a null token such as ``NA`` can be
recognised before a cast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens read as missing, besides the empty field (the common CSV defaults).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "false",  # a part file whose header differs from the first one fails instead of binding by position
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    rename: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV ``path``, or several with one header, as text columns named by the header, renamed by ``rename``.

    Values equal to a null token become null. Types are applied afterwards by
    the caller (see :func:`stardepot.operators.clean.conform`).

    Files are split into byte ranges read by many tasks. Set ``multiline``
    only when quoted fields may hold line breaks: Spark then reads each file
    whole in one task, so such exports should land as many files.
    """
    raw = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)
    rename = dict(rename or {})
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        cols.append(F.when(~c.isin(*null_tokens), c).alias(rename.get(name, name)))
    return raw.select(*cols)


def read_csv_sequence(spark: SparkSession, paths: Sequence[str], rename: Mapping[str, str] | None = None) -> list[DataFrame]:
    """Read CSV files that follow one another, each by its own header, as :func:`read_csv` does.

    A path names a file or a folder, whose files follow by name. Files with the
    same header are read together, so there are as many DataFrames as headers.
    A column ``_place`` orders the rows by file and line over all of them.
    """
    files = [file for path in paths for file in sorted(spark.read.text(path).inputFiles())]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in map(unquote, files):  # only a file's first line is read here
        header = spark.read.options(**_READ_OPTIONS).csv(file).columns
        by_header.setdefault(tuple(header), []).append(file)
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(files)), "_number long, _file string"))  # a row for each file
    place = F.struct("_number", "_start", "_line").alias("_place")
    frames = []
    for group in by_header.values():
        rows = read_csv(spark, group, rename)
        names = rows.columns
        placed = rows.select(
            *names, F.input_file_name().alias("_file"), F.input_file_block_start().alias("_start"),
            F.monotonically_increasing_id().alias("_line"),
        )
        frames.append(placed.join(numbers, "_file").select(*names, place))
    return frames


def write_csv(df: DataFrame, path: str, header: Mapping[str, str] | None = None, single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header row; null is an empty field, text is kept exactly.

    ``header`` renames columns on the way out. With ``single_file`` the
    output folder holds one part file; use it only for bounded outputs
    (extracts, reports), since one task writes it.
    """
    header = dict(header or {})
    out = df.select(*[F.col(c).alias(header.get(c, c)) for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV written by :func:`write_csv`, binding by header with declared types."""
    raw = spark.read.options(**_READ_OPTIONS).option("multiLine", "true").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV {path} lacks columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
