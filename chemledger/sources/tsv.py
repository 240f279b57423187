"""Read the gzip TSV chemicals files of the feed.

Every file has a header line, and the column order varies between files, so
columns are chosen **by heading**, never by position. A gzip file can only be
read from its start, and its header has to be known before its lines can be
named, so the scan works in two steps:

1. all files are read once, as text, and their lines are written to the shared
   folder with their order (:func:`stage_lines`);
2. the first line of each file gives its headings, and every other line, blank
   ones included, is parsed by them (:func:`scan_feed_tsv`).

A quoted field may hold line breaks; the lines of such a record are joined
again before parsing. A quote that is never closed joins nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemledger.functions import REQUIRED_HEADINGS, compound_id_of_text, load_problem
from chemledger.functions.fields import null_tokens_to_null
from chemledger.session import new_work_dir
from chemledger.sources.files import absolute_path, relative_path

FIELD_NAMES = ("chem_id_text", "smiles", "std_inchi", "std_inchikey")
LINE_SCHEMA = "path string, row_seq bigint, line string, opens boolean"
CSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Text up to the quote that ends a quoted field; doubled quotes belong to the text.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_WHOLE_FIELDS = rf'(?:(?:"{_QUOTED}"[^\t]*+|(?!")[^\t]*+)\t)*+'
# A line that leaves a quoted field open, when it starts outside of one or inside.
OPENS_QUOTE = rf'\A{_WHOLE_FIELDS}"{_QUOTED}\z'
STAYS_QUOTED = rf'\A{_QUOTED}(?:"[^\t]*+\t{_WHOLE_FIELDS}"{_QUOTED})?+\z'


def stage_lines(
    spark: SparkSession, root: str, paths: Sequence[str], folder: str | None = None
) -> DataFrame:
    """``path, row_seq, line``: every line of the files, headers and blank lines too.

    The files are decompressed once; the lines are kept as Parquet in
    ``folder`` (default: a new one in the shared folder). ``row_seq`` counts up
    by one within a file. An unreadable file fails the job.
    """
    folder = folder or new_work_dir(spark, "feed-lines")
    if paths:
        lines = spark.read.text([absolute_path(root, p) for p in sorted(set(paths))], lineSep="\n").select(
            relative_path(F.col("_metadata.file_path"), root).alias("path"),
            F.monotonically_increasing_id().alias("row_seq"),
            F.col("value").alias("line"),
            (F.contains("value", F.lit('"')) & F.col("value").rlike(OPENS_QUOTE)).alias("opens"),
        )
    else:
        lines = spark.createDataFrame([], LINE_SCHEMA)
    lines.write.option("compression", "zstd").parquet(f"{folder}/lines")
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/lines")
    opened = lines.where("opens").select("path").distinct()
    if not opened.isEmpty():
        # Only files with such a line pay for putting their lines in order.
        joined = _join_quoted_lines(lines.join(opened, "path", "left_semi"))
        whole = lines.join(opened, "path", "left_anti").select(*joined.columns)
        whole.unionByName(joined).write.option("compression", "zstd").parquet(f"{folder}/records")
        lines = spark.read.schema(joined.schema).parquet(f"{folder}/records")
    return lines.select("path", "row_seq", "line")


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """One row per record: lines inside an open quote are joined to the one that opened it."""
    in_file = Window.partitionBy("path").orderBy("row_seq")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    # A line either sets the state (open or not), turns it round, or leaves it as it was.
    stays = F.col("line").rlike(STAYS_QUOTED)
    told = lines.withColumn("stays", stays).withColumn(
        "turns", F.coalesce(F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(earlier), F.lit(0))
    )
    last_set = F.last(
        F.when(F.col("opens") == F.col("stays"), F.struct(F.col("opens").alias("open"), "turns")), ignorenulls=True
    ).over(earlier)
    turned = (F.col("turns") - F.coalesce(F.col("set.turns"), F.lit(0))) % 2 == 1
    inside = told.withColumn("set", last_set).withColumn(
        "inside", F.coalesce(F.col("set.open"), F.lit(False)) != turned
    )
    records = inside.withColumn("record", F.sum((~F.col("inside")).cast("int")).over(in_file)).withColumn(
        "never_closed",
        F.min(F.when(F.col("inside"), F.col("stays")).otherwise(F.col("opens"))).over(
            Window.partitionBy("path", "record")
        ),
    )
    first = F.min("row_seq").over(Window.partitionBy("path", "record"))
    grouped = (
        records.withColumn("first", F.when(F.col("never_closed"), F.col("row_seq")).otherwise(first))
        .groupBy("path", "first")
        .agg(F.array_sort(F.collect_list(F.struct("row_seq", "line"))).alias("parts"))
    )
    start = F.min("first").over(Window.partitionBy("path"))
    return grouped.select(
        "path",
        (start + F.row_number().over(Window.partitionBy("path").orderBy("first")) - 1).alias("row_seq"),
        F.array_join(F.col("parts.line"), "\n").alias("line"),
    )


def _cells(line: Column, width: int) -> Column:
    """The fields of a line as an array; only lines with quotes need the CSV parser."""
    text = F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)
    parsed = F.from_csv(text, ", ".join(f"c{i} string" for i in range(width)), CSV_OPTIONS)
    quoted = F.transform(F.array(parsed), lambda p: F.array(*[p[f"c{i}"] for i in range(width)]))
    return F.when(F.contains(line, F.lit('"')), F.get(quoted, F.lit(0))).otherwise(F.split(text, "\t"))


def _first_lines(lines: DataFrame, folder: str | None = None) -> tuple[DataFrame, int]:
    """``path, first_seq, header`` of each file, and the largest number of headings."""
    folder = folder or new_work_dir(lines.sparkSession, "feed-headers")
    first = lines.groupBy("path").agg(F.min("row_seq").alias("first_seq"), F.min_by("line", "row_seq").alias("line"))
    # Written, so that Spark knows its size when it chooses how to join it.
    first.write.parquet(folder)
    first = lines.sparkSession.read.schema(first.schema).parquet(folder)
    width = first.agg(F.max(F.size(F.split("line", "\t")))).first()[0] or 1
    parsed = first.withColumn("cells", _cells(F.col("line"), width))
    header = F.when(F.trim("line") != "", F.col("cells"))
    return parsed.select("path", "first_seq", header.alias("header")), width


def read_headers(
    spark: SparkSession, root: str, paths: Sequence[str], lines: DataFrame | None = None
) -> DataFrame:
    """``(path, header)`` for gzip TSV files: the headings of each first line.

    ``lines`` are the files' staged lines, if they have been read already. A
    file without a header line gets a NULL header.
    """
    lines = stage_lines(spark, root, paths) if lines is None else lines
    listed = spark.createDataFrame([(p,) for p in sorted(set(paths))], "path string")
    return listed.join(_first_lines(lines)[0].select("path", "header"), "path", "left")


def scan_fields(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
    lines: DataFrame | None = None,
    folder: str | None = None,
) -> DataFrame:
    """One row per data line of the given gzip TSV files, blank lines included.

    ``required`` and ``optional`` map the text columns wanted to the headings
    that feed them. Besides these columns a row has ``path`` (catalog path),
    ``row_seq`` (order within the file), ``line_no`` (1-based),
    ``has_all_columns`` (the header holds all required headings) and
    ``raw_text``, the line as written. A field is NULL when the line is short,
    the heading is absent, or its text is a missing-value token; other text is
    verbatim, backslashes included.

    ``lines`` are the files' staged lines, if they have been read already.
    Otherwise they are staged in ``folder``, which the result reads from.
    """
    if lines is None:
        folder = folder or new_work_dir(spark, "feed-lines")
        lines = stage_lines(spark, root, paths, folder)
    files, width = _first_lines(lines, folder and f"{folder}/headers")
    headings = {**required, **(optional or {})}
    places = {name: F.coalesce(F.array_position("header", heading), F.lit(0)) for name, heading in headings.items()}
    files = files.select("path", "first_seq", *[place.cast("int").alias(name) for name, place in places.items()])
    rows = lines.join(files, "path").where("row_seq > first_seq").withColumn("cells", _cells(F.col("line"), width))
    return rows.select(
        "path",
        (F.col("row_seq") - F.col("first_seq")).alias("line_no"),
        "row_seq",
        *[null_tokens_to_null(F.get("cells", F.col(name) - 1)).alias(name) for name in headings],
        reduce(and_, [F.col(name) > 0 for name in required]).alias("has_all_columns"),
        F.col("line").alias("raw_text"),
    )


def scan_feed_tsv(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    lines: DataFrame | None = None,
    folder: str | None = None,
    headings: Sequence[str] = REQUIRED_HEADINGS,
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """The four compound fields of every data line, as :func:`scan_fields` gives them.

    ``headings`` name the id, SMILES, InChI and InChIKey columns, in this order,
    for feeds that spell them differently.
    """
    required = dict(zip(FIELD_NAMES, headings, strict=True))
    return scan_fields(spark, root, paths, required, optional, lines, folder)


def type_compound_fields(lines: DataFrame) -> DataFrame:
    """Add ``compound_id`` (INT or NULL) and ``problem`` to scanned lines.

    ``problem`` is why the line must fail a load ('missing_column', 'bad_id'
    or 'long_key'), else NULL.
    """
    cid = compound_id_of_text(F.col("chem_id_text"))
    return lines.select(
        "*",
        cid.alias("compound_id"),
        load_problem(F.col("has_all_columns"), cid, F.col("std_inchikey")).alias("problem"),
    )
