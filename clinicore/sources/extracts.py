"""Raw extract sources: every column read as nullable text under a declared schema.

Nothing is inferred, trimmed or deduplicated on read. The not-available tokens
of the source systems become nulls (:func:`clinicore.functions.na_to_null`),
every other value passes unchanged.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicore.functions.text import na_to_null

# Columns that carry the input position of a raw row: source file and row index
# within it. Together they give the extract's row order without a global sort.
POSITION_COLUMNS = ("src_file", "src_row")


def text_schema(columns: Sequence[str]) -> T.StructType:
    """A schema of nullable string columns, in the given order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one extract inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a text file, compressed or not; nothing after it is decoded."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    try:
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the column names in their first line; empty files have none."""
    found: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(unquote(f) for f in spark.read.text(path).inputFiles()):
        line = first_line(spark, file)
        if line is not None:
            found.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff")]))), []).append(file)
    return found


def read_csv_by_header(spark: SparkSession, path: str, columns: Sequence[str], line_breaks: bool = True) -> DataFrame:
    """Comma-separated files as text; each file's own header says where its columns are.

    Files with the same header are read together. Quoted fields keep their commas, quotes
    (doubled) and line breaks. A file without one of the ``columns`` fails the read. Files with line
    breaks in quotes cannot be split: for large files known to have none, ``line_breaks=False``
    lets many tasks read each of them.
    """
    parts = []
    for names, files in csv_headers(spark, path).items():
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        reader = spark.read.schema(text_schema(names)).options(header="true", escape='"', multiLine=str(line_breaks).lower())
        parts.append(reader.csv(files).select(*columns))
    if not parts:
        raise ValueError(f"{path} has no header line")
    return reduce(DataFrame.unionByName, parts)


def read_text_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    fmt: str = "parquet",
    with_position: bool = False,
    normalize_na: bool = True,
) -> DataFrame:
    """Read one extract with every column as text.

    ``fmt`` is ``parquet`` or ``csv`` (RFC 4180 quoting, line breaks in quotes
    included; columns are found by the names in each file's header line). A missing
    path or column fails at once. With ``with_position`` the row's source file and row
    index are added as ``src_file`` and ``src_row`` (Parquet only), which gives
    the extract order without sorting the table.
    """
    if fmt == "parquet":
        df = spark.read.schema(text_schema(columns)).parquet(path)
    elif fmt == "csv":
        df = read_csv_by_header(spark, path, columns)
    else:
        raise ValueError(f"unsupported extract format: {fmt}")
    cols = [na_to_null(F.col(c)).alias(c) if normalize_na else F.col(c) for c in columns]
    if with_position:
        if fmt != "parquet":
            raise ValueError("row positions are available for Parquet extracts only")
        cols += [F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.row_index").alias("src_row")]
    return df.select(*cols)


def landing_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    Spark's file stream source needs a directory or a glob; a one-file glob lets
    a single extract file act as a landing area.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


# Session setting: partitions to spread each raw extract over after its scan.
READ_PARTITIONS = "spark.clinicore.read.partitions"


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread a scan over as many partitions as the session's ``READ_PARTITIONS`` says.

    Worth setting where extracts are few unsplittable files (one large row group, a
    compressed text file), because the strict parsing after the scan is bound by the CPU.
    Without the setting the scan keeps its partitions and costs no shuffle.
    """
    partitions = df.sparkSession.conf.get(READ_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
