"""CSV extracts with a header line clean like their Parquet counterparts."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from clinicore.plans.clean import clean_table, read_raw
from clinicore.plans.specs import SPECS
from clinicore.plans.quality import import_profile
from clinicore.sources.extracts import csv_headers, read_csv_by_header, read_text_table, text_schema
from tests.conftest import assert_same_rows
from tests.golden import ROWS, write_golden


def test_csv_and_parquet_extracts_clean_alike(spark):
    parquet_dir = write_golden(spark, tempfile.mkdtemp(prefix="golden-pq-", dir="/tmp"))
    csv_dir = tempfile.mkdtemp(prefix="golden-csv-", dir="/tmp")
    for name, rows in ROWS.items():
        df = spark.createDataFrame(rows, text_schema(SPECS[name].columns))
        df.coalesce(1).write.option("header", "true").csv(f"{csv_dir}/{name}.csv")
    for name in ("appointments", "bills"):
        from_csv = clean_table(SPECS[name], read_raw(spark, csv_dir, name, fmt="csv")).table
        from_parquet = clean_table(SPECS[name], read_raw(spark, parquet_dir, name)).table
        assert_same_rows(from_csv, from_parquet.collect())


def test_each_file_follows_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # made-up values with quotes, commas, line breaks and padding
    files = {"1 a.csv": 'a,b\n1," x, ""y""\r\nz "\n,N/A\n', "2.csv": 'b,extra,"a"\r\n two ,0,2\r\n', "3.csv": "a,b\n3,four\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(text)
    found = read_text_table(spark, folder, ["a", "b"], fmt="csv")
    want = [("1", ' x, "y"\r\nz '), ("2", " two "), ("3", "four"), (None, None)]
    assert_same_rows(found, want)
    profile = {tuple(r) for r in import_profile({"t": found}).collect()}
    assert profile == {("t", "a", 4, 3, 3, 3), ("t", "b", 4, 3, 3, 20)}
    with pytest.raises(ValueError, match="extra"):
        read_text_table(spark, folder, ["a", "extra"], fmt="csv")


def test_headers_come_from_first_lines_only(spark, tmp_path):
    packed = gzip.compress(b"b,a\n" + os.urandom(300_000).hex().encode())
    # cut off and damaged after the first block: reading on would fail
    (tmp_path / "1.csv.gz").write_bytes(packed[:150_000] + b"damaged")
    (tmp_path / "2.csv").write_text("a,b\n1,2\n")
    (tmp_path / "3.csv").write_text("")
    found = {names: [os.path.basename(f) for f in files] for names, files in csv_headers(spark, str(tmp_path)).items()}
    assert found == {("b", "a"): ["1.csv.gz"], ("a", "b"): ["2.csv"]}


def test_files_without_quoted_line_breaks_are_split(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n" + "".join(f"{i},x\n" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        whole, split = (read_csv_by_header(spark, str(tmp_path), ["a"], line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert whole.count() == split.distinct().count() == 5000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
