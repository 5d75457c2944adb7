"""CSV files with made-up oddities: read in byte ranges, with columns in any order."""

from __future__ import annotations

import csv as plain_csv
import io

import pytest

from tabmodel.sources import csv


def _write(folder, name, rows, **options):
    out = io.StringIO()
    plain_csv.writer(out, **options).writerows(rows)
    (folder / name).write_bytes(out.getvalue().encode())


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def small_ranges(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_ranges, end):
    long = "many\nlines, \"quoted\"\r\n" * 300
    rows = [[str(i), long if i in (7, 8, 150) else f'a "{i}"\n\n, b' * (i % 5), " x " * (i % 3)] for i in range(300)]
    _write(tmp_path, "one.csv", [["id", "note", "last"], *rows], lineterminator=end)
    df = csv.read_text_csv(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert _rows(df) == sorted((tuple(c or None for c in r) for r in rows), key=repr)


def test_columns_are_matched_by_name(spark, tmp_path):
    _write(tmp_path, "a.csv", [["GEO_ID", "NAME"], ["1", "x"]])
    _write(tmp_path, "b.csv", [["NAME", "NOTE", "GEO_ID"], ["y", "n" * 200_000, "2"], ["z", "", "3"]], quoting=plain_csv.QUOTE_ALL)
    df = csv.read_text_csv(spark, str(tmp_path))
    assert df.columns == ["GEO_ID", "NAME", "NOTE"]
    assert _rows(df) == _rows(spark.createDataFrame([("1", "x", None), ("2", "y", "n" * 200_000), ("3", "z", None)], "a string, b string, c string"))


def test_headers_get_distinct_names(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("﻿a,b,a,,a,\n1,2,3,4,5,6\n\n7,8\n".encode())
    df = csv.read_text_csv(spark, str(tmp_path))
    assert df.columns == ["a", "b", "a.1", "Unnamed: 3", "a.2", "Unnamed: 5"]
    assert _rows(df) == [("1", "2", "3", "4", "5", "6"), ("7", "8", None, None, None, None)]


def test_open_quotes_fail_and_files_may_come_as_bytes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"open\n2,3\n')
    with pytest.raises(ValueError, match="quoted"):
        csv.read_text_csv(spark, str(tmp_path))
    files = spark.createDataFrame([(5, b'a,b\r\n1,"x\r\ny"\r\n'), (6, b"b,a\n2,3")], "id long, content binary")
    assert _rows(csv.parse_csv_files(files, "id")) == [(5, "1", "x\r\ny"), (6, "3", "2")]
