"""Text (comma-separated) exports read with inferred types.

Every cell is read as text, keeping white space and Unicode; missing-value
tokens become null; then one aggregate infers each column's type (bigint
if all present cells are integers, else double if all are numbers, else
string) and a ``select`` casts.

Files are read in parallel byte ranges although a quoted field may hold line
breaks: a line starts a record only if an even number of quotes lies before it.
One pass counts the quotes of every range, and their running sum tells each
range how it starts.  Pieces of a record that lies across ranges are put
together again.

Columns are matched by header name, so files may order them differently or lack
some.  A blank header is named by its place, ``Unnamed: 3`` for the fourth, and
repeated headers are numbered: ``a``, ``a.1``.  Empty lines are skipped.  Fields
may have any length; a field that holds a quote must be quoted.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmodel.functions.text import MISSING_TOKENS
from tabmodel.operators.clean import drop_descriptive_rows
from tabmodel.operators.profile import cast_text_columns, infer_text_types

# Spark's parser splits a record into cells; all else about the layout is settled before.
_CELLS = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "maxColumns": "100000",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
_RECORDS = "file string, block long, n long, opened boolean, closed boolean, record string"


def column_names(header: str) -> list[str]:
    """The names that a header record gives its columns."""
    csv.field_size_limit(sys.maxsize)
    taken: dict[str, int] = {}
    names = []
    for i, cell in enumerate(next(csv.reader(io.StringIO(header.removeprefix("﻿"), newline="")), [])):
        name = base = cell or f"Unnamed: {i}"
        while name in taken:
            name = f"{base}.{taken[base]}"
            taken[base] += 1
        taken[name] = 1
        names.append(name)
    return names


def _blocks_inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The byte ranges that start within a quoted field."""
    quotes = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"'), F.lit("")))
    counts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    upto = Window.partitionBy("file").orderBy("block")
    states = counts.select("file", "block", F.sum("quotes").over(upto.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                           F.sum("quotes").over(upto).alias("upto"), F.lead("block").over(upto).isNull().alias("last"))
    odd = states.filter("before % 2 = 1 OR (last AND upto % 2 = 1)").collect()
    for r in odd:
        if r["last"] and r["upto"] % 2:
            raise ValueError(f"{r['file']} ends within a quoted field")
    return {(r["file"], r["block"]) for r in odd}


def _records(lines: DataFrame) -> DataFrame:
    """The records of files given as ``file``, ``block`` (where a byte range starts) and its lines of ``text`` in order.

    ``n`` is the record's place in its block.
    """
    inside = _blocks_inside_quotes(lines)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, n, waiting, opened, out = None, 0, [], True, []

        def add(closed: bool) -> None:
            nonlocal n, waiting, opened
            if waiting and (waiting != [""] or not opened or not closed):
                out.append((*at, n, opened, closed, "\n".join(waiting)))
                n += 1
            waiting, opened = [], True

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
            names = [field.split()[0] for field in _RECORDS.split(", ")]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
            out.clear()
            return batch

        quoted = False
        for batch in batches:
            for file, block, text in zip(*(batch[c].to_pylist() for c in ("file", "block", "text"))):
                if (file, block) != at:
                    add(not quoted)
                    at, n, quoted = (file, block), 0, (file, block) in inside
                    opened = not quoted
                for line in text.split("\n"):
                    quoted ^= line.count('"') % 2 == 1
                    waiting.append(line if quoted else line.removesuffix("\r"))
                    if not quoted:
                        add(True)
            yield flushed()
        add(not quoted)
        yield flushed()

    records = lines.select("file", "block", "text").mapInArrow(cut, _RECORDS)
    if not inside:
        return records.select("file", "block", "n", "record")
    pieces = records.filter("NOT (opened AND closed)")
    order = Window.partitionBy("file").orderBy("block", "n")
    joined = pieces.withColumn("whole", F.sum(F.col("opened").cast("int")).over(order)).groupBy("file", "whole").agg(
        F.sort_array(F.collect_list(F.struct("block", "n", "record"))).alias("pieces"))
    mended = joined.select("file", F.col("pieces")[0]["block"].alias("block"), F.col("pieces")[0]["n"].alias("n"),
                           F.array_join("pieces.record", "\n").alias("record"))
    return records.filter("opened AND closed").select(mended.columns).unionAll(mended)


def _table(lines: DataFrame, file: str | None) -> DataFrame:
    """All cells as text, in columns named by the files' headers; ``file`` names a column that tells the file."""
    records = _records(lines)
    is_header = (F.col("block") == 0) & (F.col("n") == 0)
    headers = records.filter(is_header).select("file", F.col("record").alias("header"))
    distinct = [r["header"] for r in headers.groupBy("header").agg(F.min("file").alias("file")).orderBy("file").collect()]
    names = {header: column_names(header) for header in distinct}
    columns = list(dict.fromkeys(name for found in names.values() for name in found))
    width = max(map(len, names.values()), default=0)
    data = records.filter(~is_header)
    cells = F.from_csv("record", ", ".join(f"c{i} string" for i in range(max(width, 1))), _CELLS)
    if len(distinct) > 1:
        places = {header: F.array(*[F.lit(found.index(c) if c in found else None).cast("int") for c in columns]) for header, found in names.items()}
        by_header = F.create_map(*[x for header, place in places.items() for x in (F.lit(header), place)])
        data = data.join(headers.select("file", by_header[F.col("header")].alias("places")), "file")
        row = data.withColumn("cells", cells).withColumn("cells", F.array(*[F.col(f"cells.c{i}") for i in range(width)]))
        found = [F.get("cells", F.col("places")[i]).alias(c) for i, c in enumerate(columns)]
    else:
        row = data.withColumn("cells", cells)
        found = [F.col(f"cells.c{i}").alias(c) for i, c in enumerate(columns)]
    return row.select(*([F.col("file").alias(file)] if file else []), *found)


def read_text_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """All cells of CSV files with a header, as text."""
    lines = spark.read.text(path if isinstance(path, str) else list(path), lineSep="\n")
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    return _table(lines.select(*place, F.col("value").alias("text")), None)


def parse_csv_files(files: DataFrame, key: str, content: str = "content") -> DataFrame:
    """All cells of CSV files held as rows of bytes, as text; the column ``key`` tells the files apart."""
    kind = files.schema[key].dataType
    lines = files.select(F.col(key).cast("string").alias("file"), F.lit(0).cast("long").alias("block"), F.decode(content, "UTF-8").alias("text"))
    return _table(lines, key).withColumn(key, F.col(key).cast(kind))


def type_text_table(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Missing tokens to null, then each column cast to its inferred type."""
    return cast_text_columns(df, infer_text_types(df, tokens=tokens), tokens)


def read_survey_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Survey files: descriptive rows removed, tokens to null, types inferred."""
    return type_text_table(drop_descriptive_rows(read_text_csv(spark, path)))


def read_health_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Health export: tokens to null, types inferred."""
    return type_text_table(read_text_csv(spark, path))
