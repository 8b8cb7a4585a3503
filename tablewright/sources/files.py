"""Strict CSV parsing that behaves the same regardless of file size or input splits.

Lines end at LF, CRLF or the end of the file. Records follow RFC 4180, and a quoted cell may contain
line breaks. In file order, if a line does not start a record with the expected column count, only
that line is malformed, so an unmatched quote never consumes the lines after it. Empty lines between
records are skipped.

No task depends on the parser state of earlier splits. Each line containing a quote is classified
both as the start of a record and as the continuation of a quoted cell. Multiline record boundaries
are then derived from those classifications alone, without the line text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.errors import InvalidSeedError
from tablewright.operators.ordered import KeyOrder, greatest_before, previous
from tablewright.operators.skew import lookup_join
from tablewright.sources.records import parse_records, split_cells

_URI_SCHEME_PATTERN = r"^\w+:/*"
_BYTE_ORDER_MARK_BYTES = 3


def read_header(spark: SparkSession, path: str) -> tuple[str, list[str | None]]:
    """Return the header line and column names of a CSV file.

    For a directory, the first non-empty file is used.
    """
    for file in sorted(spark.read.text(path).inputFiles()):
        lines = spark.read.text(path, lineSep="\n").filter(
            _file_path_column() == _without_scheme(file)
        )
        line = F.regexp_replace("value", r"\r\z", "")
        if first_row := lines.select(line, split_cells(line)).head():
            return first_row[0], first_row[1] or []
    raise InvalidSeedError(f"{path} has no header")


def read_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read a CSV file or directory into a *records* DataFrame, including all malformed lines.

    ``record_id`` is a struct of the ``file`` and the ``line_no`` at which a record starts. A file
    whose first line does not match ``header``, ignoring any byte-order mark, yields only a single
    unparseable record at line 1.
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines = _numbered_lines(text_df, header)
    data_lines = lines.filter("has_header AND line_no > 1")
    multiline_starts = materialize(_find_multiline_record_starts(data_lines, header))
    lines_with_start = lookup_join(data_lines, multiline_starts, ["file", "line_no"])

    single_line_df = lines_with_start.filter("start IS NULL AND line != ''").select(
        "file", "line_no", "line"
    )
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line", "ending"))).alias(
        "parts"
    )
    text_parts_expr = "transform(parts, (part, at) -> part.line || IF(at + 1 < size(parts), part.ending, ''))"
    multiline_df = (
        lines_with_start.filter("start IS NOT NULL").groupBy("file", "start").agg(parts)
    )
    multiline_df = multiline_df.selectExpr(
        "file", "start", f"array_join({text_parts_expr}, '')"
    )

    input_paths = F.explode(
        F.split(F.lit("\n".join(map(_without_scheme, text_df.inputFiles()))), "\n")
    )
    rejected_files = (
        spark.range(1).select(input_paths.alias("file")).filter("file != ''")
    )
    rejected_files = rejected_files.join(
        lines.filter("has_header AND line_no = 1"), "file", "anti"
    )
    records = single_line_df.union(multiline_df).union(
        rejected_files.selectExpr("file", "1L", "string(NULL)")
    )
    parsed_df = parse_records(records, "line")
    return materialize(
        parsed_df.selectExpr("struct(file, line_no) AS record_id", "cells")
    )


def _file_path_column() -> Column:
    return F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "/")


def _without_scheme(uri: str) -> str:
    return re.sub(_URI_SCHEME_PATTERN, "/", uri)


def _numbered_lines(text_df: DataFrame, header: str) -> DataFrame:
    """Return each ``line`` with its ``file``, ``line_no``, ``ending`` and ``has_header`` flag."""
    raw_lines = text_df.select(
        _file_path_column().alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        "value",
    )
    raw_lines = materialize(raw_lines)
    split_stats = raw_lines.groupBy("file", "size", "split").agg(
        F.expr("min(id) AS first_id"),
        F.expr("count(*) AS lines"),
        F.expr("sum(octet_length(value) + 1) AS bytes"),
        F.min(F.when(F.col("value") == header, F.col("id"))).alias("header_id"),
        F.min(F.when(F.col("value") == header + "\r", F.col("id"))).alias(
            "crlf_header_id"
        ),
    )
    # The text reader strips line feeds and any byte-order mark, so a trailing newline can only be
    # detected from the file size.
    has_trailing_newline = (
        f"size - sum(bytes) OVER (PARTITION BY file) IN (0, {_BYTE_ORDER_MARK_BYTES})"
    )
    starts_with_header = (
        "first_id <=> header_id OR first_id <=> crlf_header_id AND ended > 0"
    )
    cumulative_window = "OVER (PARTITION BY file ORDER BY split)"
    split_stats = split_stats.selectExpr(
        "*",
        f"sum(lines) OVER (PARTITION BY file) - IF({has_trailing_newline}, 0, 1) AS ended",
    ).selectExpr(
        "file",
        "split",
        "ended",
        f"sum(lines) {cumulative_window} - lines - first_id + 1 AS shift",
        f"first({starts_with_header}) {cumulative_window} AS has_header",
    )
    is_crlf = r"endswith(value, '\r') AND id + shift <= ended"
    return lookup_join(
        raw_lines, materialize(split_stats), ["file", "split"], "inner"
    ).selectExpr(
        "file",
        "id + shift AS line_no",
        "has_header",
        f"IF({is_crlf}, left(value, length(value) - 1), value) AS line",
        rf"IF({is_crlf}, '\r\n', '\n') AS ending",
    )


def _find_multiline_record_starts(data_lines: DataFrame, header: str) -> DataFrame:
    """Map each line of a multiline record to ``start``, the record's first line number."""

    def count_delimiters(prefix: str, suffix: str) -> Column:
        """Count the delimiters in ``prefix + line + suffix``; null if it is not a valid record."""
        return (
            F.array_size(split_cells(F.concat(F.lit(prefix), "line", F.lit(suffix))))
            - 1
        )

    has_odd_quotes = F.expr("""(length(line) - length(replace(line, '"'))) % 2 = 1""")
    classified_lines = data_lines.filter(F.col("line").contains('"')).select(
        "file",
        "line_no",
        F.when(has_odd_quotes, count_delimiters("", '"')).alias("opening"),
        F.when(~has_odd_quotes, count_delimiters('"', '"')).alias("passing"),
        F.when(has_odd_quotes, count_delimiters('"', "")).alias("closing"),
    )
    classified_lines = materialize(classified_lines)

    # An open quoted cell extends to the next line that is not a valid continuation.
    line_order = KeyOrder("file", "line_no", like=classified_lines)
    classified_lines = line_order.scan(
        classified_lines,
        since=greatest_before("IF(passing IS NULL, (line_no, opening), NULL)"),
    )
    candidate_spans = (
        classified_lines.filter("since.opening IS NOT NULL")
        .groupBy("file", "since")
        .agg(
            F.expr("max(line_no) FILTER (WHERE closing IS NOT NULL) AS stop"),
            F.expr("sum(coalesce(passing, closing)) AS commas"),
        )
    )
    matches_column_count = F.expr("since.opening + commas + 1") == F.array_size(
        split_cells(F.lit(header))
    )
    spans = candidate_spans.filter(matches_column_count & F.col("stop").isNotNull())
    spans = materialize(spans.selectExpr("file", "since.line_no", "stop"))

    # A line can both close one span and open the next. Keep every other span in such a chain, as a
    # sequential parser would.
    spans = line_order.scan(spans, last_stop=previous("stop"))
    spans = spans.withColumn(
        "first", F.expr("IF(last_stop <=> line_no, NULL, line_no)")
    )
    spans = line_order.scan(spans, chain=greatest_before("first"))
    chain_position = "row_number() OVER (PARTITION BY file, coalesce(first, chain) ORDER BY line_no) AS turn"
    selected_spans = spans.selectExpr("*", chain_position).filter("turn % 2 = 1")
    return selected_spans.selectExpr(
        "file", "line_no AS start", "explode(sequence(line_no, stop)) AS line_no"
    )
