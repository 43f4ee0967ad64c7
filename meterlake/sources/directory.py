"""Readers for employee directory CSV exports, whose headers can vary between files.

Spark's CSV reader applies one header to all files by position, which silently swaps columns when exports differ.
Each file is therefore parsed with its own header. Quoted cells may contain newlines, so files are not splittable
and parallelism is per file, as with any multiline CSV reader.
"""

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    size,
    transform,
    unix_millis,
    when,
)

from meterlake.functions.text import strip
from meterlake.functions.times import from_epoch_millis
from meterlake.schemas import EMPLOYEES_SCHEMA
from meterlake.session import create_small_dataframe

# A cell is quoted only if its first character is a quote. Possessive quantifiers keep matching linear-time.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_BOM_PATTERN = "\\A\ufeff"


def _split_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"))


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def parse_employee_files(files: DataFrame) -> DataFrame:
    """Parse the CSV text in the ``content`` column into one row per record, with a per-file ``record_number``.

    The five employee columns are resolved by header name and trimmed. Missing columns or cells default to '', and
    the last occurrence of a duplicate column name is used. Empty lines are skipped and duplicate records are kept.
    All other columns of ``files`` are passed through.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    content = regexp_replace("content", _BOM_PATTERN, "")
    records = (
        files.select(
            *passthrough_cols,
            regexp_extract_all(content, lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn("header", transform(_split_cells(get("records", 0)), _unquote))
        .select(
            *passthrough_cols,
            "header",
            posexplode_outer("records").alias("record_number", "record"),
        )
        .filter(col("record_number") > 0)
        .withColumn("cells", transform(_split_cells(col("record")), _unquote))
    )

    def extract_column(name: str) -> Column:
        position_from_end = nullifzero(array_position(reverse("header"), name))
        cell = get("cells", (size("header") - position_from_end).cast("int"))
        return coalesce(strip(cell), lit("")).alias(name)

    return records.select(
        *passthrough_cols, "record_number", *map(extract_column, EMPLOYEES_SCHEMA.names)
    )


def read_employee_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each CSV file as one row with its path (``file_id``), modification time and content.

    Raises an error if a path does not exist.
    """
    return (
        spark.read.schema("content string")
        .text(paths, wholetext=True)
        .select(
            col("_metadata.file_path").alias("file_id"),
            from_epoch_millis(unix_millis("_metadata.file_modification_time")).alias(
                "exported_at"
            ),
            "content",
        )
    )


def _read_files_with_same_header(
    spark: SparkSession, header_line: str, first_line_blank: bool, file_uris: list[str]
) -> DataFrame:
    """Read CSV files that share a header, without loading whole files into memory."""
    header = next(csv.reader([header_line]))
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in file_uris]
    schema = ", ".join(f"cell_{index} string" for index in range(len(header)))
    # An explicit lineSep preserves newlines in quoted cells, but turns an empty CRLF line into a record.
    records = spark.read.csv(
        paths, schema, header=True, multiLine=True, escape='"', lineSep="\n"
    )
    record_text = concat_ws(",", *records.columns)
    records = records.filter(record_text != "\r")
    if first_line_blank:
        # The reader skips a leading empty CRLF line as the header, so filter out the actual header row.
        records = records.filter(
            rtrim(record_text, lit("\r")) != ",".join(filter(None, header))
        )
    cells = {
        name: coalesce(strip(col(f"cell_{index}")), lit(""))
        for index, name in enumerate(header)
    }
    return records.select(
        [cells.get(name, lit("")).alias(name) for name in EMPLOYEES_SCHEMA.names]
    )


def read_employees(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the five employee columns from CSV files of any size, resolving them as in ``parse_employee_files``.

    Files are eagerly grouped by header line, then each group is read with Spark's CSV reader.
    """
    lines = spark.read.text(paths).filter(col("_metadata.file_block_start") == 0)
    indexed_lines = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
    )
    is_blank = col("value") == ""
    header_aggs = min_by("value", when(~is_blank, col("place"))), min_by(
        is_blank, "place"
    )
    files_by_header: dict[tuple[str, bool], list[str]] = {}
    for file_uri, header_line, first_line_blank in sorted(
        indexed_lines.groupBy("file_path").agg(*header_aggs).collect()
    ):
        if header_line:
            files_by_header.setdefault((header_line, first_line_blank), []).append(
                file_uri
            )
    dfs = [
        _read_files_with_same_header(spark, *key, file_uris)
        for key, file_uris in files_by_header.items()
    ]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_small_dataframe(spark, EMPLOYEES_SCHEMA, [])
    )
