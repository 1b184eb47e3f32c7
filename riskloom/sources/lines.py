"""Read, parse and validate the lines of headerless application files."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import truncate_lineage
from riskloom.functions.scalars import parse_strict_integer
from riskloom.functions.sql import is_in, literal, literal_array, named, with_columns
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import running_totals
from riskloom.schema import ROW_ID, SOURCE_COLUMNS, SOURCE_TYPES

# Tokens that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_IS_BLANK = "coalesce(trim(raw_line), '') = ''"


def read_lines(
    spark: SparkSession, path: str, encoding: str = "utf-8", line_end: str | None = None
) -> DataFrame:
    """Read the text files under ``path`` as one row (``source_file``, ``block_start``, ``raw_line``) per line.

    A block is an input split: a contiguous part of a file read by a single task.
    ``encoding`` must be UTF-8 or a single-byte extension of ASCII, such as ``latin-1`` or ``cp1252``.
    Lines end at LF, CR or CRLF unless ``line_end`` is set.
    """
    raw_line = _decode_text("value", encoding)
    with missing_path_explained(path):
        text_df = spark.read.text(path, lineSep=line_end)
    metadata_columns = {
        "source_file": "_metadata.file_path",
        "block_start": "_metadata.file_block_start",
    }
    return text_df.select(*named(**metadata_columns, raw_line=raw_line))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Materialise the output of ``read_lines`` and add a ``row_id``. The input must not have been shuffled.

    IDs are consecutive from 0 across all files in path order, regardless of how the files were split.
    """
    lines_df = truncate_lineage(
        with_columns(lines_df, _counter="monotonically_increasing_id()")
    )
    block_keys = ["source_file", "block_start"]
    block_sizes_df = lines_df.groupBy(*block_keys).agg(
        *named(first="min(_counter)", size="count(1)")
    )
    cumulative_df = running_totals(
        with_columns(block_sizes_df, place=f"struct({', '.join(block_keys)})"),
        [],
        "place",
        ["size"],
    )
    offsets_df = truncate_lineage(
        cumulative_df.select(*block_keys, *named(_shift="size_before - first"))
    )
    numbered_df = with_columns(
        join_lookup(lines_df, offsets_df, block_keys), **{ROW_ID: "_counter + _shift"}
    )
    return numbered_df.drop("block_start", "_counter", "_shift")


@contextmanager
def missing_path_explained(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No application files at {path}") from None
        raise


def is_single_byte_encoding(encoding: str) -> bool:
    """Return whether ``encoding`` is a single-byte extension of ASCII."""
    decoder = codecs.getincrementaldecoder(encoding)
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    return all(characters) and characters[:128] == list(map(chr, range(128)))


def transcode_from_latin1(expr: str, encoding: str) -> str:
    """Return a SQL expression that reinterprets text read as Latin-1 in the single-byte ``encoding``."""
    latin1_chars, target_chars = (
        literal(bytes(range(128, 256)).decode(name, "replace"))
        for name in ("latin-1", encoding)
    )
    return f"IF(octet_length({expr}) = length({expr}), {expr}, translate({expr}, {latin1_chars}, {target_chars}))"


def _decode_text(expr: str, encoding: str) -> str:
    """Return a SQL expression that decodes a line, since Spark's text reader leaves its bytes unchanged."""
    if codecs.lookup(encoding).name == "utf-8":
        return expr
    if not is_single_byte_encoding(encoding):
        raise ValueError(
            f"Encoding {encoding} is neither UTF-8 nor a one-byte extension of ASCII"
        )
    return transcode_from_latin1(f"decode(binary({expr}), 'ISO-8859-1')", encoding)


def parse_lines(lines_df: DataFrame, separator: str = " ") -> DataFrame:
    """Parse ``raw_line`` and add the typed source columns, a ``status`` and a ``reason``.

    Lines are split at every separator, with no quote handling; missing trailing fields are null.
    Blank lines are ``skipped``. Lines with too many fields, or with a numeric field that is not a
    64-bit integer, are ``rejected`` with a reason. All others are ``accepted``. Supports streaming input.
    """
    num_fields = len(SOURCE_COLUMNS)
    split_expr = (
        f"split(raw_line, {literal(escape_separator(separator))}, {num_fields + 1})"
    )
    fields_expr = f"transform({split_expr}, field -> IF({is_in('field', MISSING_TOKENS)}, NULL, field))"

    numeric_positions = [
        position
        for position, data_type in enumerate(SOURCE_TYPES.values())
        if data_type != "string"
    ]
    is_invalid = f"get(_fields, position) IS NOT NULL AND {parse_strict_integer('_fields[position]')} IS NULL"
    first_invalid_column = f"{literal_array(SOURCE_COLUMNS)}[get(filter({literal_array(numeric_positions)}, position -> {is_invalid}), 0)]"
    reason_expr = (
        f"CASE WHEN {_IS_BLANK} THEN NULL WHEN size(_fields) > {num_fields} THEN 'more than {num_fields} fields' "
        f"ELSE {first_invalid_column} || ' is not an integer' END"
    )

    typed_columns = {
        name: f"try_cast(get(_fields, {position}) AS {data_type})"
        for position, (name, data_type) in enumerate(SOURCE_TYPES.items())
    }
    status_expr = f"CASE WHEN {_IS_BLANK} THEN 'skipped' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END"
    validated_df = _compute_once(
        _compute_once(lines_df, "_fields", fields_expr), "reason", reason_expr
    )
    return with_columns(validated_df, **typed_columns, status=status_expr).drop(
        "_fields"
    )


def escape_separator(separator: str) -> str:
    if not separator:
        raise ValueError("The separator must not be empty")
    return re.sub(r"[.$|()\[\]{}^?*+\\]", r"\\\g<0>", separator)


def _compute_once(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add a column through a generator so predicate pushdown cannot inline its expression into later filters."""
    return with_columns(df, **{name: f"explode(array({expr}))"})


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows, with their identifying columns."""
    return parsed_df.filter("status = 'accepted'").drop("raw_line", "status", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected raw lines with their rejection reasons."""
    return parsed_df.filter("status = 'rejected'").drop("status", *SOURCE_COLUMNS)
