"""Read headerless delimited files with quoted fields, in single-byte and multi-byte encodings.

Records are parsed by Spark's CSV source. Quoted fields may contain line breaks, so files are not splittable and each is
read by one task: ask senders for many files rather than one large one. For unquoted files, ``lines.py`` has no such limit.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalars import parse_strict_integer
from riskloom.functions.sql import array, is_in, literal, named
from riskloom.sources.lines import (
    MISSING_TOKENS,
    transcode_from_latin1,
    is_single_byte_encoding,
    missing_path_explained,
    escape_separator,
)

# Python codec names mapped to Spark charset names, for the Unicode encodings that Spark supports.
_UNICODE_CHARSETS = {
    "utf-8": "UTF-8",
    "utf-8-sig": "UTF-8",
    "utf-16": "UTF-16",
    "utf-16-be": "UTF-16BE",
    "utf-16-le": "UTF-16LE",
    "utf-32": "UTF-32",
}
_LATIN1 = "ISO-8859-1"
_LEGACY_CHARSETS_SETTING = "spark.sql.legacy.javaCharsets"
# A byte order mark or CRLF line ending leaves these in the first or last field; trim them from non-string values.
_BOM_AND_CR = "\ufeff\r"
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class Dialect:
    """A sender's CSV format options. Fields may be double-quoted, with embedded quotes escaped by doubling."""

    separator: str = " "
    encoding: str = "utf-8"
    line_end: str = "\n"

    def charset(self, spark: SparkSession) -> str:
        """Return the reader's charset. Spark supports few single-byte encodings, so they are read as Latin-1 first."""
        try:
            codec_name = codecs.lookup(self.encoding).name
        except LookupError:
            raise ValueError(f"Unknown encoding: {self.encoding}") from None
        if codec_name in _UNICODE_CHARSETS:
            return _UNICODE_CHARSETS[codec_name]
        if is_single_byte_encoding(codec_name):
            return _LATIN1
        if spark.conf.get(_LEGACY_CHARSETS_SETTING).lower() != "true":
            raise ValueError(
                f"Spark reads {self.encoding} only if {_LEGACY_CHARSETS_SETTING} is set to true"
            )
        return self.encoding


def read_records(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read the records under ``path`` into the columns in ``column_types``, with a ``reason`` for invalid records.

    Backslashes and quoted separators, quotes and line breaks are preserved, and whitespace is not trimmed. The only
    exception is a quoted ``line_end``, which is normalised to a line feed. Empty fields, missing trailing fields and
    ``MISSING_TOKENS`` become null, quoted or not; empty lines are skipped. A record is invalid if it has too many
    fields, an unclosed quote that consumes later fields, or a value of the wrong type. For quarantining, each row also
    includes its ``source_file``, its ``fields`` as strings and, if the field count is wrong, the full ``raw_record``.
    """
    charset = dialect.charset(spark)
    fields = [f"_field{position}" for position in range(len(column_types))]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*fields, "raw_record"])
    ).options(
        sep=(
            dialect.separator.encode(dialect.encoding).decode(_LATIN1)
            if charset == _LATIN1
            else dialect.separator
        ),
        encoding=charset,
        lineSep=dialect.line_end,
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="raw_record",
    )
    with missing_path_explained(path):
        records_df = reader.csv(path)
    decoded_columns = {
        name: (
            transcode_from_latin1(name, dialect.encoding)
            if charset == _LATIN1
            else name
        )
        for name in records_df.columns
    }
    records_df = records_df.select(
        *named(**decoded_columns, source_file="_metadata.file_path")
    )

    typed_columns = {}
    error_cases = _build_malformed_record_cases(dialect.separator, len(column_types))
    for field, (name, data_type) in zip(fields, column_types.items()):
        if data_type != "string" and field in (fields[0], fields[-1]):
            field = f"btrim({field}, {literal(_BOM_AND_CR)})"
        text_expr = f"IF({is_in(field, MISSING_TOKENS)}, NULL, {field})"
        typed_columns[name] = (
            f"try_cast({parse_strict_integer(field) if data_type in _INTEGER_TYPES else text_expr} AS {data_type})"
        )
        if data_type != "string":
            error_message = literal(f"{name} is not of type {data_type}")
            error_cases.append(
                f"WHEN {text_expr} IS NOT NULL AND {typed_columns[name]} IS NULL THEN {error_message}"
            )
    output_columns = named(
        **typed_columns,
        reason=f"CASE {' '.join(error_cases)} END",
        fields=array(fields),
    )
    return records_df.select(*output_columns, "source_file", "raw_record")


def _build_malformed_record_cases(separator: str, width: int) -> list[str]:
    """Build SQL WHEN clauses that detect unclosed quotes and extra fields. Missing trailing fields are allowed."""
    separator_pattern = escape_separator(separator)
    opening_quote_pattern = f'(?:\\A|(?<={separator_pattern}))"'
    quoted_field_pattern = opening_quote_pattern + '(?:[^"]++|"")*+"'
    unquoted_expr = f"regexp_replace(raw_record, {literal(quoted_field_pattern)}, '')"
    return [
        f"WHEN {unquoted_expr} RLIKE {literal(opening_quote_pattern)} THEN 'a quote is never closed'",
        f"WHEN regexp_count({unquoted_expr}, {literal(separator_pattern)}) >= {width} THEN 'more than {width} fields'",
    ]
