"""CSV files: strict dimension loads, tolerant bulk loads and dated staging folders.

Spark's CSV reader parses lazily: with a column pruned it never looks at the other
fields, so a malformed line can pass or fail depending on what the caller selects. The
loaders here therefore judge every record in full before any value is used. The tolerant
loader goes line by line, so that a stray quote costs one line and not the rest of the file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import plain_number

# CSV options shared by every writer and reader here: quotes inside values are doubled,
# padding spaces are kept, NULL is an empty field.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

# An empty field is NULL and a quoted empty one is empty text. Spark's reader tells them apart
# only if NULL has a name of its own, so it gets one that no file holds.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000NULL\u0000", "emptyValue": ""}

# yyyy-MM-dd, then 'T' or a space, then HH:mm:ss with optional fractional seconds and an
# optional offset suffix that is ignored.
_TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:Z|[+-]\d{2}(?::?\d{2})?)?$"


_MALFORMED = "__malformed"  # the text of a record with too few or too many fields


class CsvFormatError(ValueError):
    """A strict load found lines that break the file's format; nothing was written."""


def field_count(line: Column) -> Column:
    """Number of comma-separated fields of a CSV line, commas inside quotes not counted."""
    unescaped = F.replace(line, F.lit('""'), F.lit(""))
    return F.size(F.split(F.regexp_replace(unescaped, '"[^"]*"', ""), ",", -1))


def wall_clock_text(c: Column) -> Column:
    """Timestamp text (with 'T' or a space, fractions, offset ignored) as TIMESTAMP_NTZ, else NULL."""
    date_part = F.regexp_extract(c, _TIMESTAMP_TEXT, 1)
    time_part = F.regexp_extract(c, _TIMESTAMP_TEXT, 2)
    return F.when(date_part != "", F.concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz"))


def _string_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def _split_fields(lines: DataFrame, columns: Sequence[str]) -> Column:
    return F.from_csv(F.col("line"), _string_ddl(columns), READ_OPTIONS | {"mode": "PERMISSIVE"})


def _data_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.where(F.col("line") != F.lit(header))


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType, examples: int = 5) -> DataFrame:
    """Reads a CSV file with a header, failing on any malformed record.

    The header must name the schema's columns in order. Every record must hold exactly
    ``len(schema)`` fields, quotes must be closed, and every non-empty value of a non-string
    column must convert to its type; otherwise ``CsvFormatError`` is raised, listing a few
    offending records. Values are kept exactly (padding, quotes, line breaks, Unicode); an
    empty field reads as NULL and a quoted empty one as empty text. Blank lines are skipped.

    Quoted text may hold line breaks, so each file is read by one task: this is for
    curated reference files, not for bulk data.
    """
    names = schema.fieldNames()
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    open_quotes = spark.read.text(path).groupBy(F.input_file_name()).agg(quotes.alias("quotes")).where("quotes % 2 = 1")
    if not open_quotes.isEmpty():
        raise CsvFormatError(f"{path}: a quoted field is never closed")
    records = (spark.read.schema(f"{_string_ddl(names)}, `{_MALFORMED}` string").options(**READ_OPTIONS)
               .option("multiLine", "true").option("columnNameOfCorruptRecord", _MALFORMED).csv(path))
    is_header = F.lit(True)
    for name in names:
        is_header = is_header & F.col(name).eqNullSafe(F.lit(name))
    is_header = is_header & F.col(_MALFORMED).isNull()
    if records.where(is_header).isEmpty():
        raise CsvFormatError(f"{path}: no header line {','.join(names)!r}")
    bad = [r[_MALFORMED] for r in records.where(F.col(_MALFORMED).isNotNull()).limit(examples).collect()]
    if bad:
        raise CsvFormatError(f"{path}: records without {len(names)} fields, e.g. {bad!r}")
    raw = records.where(~is_header).select(*names)

    def value(f: T.StructField) -> Column:
        return plain_number(F.col(f.name)) if f.dataType == T.DoubleType() else F.col(f.name).try_cast(f.dataType)

    typed = raw.select(*[value(f).alias(f.name) for f in schema.fields])
    checks = [(F.col(f.name).isNotNull() & value(f).isNull())
              for f in schema.fields if f.dataType != T.StringType()]
    if checks:
        bad_values = raw.where(F.greatest(*[c.cast("int") for c in checks], F.lit(0)) > 0)
        bad = [tuple(r) for r in bad_values.limit(examples).collect()]
        if bad:
            raise CsvFormatError(f"{path}: values that do not convert, e.g. {bad!r}")
    return typed


Converter = Callable[[Column], Column]


def read_csv_tolerant(spark: SparkSession, path: str, columns: Sequence[tuple[str, Converter | None]]) -> DataFrame:
    """Reads CSV lines one by one, returning good rows and rejects side by side.

    Header lines (equal to the column names joined by commas) are skipped wherever they
    appear. Each other line gives one row: ``line`` (its raw text), ``ok``, ``reason``
    ('fields' for a wrong field count, 'type' for a value that does not convert) and the
    typed columns, which are NULL on rejects. ``columns`` pairs each name with a
    converter from text (None keeps text); an empty field is NULL and always converts.
    Records end with their line: one with a quoted line break comes back as two rejects.
    """
    names = [n for n, _ in columns]
    data = _data_lines(spark, path, ",".join(names))
    parsed = data.select("line", field_count(F.col("line")).alias("__n"), _split_fields(data, names).alias("__r"))
    typed = {n: (conv(F.col(f"__r.{n}")) if conv else F.col(f"__r.{n}")) for n, conv in columns}
    type_ok = F.lit(True)
    for n, conv in columns:
        if conv is not None:
            type_ok = type_ok & (F.col(f"__r.{n}").isNull() | typed[n].isNotNull())
    fields_ok = F.col("__n") == len(names)
    ok = fields_ok & type_ok
    reason = F.when(~fields_ok, F.lit("fields")).when(~type_ok, F.lit("type"))
    return parsed.select(
        "line", ok.alias("ok"), reason.alias("reason"),
        *[F.when(ok, typed[n]).alias(n) for n in names],
    )


def write_dated_csv(df: DataFrame, path: str, date_col: str) -> None:
    """Writes one CSV folder per value of ``date_col``, each file with a header.

    Writing a date again replaces that date's folder only (dynamic partition
    overwrite); other dates stay.
    """
    (df.hint("rebalance", date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col)
     .option("header", "true").options(**CSV_OPTIONS).csv(path))


def read_dated_csv(spark: SparkSession, path: str, schema: T.StructType, date_col: str) -> DataFrame:
    """Reads staged CSV folders back with a header and declared types, plus the date column.

    Quoted text may hold line breaks, so each file is read by one task; ``write_dated_csv``
    keeps files to the advisory partition size.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(date_col, T.DateType())])
    df = spark.read.schema(full).option("header", "true").option("multiLine", "true").options(**READ_OPTIONS).csv(path)
    return df.select(date_col, *schema.fieldNames())


def write_csv(df: DataFrame, path: str) -> None:
    """Exports a table as CSV files with a header, replacing an earlier export."""
    df.write.mode("overwrite").option("header", "true").options(**CSV_OPTIONS).csv(path)

