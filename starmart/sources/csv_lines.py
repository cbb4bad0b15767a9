"""Parse CSV text lines into typed columns with Spark expressions, line by line.

Rules: comma separator, fields optionally enclosed in double quotes, a doubled quote inside
quotes is one quote, an empty field is NULL, columns bind by position. Each line is
classified instead of failing the job, so callers can reject a whole file or quarantine
single lines. Everything is a per-row projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

# One field, preceded by the separator (the line is given a leading comma, so every field
# match consumes at least one character): a quoted field, an unquoted field, or nothing.
_FIELD = r',("(?:[^"]|"")*+"|[^,"][^,]*+|)'
_WELL_FORMED = "^(?:" + _FIELD + ")++\\z"

UNCLOSED_QUOTE = "unclosed_quote"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

_NUMERIC = (LongType, IntegerType, DoubleType)


def raw_fields(line: Column) -> Column:
    """Array of the raw field texts of a line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

# Spark also reads texts such as 12f and 1d as numbers.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def unquote(field: Column) -> Column:
    """Field value: quotes removed and doubled quotes undone; the empty text is NULL."""
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def parse_lines(lines: DataFrame, schema: StructType, line_col: str = "line") -> DataFrame:
    """Add ``ok``, ``reason`` and one typed column per schema field to ``lines``.

    ``reason`` is the first that applies of unclosed_quote (a quoted field is not closed
    properly), field_count (wrong number of fields) and bad_number (a non-empty value of a
    numeric column does not read as a number); NULL when the line is ok. Typed columns are
    NULL for lines that are not ok.
    """
    line = F.col(line_col)
    n = len(schema.fields)
    with_fields = lines.withColumn("__fields", raw_fields(line))
    # Field values are computed once as columns, then typed and checked.
    with_values = with_fields.select("*", *[unquote(F.get(F.col("__fields"), i)).alias(f"__v{i}") for i in range(n)])
    values = [F.col(f"__v{i}") for i in range(n)]
    typed = []
    bad_number = F.lit(False)
    for v, field in zip(values, schema.fields):
        if isinstance(field.dataType, _NUMERIC):
            cast = v.try_cast(field.dataType)
            bad_number = bad_number | (v.isNotNull() & (cast.isNull() | ~v.rlike(_NUMBER)))
            typed.append(cast)
        else:
            typed.append(v.cast(field.dataType))
    well_formed = F.concat(F.lit(","), line).rlike(_WELL_FORMED)
    reason = (
        F.when(~well_formed, F.lit(UNCLOSED_QUOTE))
        .when(F.size(F.col("__fields")) != len(schema.fields), F.lit(FIELD_COUNT))
        .when(bad_number, F.lit(BAD_NUMBER))
    )
    classified = with_values.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    return classified.select(
        *lines.columns, "ok", "reason",
        *[F.when(F.col("ok"), t).alias(f.name) for t, f in zip(typed, schema.fields)],
    )
