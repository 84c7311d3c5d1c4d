"""Parse one CSV line into typed fields with Spark expressions.

Splitting follows the file dialect (commas outside double quotes, quotes
doubled inside quoted fields) through ``from_csv`` with every field read as
text. Types are then checked strictly: a non-empty field that does not match
its type's pattern, or does not convert, makes the line malformed. Lenient
conversions such as reading ``1.234,50`` as ``1.23`` are ruled out this way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "__sievekit_corrupt"

# Shapes a field must have before it is converted to its type.
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

SPLIT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}


def strip_cr(line: Column) -> Column:
    """The line less one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _convert(text: Column, dtype: T.DataType) -> Column:
    """``text`` as ``dtype``, or NULL when it does not have the type's shape."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def with_parsed_fields(
    df: DataFrame, line: Column, schema: T.StructType, keep: Sequence[str], places: Column | None = None
) -> DataFrame:
    """``keep`` columns, the typed fields of ``schema`` parsed from ``line``
    (already free of a trailing CR) and a ``malformed`` flag.

    A line is malformed when it does not hold exactly ``len(schema)`` fields or
    when a non-empty field does not convert; its fields are then NULL. An empty
    field is NULL; nothing is trimmed. ``places`` is for lines in another column
    order: an array that holds for each field of ``schema`` its index in the line.

    The work is staged in separate projections (split once, convert each field
    once, then decide), so the splitter and the conversions each run once per
    line instead of once per place their result is used.
    """
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields]
        + [T.StructField(_CORRUPT, T.StringType())]
    )
    names = [f.name for f in schema.fields]
    order = [] if places is None else [places.alias("_places")]
    split = df.select(*keep, *order, F.from_csv(line, text_schema.simpleString(), SPLIT_OPTIONS).alias("_split"))
    fields = [F.col("_split").getField(n) for n in names]
    if places is not None:
        split = split.select("*", F.array(*fields).alias("_fields"))
        fields = [F.get("_fields", F.get("_places", F.lit(i))) for i in range(len(names))]
    raw = split.select(
        *keep,
        *[field.alias(f"_raw_{n}") for field, n in zip(fields, names, strict=True)],
        F.col("_split").getField(_CORRUPT).isNotNull().alias("_bad_count"),
    )
    typed = raw.select(
        *keep,
        *[F.col(f"_raw_{n}") for n in names],
        "_bad_count",
        *[_convert(F.col(f"_raw_{f.name}"), f.dataType).alias(f"_typed_{f.name}") for f in schema.fields],
    )
    bad = F.col("_bad_count")
    for n in names:
        bad = bad | (F.col(f"_raw_{n}").isNotNull() & F.col(f"_typed_{n}").isNull())
    flagged = typed.select(*keep, *[F.col(f"_typed_{n}") for n in names], bad.alias("malformed"))
    return flagged.select(
        *keep,
        *[
            F.when(~F.col("malformed"), F.col(f"_typed_{f.name}"))
            .otherwise(F.lit(None).cast(f.dataType))
            .alias(f.name)
            for f in schema.fields
        ],
        "malformed",
    )


def header_matches(line: Column, columns: Sequence[str]) -> Column:
    """True when the line, less a trailing CR and split at commas, names
    ``columns`` in order, ignoring case."""
    return F.lower(strip_cr(line)) == F.lit(",".join(columns).lower())


def places_in_header(line: Column, columns: Sequence[str]) -> Column:
    """For each of ``columns`` its index in the header ``line``, ignoring case;
    NULL unless the header names each of them exactly once and nothing else."""
    named = F.split(F.lower(strip_cr(line)), ",")
    wanted = [c.lower() for c in columns]
    complete = F.array_sort(named) == F.array(*[F.lit(c) for c in sorted(wanted)])
    return F.when(complete, F.array(*[F.array_position(named, c).cast("int") - 1 for c in wanted]))
