"""Strict parsing of tab-separated export lines, with no trimming, unquoting or type inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

NULL_FIELD = r"\N"

_INTEGER = r"\A-?[0-9]+\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return from ``line``, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line on tabs, keeping empty fields. Return null for a null line."""
    return F.split(strip_carriage_return(line), "\t")


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null for the null marker or a malformed value."""
    match data_type:
        case StringType():
            return F.when(field != NULL_FIELD, field)
        case IntegralType():
            return F.when(field.rlike(_INTEGER), field.try_cast(data_type))
        case TimestampNTZType():
            return F.when(field.rlike(_TIME), field.try_cast(data_type))
    raise TypeError(f"Exports cannot hold {data_type.simpleString()} fields")


def is_malformed(field: Column, parsed: Column, nullable: bool) -> Column:
    """Return whether a field failed to parse or is null in a non-nullable column."""
    if not nullable:
        return parsed.isNull()
    return parsed.isNull() & field.isNotNull() & (field != NULL_FIELD)
