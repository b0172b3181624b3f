"""Parse raw tab-separated exports into typed rows with a ``status`` column.

Invalid lines are not dropped. Each keeps its raw text and the status of the first failed check,
and its typed columns are null.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.parsing import is_malformed, parse_field, split_fields
from feedlens.sources.schemas import COLUMN_ALIASES, FEED, MESSAGES

OK = "ok"
HEADER = "header"
NULL_BODY = "null_body"
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

FEED_FIELDS = StructType([field for field in FEED.schema if field.name != "loaded_at"])
MESSAGE_FIELDS = StructType(
    [field for field in MESSAGES.schema if field.name != "loaded_at"]
)

_REQUIRED_IN_MESSAGE_HEADER = ("user_id", "receiver_id", "time")


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line_id, file_name, line)`` rows, where each line has a fixed field order."""
    column_names = FEED_FIELDS.names
    fields = F.col("fields")
    has_bad_shape = fields.isNull() | (F.size(fields) != len(column_names))
    layout_problem = F.when(fields == F.lit(column_names), HEADER).when(
        has_bad_shape, BAD_SHAPE
    )
    return _cast_and_validate_rows(
        lines.withColumn("fields", split_fields(F.col("line"))),
        keep=["line_id", "file_name"],
        layout_problem=layout_problem,
        texts={
            name: F.get(fields, position) for position, name in enumerate(column_names)
        },
        schema=FEED_FIELDS,
    )


def parse_message_batches(batches: DataFrame) -> DataFrame:
    """Parse ``(batch_id, body)`` rows, where the first line of each body is a header.

    Batches are deduplicated by ``batch_id``. The result has one row per non-empty line after the
    header, numbered by ``line_no``; a null body is reported as line 0.
    """
    header, fields = F.col("header"), F.col("fields")
    lines = (
        batches.dropDuplicates(["batch_id"])
        .select("batch_id", F.split("body", "\n").alias("lines"))
        .withColumn(
            "names",
            F.transform(split_fields(F.get("lines", 0)), _normalize_column_name),
        )
        .withColumn("header", _parse_message_header(F.col("names")))
        .select(
            "batch_id", "header", F.posexplode_outer("lines").alias("index", "line")
        )
        .where(
            F.col("line").isNull()
            | ((F.col("index") > 0) & ~F.col("line").isin("", "\r"))
        )
        .withColumn("line_no", F.coalesce(F.col("index") + 1, F.lit(0)))
        .withColumn("fields", split_fields(F.col("line")))
    )
    layout_problem = (
        F.when(F.col("line").isNull(), NULL_BODY)
        .when(~header["is_valid"], BAD_HEADER)
        .when(F.size(fields) != header["width"], BAD_SHAPE)
    )
    return _cast_and_validate_rows(
        lines,
        keep=["batch_id", "line_no"],
        layout_problem=layout_problem,
        texts={name: F.get(fields, header[name]) for name in MESSAGE_FIELDS.names},
        schema=MESSAGE_FIELDS,
    )


def _normalize_column_name(name: Column) -> Column:
    for alias, canonical in COLUMN_ALIASES.items():
        name = F.when(name == alias, canonical).otherwise(name)
    return name


def _parse_message_header(column_names: Column) -> Column:
    """Return a struct of the header's validity, field count and field positions (-1 if absent)."""
    known = F.filter(column_names, lambda name: name.isin(MESSAGE_FIELDS.names))
    missing = F.array_except(F.lit(list(_REQUIRED_IN_MESSAGE_HEADER)), column_names)
    is_valid = (F.size(missing) == 0) & (
        F.size(F.array_distinct(known)) == F.size(known)
    )
    positions = [
        (F.array_position(column_names, name) - 1).cast("int").alias(name)
        for name in MESSAGE_FIELDS.names
    ]
    return F.struct(
        is_valid.alias("is_valid"), F.size(column_names).alias("width"), *positions
    )


def _cast_and_validate_rows(
    lines: DataFrame,
    keep: Sequence[str],
    layout_problem: Column,
    texts: Mapping[str, Column],
    schema: StructType,
) -> DataFrame:
    parsed_columns = {
        field.name: parse_field(texts[field.name], field.dataType) for field in schema
    }
    has_bad_value = reduce(
        operator.or_,
        (
            is_malformed(texts[field.name], F.col(field.name), field.nullable)
            for field in schema
        ),
    )
    is_ok = F.col("status") == OK
    return (
        lines.withColumns(parsed_columns)
        .withColumn(
            "status",
            F.coalesce(layout_problem, F.when(has_bad_value, BAD_VALUE), F.lit(OK)),
        )
        .select(
            *keep,
            "status",
            *(F.when(is_ok, F.col(name)).alias(name) for name in schema.names),
            F.when(~is_ok, F.col("line")).alias("raw_line"),
        )
    )
