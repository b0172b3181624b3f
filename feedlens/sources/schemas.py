"""Input table definitions and schema validation."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Maps each accepted alias to its canonical column name.
COLUMN_ALIASES = {"reciever_id": "receiver_id"}

# Parquet stores timezone-aware timestamps in UTC, and this project treats TIMESTAMP_NTZ as UTC.
_COMPATIBLE_TYPES = {TimestampType(): TimestampNTZType()}

PROFILE_COLUMNS = ("gender", "age", "os")


class SchemaError(ValueError):
    """Raised when a declared column is missing from the input or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory.

    The ``optional`` columns are required only by the jobs that use them.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


FEED = Table(
    "feed_actions",
    StructType()
    .add("user_id", LongType())
    .add("post_id", LongType())
    .add("action", StringType())
    .add("time", TimestampNTZType(), nullable=False)
    .add("gender", IntegerType())
    .add("age", IntegerType())
    .add("os", StringType())
    .add("exp_group", IntegerType())
    .add("loaded_at", TimestampNTZType(), nullable=False),
    optional=("post_id", *PROFILE_COLUMNS, "exp_group", "loaded_at"),
)

MESSAGES = Table(
    "message_actions",
    StructType()
    .add("user_id", LongType(), nullable=False)
    .add("receiver_id", LongType())
    .add("time", TimestampNTZType(), nullable=False)
    .add("gender", IntegerType())
    .add("age", IntegerType())
    .add("os", StringType())
    .add("loaded_at", TimestampNTZType(), nullable=False),
    optional=(*PROFILE_COLUMNS, "loaded_at"),
)

FEED_EXPORT_LINES = Table(
    "feed_export_lines",
    StructType()
    .add("line_id", LongType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("line", StringType()),
)

MESSAGE_EXPORT_BATCHES = Table(
    "message_export_batches",
    StructType().add("batch_id", LongType(), nullable=False).add("body", StringType()),
)

EXPERIMENT_PLANS = Table(
    "experiment_plans",
    StructType()
    .add("experiment", StringType(), nullable=False)
    .add("start_date", DateType(), nullable=False)
    .add("end_date", DateType(), nullable=False)
    .add("control_group", IntegerType(), nullable=False)
    .add("treatment_group", IntegerType(), nullable=False),
)

REPORT_RUNS = Table(
    "report_runs",
    StructType()
    .add("run_id", LongType(), nullable=False)
    .add("job", StringType(), nullable=False)
    .add("scheduled_at", TimestampNTZType(), nullable=False)
    .add("started_at", TimestampNTZType(), nullable=False)
    .add("attempt", IntegerType())
    .add("outcome", StringType()),
)


def get_accepted_column_names(name: str) -> list[str]:
    """Return a column's canonical name followed by its aliases."""
    return [
        name,
        *(alias for alias, canonical in COLUMN_ALIASES.items() if canonical == name),
    ]


def check_schema(
    stored_schema: StructType, declared_schema: StructType, source: str
) -> StructType:
    """Return the declared schema with the stored column names, or raise `SchemaError` on mismatch.

    Extra columns are ignored.
    """
    by_alias = {COLUMN_ALIASES.get(field.name): field for field in stored_schema}
    by_name = by_alias | {field.name: field for field in stored_schema}
    errors = []
    for field in declared_schema:
        stored_field = by_name.get(field.name)
        if stored_field is None:
            errors.append(f"{field.name} is missing")
        elif field.dataType not in (
            stored_field.dataType,
            _COMPATIBLE_TYPES.get(stored_field.dataType),
        ):
            actual = stored_field.dataType.simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return StructType(
        [
            StructField(by_name[field.name].name, field.dataType)
            for field in declared_schema
        ]
    )
