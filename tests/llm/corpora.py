"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """batch block budget checksum chunk component_id copies count doc fingerprint hash
    host kept key label node removed role root row score seed size threshold unit weight""".split()

_SYLLABLES = "ka lo mi ne ru sa te vo zu é ñ ß 語".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, short and very long texts, a duplicate and a null id."""
    duplicate_row = (905, generate_text(905, 120))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "One"),
        (904, "ÉCOLE Two  words\x00 🙂"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(906, 90)),
        (-(2**40), generate_text(907, 180_000)),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    return df.withColumns(
        {
            name: F.lit("x")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame from ``rows``, with extra conflicting columns."""
    return add_conflicting_columns(
        spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    )
