"""Test safe dataset overwrites and incremental rollup merges."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from feedlens.functions.measures import sum_columns
from feedlens.sinks import rollup
from feedlens.sinks.datasets import replace_dataset, replace_ranking_csv
from feedlens.sinks.dated_table import DatedTable
from feedlens.sinks.experiments import read_experiments, overwrite_experiments
from feedlens.sinks.handover import Handover
from feedlens.sinks.rollup import Rollup
from tests.builders import list_data_files
from tests.faults import InjectedFault, fail_after

DAY = date(2023, 3, 1)
KEYS = ("event_date", "key")
SCHEMA = "event_date date, key long, n long, users long"


def test_failed_write_preserves_existing_dataset(spark, out):
    replace_dataset(spark.range(3), out)
    with pytest.raises(PySparkException):
        replace_dataset(spark.range(5).where("isnull(assert_true(id < 4))"), out)
    assert spark.read.parquet(out).count() == 3


@pytest.mark.parametrize("replace", [replace_dataset, replace_ranking_csv])
def test_dataset_can_be_replaced_with_empty_dataframe(spark, out, replace):
    ranks = spark.range(3).toDF("rank")
    assert [replace(df, out).count() for df in (ranks, ranks.where("rank > 9"))] == [
        3,
        0,
    ]


def test_empty_overwrite_clears_experiments_with_edge_case_names(spark, out):
    names = ["a/b: 50%", "", "ü x", "kept"]
    df = spark.createDataFrame(
        [(name, 1) for name in names], "experiment string, n int"
    )
    overwrite_experiments(df, df.select("experiment"), out)
    overwrite_experiments(
        df.limit(0), df.select("experiment").where("experiment != 'kept'"), out
    )
    assert read_experiments(spark, out, df.schema).collect() == [("kept", 1)]


class RowCountingRollup:
    """Rollup of events and distinct users per key that records each aggregation's input size."""

    def __init__(self, spark, path: str) -> None:
        self.spark, self.folded = spark, []
        self.rollup = Rollup(
            spark, path, StructType.fromDDL(SCHEMA), KEYS, self.fold, ["users"]
        )

    def fold(self, df):
        self.folded.append(df.count())
        return df.groupBy(*KEYS).agg(*sum_columns("n", "users"))

    def merge(self, batch_id: int, events: int, key: str, user: str) -> None:
        batch_df = self.spark.range(0, events, numPartitions=1).selectExpr(
            f"DATE '{DAY}' AS event_date",
            f"bigint({key}) AS key",
            f"bigint({user}) AS member",
        )
        members = batch_df.selectExpr("*", "'users' AS counter")
        self.rollup.merge_batch(
            batch_id, batch_df.selectExpr(*KEYS, "1L AS n"), members
        )

    def of(self, key: int) -> tuple:
        [row] = self.rollup.read().where(f"key = {key}").collect()
        return row.n, row.users


def test_late_row_reaggregates_only_affected_key(spark, out):
    counts = RowCountingRollup(spark, out)
    counts.merge(0, events=5000, key="id % 100", user="id DIV 200")
    initial_member_files = list_data_files(f"{out}_members")
    counts.merge(1, events=1, key="7", user="-1")

    assert (counts.of(7), counts.of(8)) == ((51, 26), (50, 25))
    assert counts.folded[-1] == 3
    assert initial_member_files < list_data_files(f"{out}_members")


def test_compaction_bounds_file_count_across_batches(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(rollup, "MAX_APPENDS", 2)
    counts = RowCountingRollup(spark, out)
    member_file_counts = []
    for batch_id in range(7):
        counts.merge(batch_id, events=2, key="1", user=f"id + {batch_id}")
        member_file_counts.append(len(list_data_files(f"{out}_members")))
    assert counts.of(1) == (14, 8)
    assert member_file_counts == [1, 2, 1, 2, 3, 1, 2]
    assert len({file.parent for file in list_data_files(tmp_path)}) == 6


def test_batches_without_new_members_do_not_trigger_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(rollup, "MAX_APPENDS", 2)
    counts = RowCountingRollup(spark, out)
    member_files = []
    for batch_id in range(3):
        counts.merge(batch_id, events=2, key="1", user="id")
        member_files.append(list_data_files(f"{out}_members"))
    assert counts.of(1) == (6, 2)
    assert member_files[0] == member_files[-1]


@pytest.mark.parametrize(
    "step",
    [(Handover, "leave"), (Handover, "note"), (DatedTable, "append")],
    ids=["staging", "staged", "publishing"],
)
def test_merge_is_idempotent_after_failure_at_any_step(spark, out, monkeypatch, step):
    counts = RowCountingRollup(spark, out)
    counts.merge(0, events=2, key="1", user="id")
    fail_after(monkeypatch, *step)
    with pytest.raises(InjectedFault):
        counts.merge(1, events=3, key="1", user="id")
    for _ in range(2):
        counts.merge(1, events=3, key="1", user="id")
    assert counts.of(1) == (5, 3)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        counts.merge(0, events=2, key="1", user="id")
