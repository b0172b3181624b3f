"""A live post leaderboard and experiment monitor built on the feed stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.checkpoints import cached, materialize, resolve_output_dir
from feedlens.functions.clock import event_date
from feedlens.functions.measures import ctr, likes, sum_columns, views
from feedlens.operators.activity import feed_per_user, filter_post_events
from feedlens.operators.comparisons import raw_and_linearized_tests
from feedlens.operators.frames import cross_join_values
from feedlens.operators.leaders import top_posts_by_likes
from feedlens.operators.significance import SAMPLE_SIZE_COLUMNS
from feedlens.operators.units import (
    PAIR_KEYS,
    SIDE_KEYS,
    ExperimentPlans,
    to_weighted_cells,
)
from feedlens.plans.defaults import TOP_K
from feedlens.sinks.datasets import (
    create_empty_df,
    read_dataset,
    replace_dataset,
    replace_partitions,
)
from feedlens.sinks.experiments import read_experiments
from feedlens.sinks.handover import Handover
from feedlens.sinks.rollup import Rollup
from feedlens.sources.schemas import EXPERIMENT_PLANS, FEED
from feedlens.sources.tables import read_stream, read_table
from feedlens.streaming.runner import get_checkpoint_path, run_streams

_ARM_USER_DAY_KEYS = ("event_date", "exp_group", "user_id")
_ARM_USER_DAYS_SCHEMA = (
    "event_date date, exp_group int, user_id bigint, views bigint, likes bigint"
)
_POST_BOARD_SCHEMA = "rank int, post_id bigint, views bigint, likes bigint, ctr double, last_time timestamp_ntz"
_EXPERIMENT_BOARD_SCHEMA = """experiment string, n_control bigint, n_treatment bigint,
    control_ctr double, treatment_ctr double, t double, p_value double"""


def stream_top_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = TOP_K,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_top_posts``: the ``k`` most liked posts so far, with exact counts.

    Like counts never decrease, so a post can only enter the leaderboard in a batch that updates it.
    Each batch therefore ranks only its updated posts against the previous leaderboard.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    path = f"{base_dir}/live_top_posts"
    state_store = Handover(spark, get_checkpoint_path(base_dir, "top_posts_board"))
    post_totals = (
        filter_post_events(read_stream(spark, data_dir, FEED))
        .groupBy("post_id")
        .agg(views(), likes(), F.max("time").alias("last_time"))
    )

    def update_leaderboard(updated_posts: DataFrame, batch_id: int) -> None:
        candidates = state_store.added_to(
            top_posts_by_likes(updated_posts, k).drop("rank"), batch_id
        )
        latest_totals = candidates.groupBy("post_id").agg(
            *(F.max(name).alias(name) for name in ("views", "likes", "last_time"))
        )
        leaderboard = top_posts_by_likes(
            latest_totals.select("post_id", "views", "likes", ctr(), "last_time"), k
        )
        replace_dataset(state_store.leave(leaderboard, batch_id), path)

    writer = post_totals.writeStream.outputMode("update").foreachBatch(
        update_leaderboard
    )
    run_streams(spark, {"top_posts": writer}, base_dir, every)
    return read_dataset(spark, path, StructType.fromDDL(_POST_BOARD_SCHEMA))


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_experiments``: arm sizes, pooled CTR and the linearized-likes test.

    The stream stores counts by date, arm and user, independently of the experiment plans. A plan
    can therefore be added or edited at any time and still cover all its events. Tests are rerun
    only for experiments whose plan has changed or whose dates and arms are affected by a batch.
    """

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_ARM_USER_DAY_KEYS).agg(*sum_columns("views", "likes"))

    base_dir = resolve_output_dir(spark, output_dir)
    path = f"{base_dir}/live_experiments"
    schema = StructType.fromDDL(_ARM_USER_DAYS_SCHEMA)
    counts = Rollup(spark, f"{path}_counts", schema, _ARM_USER_DAY_KEYS, sum_counts)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed_per_user(batch_df, event_date(), "exp_group")) as increments:
            counts.merge_batch(batch_id, increments)
            _refresh_experiments(data_dir, counts, increments, path)

    # Select columns up front because Spark cannot prune them across the foreachBatch boundary.
    events = read_stream(spark, data_dir, FEED).select(
        "time", "exp_group", "user_id", "action"
    )
    writer = events.where("exp_group IS NOT NULL").writeStream.foreachBatch(
        process_batch
    )
    run_streams(spark, {"experiments": writer}, base_dir, every)
    _refresh_experiments(data_dir, counts, create_empty_df(spark, schema), path)
    results = read_experiments(
        spark, path, StructType.fromDDL(_EXPERIMENT_BOARD_SCHEMA)
    )
    return results.join(
        read_table(spark, data_dir, EXPERIMENT_PLANS), "experiment", "left_semi"
    )


def _refresh_experiments(
    data_dir: str, counts: Rollup, increments: DataFrame, path: str
) -> None:
    """Run tests for experiments with new or changed plans or data, storing results with plans."""
    spark = counts.spark
    current_plans = read_table(spark, data_dir, EXPERIMENT_PLANS)
    tested_plans = read_experiments(spark, path, EXPERIMENT_PLANS.schema)
    tracked_plans = current_plans.union(
        tested_plans.join(current_plans, "experiment", "left_anti")
    )
    arms = cross_join_values(tracked_plans, "arm", [F.col(name) for name in PAIR_KEYS])
    join_condition = F.expr(
        "arm = exp_group AND event_date BETWEEN start_date AND end_date"
    )
    affected_arms = arms.join(
        increments.select("exp_group", "event_date").distinct(), join_condition, "semi"
    )
    plans_to_test = ExperimentPlans.of(
        current_plans.subtract(tested_plans).union(affected_arms.drop("arm")).distinct()
    )
    if not plans_to_test.count:
        return
    daily_counts = counts.read(
        filter(plans_to_test.period.includes, counts.table.dates())
    )
    user_totals = (
        plans_to_test.fitting(daily_counts)
        .groupBy(*SIDE_KEYS, "user_id")
        .agg(*sum_columns("views", "likes"))
    )
    tests = raw_and_linearized_tests(
        materialize(to_weighted_cells(user_totals, SIDE_KEYS)),
        ["experiment"],
        plans_to_test.count,
    )
    results = tests.withColumnsRenamed({"t_linearized": "t", "p_linearized": "p_value"})
    output_df = plans_to_test.table.drop("plan").join(
        results.drop("t_ctr", "p_ctr"), "experiment", "left"
    )
    replace_partitions(
        output_df.fillna(0, list(SAMPLE_SIZE_COLUMNS)), path, "experiment", small=True
    )
