"""Test that results can be recomputed after executor loss. Turns and lengths are synthetic."""

import random

import pytest

from calltrail.llm.chat import format_windows
from calltrail.llm.packing import pack_chunks
from tests.llm.corpus import create_df


def chat_windows(spark):
    turns = [
        (n % 3, n, ["user", "assistant"][n % 2], "word " * (n % 7)) for n in range(90)
    ]
    turns_df = create_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    return format_windows(turns_df, budget=40, history=10)


def packed_pieces(spark):
    rng = random.Random(30)
    chunks = [(n, 0, rng.randint(1, 64)) for n in range(500)]
    return pack_chunks(
        create_df(spark, chunks, "doc_id long, piece int, length long"), capacity=64
    )


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing the only executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("build", [chat_windows, packed_pieces])
def test_recomputation_after_executor_loss_is_deterministic(spark, scattered, build):
    result_df = build(spark)
    original_rows = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert original_rows and sorted(result_df.collect()) == original_rows
