"""Forecast of a body's remaining time in the shop and its exit probability, per station.

The pass log is aggregated into station-to-station transitions, which are treated as a Markov
chain and iterated for a fixed number of steps. The chain includes rework loops.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.analytics.flow import station_transitions
from paintflow.session import get_setting
from paintflow.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 5


def transitions(passes: DataFrame) -> DataFrame:
    """Return the move count and total seconds for each pair of stations.

    A station where any body was last seen also gets a row with a null destination and zero moves.
    """
    pairs = station_transitions(passes).groupBy("from_station", "to_station")
    return pairs.agg(
        F.count("to_station").alias("moves"), F.sum("seconds").alias("seconds")
    )


def forecast_time_to_exit(
    passes: DataFrame, steps: int = 50, exit_station: str = rules.EXIT_STATION
) -> DataFrame:
    """Return each station's expected seconds and exit probability over the next ``steps`` moves.

    A plant has few stations, so the chain is usually small enough to iterate in a single task.
    Chains with more than ``spark.paintflow.maxLocalTransitions`` rows use distributed joins.
    """
    chain = materialize(transitions(passes))
    is_small = chain.count() <= get_setting(
        passes.sparkSession, "spark.paintflow.maxLocalTransitions"
    )
    forecast = (_propagate_in_single_task if is_small else _propagate_with_joins)(
        chain, steps, exit_station
    )
    return forecast.toDF(
        "rw_station_id", "move_count", "remaining_seconds", "exit_probability"
    )


def _propagate_in_single_task(
    chain: DataFrame, steps: int, exit_station: str
) -> DataFrame:
    def propagate(pdf: pd.DataFrame) -> pd.DataFrame:
        stations = pd.Index(pdf["from_station"].unique())
        pdf = pdf.dropna().sort_values(["from_station", "to_station"])
        origin_idx, target_idx = (
            stations.get_indexer(pdf[name]) for name in ("from_station", "to_station")
        )
        counts = pdf["moves"].to_numpy()
        seconds = pdf["seconds"].to_numpy()

        def sum_by_origin(values: np.ndarray) -> np.ndarray:
            return np.bincount(origin_idx, values, len(stations))

        is_exit = stations == exit_station
        outgoing = sum_by_origin(counts).astype(np.int64)
        weight = np.where(is_exit, 0.0, 1 / np.maximum(outgoing, 1))
        remaining = np.zeros(len(stations))
        exit_prob = is_exit.astype(float)
        for _ in range(steps):
            remaining = weight * sum_by_origin(seconds + counts * remaining[target_idx])
            exit_prob = is_exit + weight * sum_by_origin(counts * exit_prob[target_idx])
        return pd.DataFrame(
            {
                "station": stations,
                "outgoing": outgoing,
                "remaining": remaining,
                "chance": exit_prob,
            }
        )

    schema = "station string, outgoing bigint, remaining double, chance double"
    return chain.groupBy().applyInPandas(propagate, schema)


def _propagate_with_joins(chain: DataFrame, steps: int, exit_station: str) -> DataFrame:
    is_exit = F.col("from_station") == exit_station
    move_count = F.col("moves")

    def average_per_move(total: Column) -> Column:
        return F.coalesce(F.try_divide(F.sum(total), F.sum(move_count)), F.lit(0.0))

    def aggregate_state(df: DataFrame, seconds: Column, exits: Column) -> DataFrame:
        return df.groupBy("from_station").agg(
            F.sum(move_count).alias("outgoing"),
            F.when(is_exit, 0.0)
            .otherwise(average_per_move(seconds))
            .alias("remaining"),
            F.when(is_exit, 1.0).otherwise(average_per_move(exits)).alias("chance"),
        )

    state = aggregate_state(chain, F.lit(0.0), F.lit(0.0))
    for step in range(1, steps + 1):
        destinations = state.withColumnRenamed("from_station", "to_station")
        state = aggregate_state(
            chain.join(destinations, "to_station", "left"),
            F.col("seconds") + move_count * F.col("remaining"),
            move_count * F.col("chance"),
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
    return state
