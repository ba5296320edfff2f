"""Hitting probabilities: the probability that a Markov chain reaches a target state before terminating."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.reuse import stored

GROUP_STATES = 128


def solve_absorbing_chain(
    transition_probs: np.ndarray, exit_probs: np.ndarray
) -> np.ndarray:
    """Compute each state's absorption probabilities in a small chain from its one-step probabilities."""
    absorption_probs = np.linalg.solve(
        np.eye(len(transition_probs)) - transition_probs, exit_probs
    )
    # The solver can leave floating-point error for unreachable outcomes, so set those probabilities to exactly 0.
    sources, destinations = np.nonzero(transition_probs)
    reachable, reachable_count = exit_probs > 0, 0
    while reachable.sum() > reachable_count:
        reachable_count = reachable.sum()
        np.logical_or.at(reachable, sources, reachable[destinations])
    return np.where(reachable, absorption_probs.clip(0, 1), 0.0)


def hitting_probabilities(
    counts: DataFrame, target: str, max_group_size: int = GROUP_STATES
) -> DataFrame:
    """Compute each non-target ``state``'s hitting probability (``chance``) from ``(state, next_state, moves)`` counts.

    A null ``next_state`` terminates the walk. States are eliminated until none remain, by redirecting each transition
    into an eliminated state to that state's exits. Probabilities are then recovered by back substitution. There is no
    convergence tolerance, so a cycle traversed a million times costs no more than any other, and zeros stay exact.

    Each iteration eliminates, in parallel, groups of states with no transitions between groups. Low-degree states go
    first, which keeps the chain sparse and defers hubs until their neighbours are eliminated. Each task handles one
    group of at most roughly ``max_group_size`` states.
    """
    edges = stored(
        _sum_transition_weights(
            counts.where(F.col("state") != target).withColumn(
                "weight", F.col("moves").cast("double")
            )
        )
    )
    exits_by_iteration = []
    while not exits_by_iteration or not edges.isEmpty():
        exits = stored(
            _exit_probabilities(
                edges, _select_independent_groups(edges, target, max_group_size)
            )
        )
        exits_by_iteration.append(exits)
        edges = stored(_eliminate_states(edges, exits))

    solved = []
    for exits in reversed(exits_by_iteration):
        next_state_prob = F.lit(0.0)
        if solved:
            exits = join_lookup(
                exits,
                union_by_name(solved).toDF("next_state", "chance"),
                ["next_state"],
                "left",
            )
            next_state_prob = F.zeroifnull("chance")
        hit_prob = F.sum(
            F.col("weight")
            * F.when(F.col("next_state") == target, 1.0).otherwise(next_state_prob)
        )
        solved.append(
            stored(
                exits.groupBy("state").agg(
                    F.least(hit_prob, F.lit(1.0)).alias("chance")
                )
            )
        )
    return union_by_name(solved)


def _sum_transition_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("state", "next_state").agg(F.sum("weight").alias("weight"))


def _select_independent_groups(
    edges: DataFrame, target: str, max_group_size: int
) -> DataFrame:
    """Select the states to eliminate next, as ``(state, group)`` rows.

    Each state picks the lowest-degree state among itself and its neighbours as its group leader, unless its own degree
    is more than twice the leader's. It is then excluded if a neighbour picked a lower-ranked leader. The lowest-ranked
    state overall is never excluded, so every iteration makes progress.
    """
    neighbour = F.when(F.col("next_state") != target, F.col("next_state")).otherwise(
        F.col("state")
    )
    pairs = [
        (F.col("state"), F.col("state")),
        (F.col("state"), neighbour),
        (neighbour, F.col("state")),
    ]
    adjacency = edges.select(
        F.inline(
            F.array(*[F.struct(a.alias("state"), b.alias("other")) for a, b in pairs])
        )
    ).distinct()

    def min_over_neighbours(values: DataFrame) -> DataFrame:
        """Return each state's ``own`` value and the minimum (``lowest``) over itself and its neighbours."""
        own_value = F.min(
            F.when(F.col("state") == F.col("other"), F.col("value"))
        ).alias("own")
        neighbour_values = join_lookup(
            adjacency, values.toDF("other", "value"), ["other"]
        )
        return neighbour_values.groupBy("state").agg(
            own_value, F.min("value").alias("lowest")
        )

    # The hash depends on the neighbours, so a long chain is split at different points in each iteration.
    tiebreaker = F.xxhash64("state", F.bit_xor(F.xxhash64("other")))
    ranks = adjacency.groupBy("state").agg(
        F.struct(F.count("*").alias("degree"), tiebreaker.alias("lot"), "state")
    )
    fits_group = F.pmod("own.lot", "lowest.degree") < max_group_size
    is_candidate = (F.col("own") == F.col("lowest")) | (
        F.col("own.degree") <= 2 * F.col("lowest.degree")
    ) & fits_group
    leaders = min_over_neighbours(
        min_over_neighbours(ranks).where(is_candidate).select("state", "lowest")
    )
    return leaders.where(F.col("own") == F.col("lowest")).select(
        "state", F.col("own.state").alias("group")
    )


def _exit_probabilities(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute, for each grouped state, the probability (``weight``) of first exiting its group to ``next_state``."""

    # A nested function is serialized with the task, so executors don't need this package installed.
    def solve_group_exits(group: pd.DataFrame) -> pd.DataFrame:
        rows, group_states = pd.factorize(group["state"])
        cols, states = pd.factorize(np.concatenate([group_states, group["next_state"]]))
        # Null (termination) is factorized to -1, which indexes the last column.
        weights = np.zeros((len(group_states), len(states) + 1))
        states = np.append(states, None)
        weights[rows, cols[len(group_states) :]] = group["weight"]
        # Grassmann-Taksar-Heyman (GTH) elimination never subtracts, so it loses no precision to cancellation.
        for pivot, pivot_row in enumerate(weights):
            pivot_row[pivot] = 0
            pivot_row[-1] += not pivot_row.any()
            pivot_row /= pivot_row.sum()
            weights += np.outer(weights[:, pivot], pivot_row)
            weights[:, pivot] = 0
        rows, cols = np.nonzero(weights)
        return pd.DataFrame(
            {
                "state": states[rows],
                "next_state": states[cols],
                "weight": weights[rows, cols],
            }
        )

    grouped = join_lookup(edges, groups, ["state"]).groupBy("group")
    return grouped.applyInPandas(
        solve_group_exits, "state string, next_state string, weight double"
    )


def _eliminate_states(edges: DataFrame, exits: DataFrame) -> DataFrame:
    """Remove the eliminated states and redirect their incoming transitions to their exits."""
    remaining = join_lookup(
        edges, exits.select("state").distinct(), ["state"], "left_anti"
    )
    # Repartition because densely connected states cause join fan-out that Spark can't predict when sizing tasks.
    remaining = remaining.repartition(
        edges.sparkSession.sparkContext.defaultParallelism, "state", "next_state"
    )
    joined = remaining.join(
        exits.toDF("next_state", "beyond", "share"), "next_state", "left"
    )
    next_state = F.when(F.col("share").isNull(), F.col("next_state")).otherwise(
        F.col("beyond")
    )
    weight = F.col("weight") * F.coalesce("share", F.lit(1))
    return _sum_transition_weights(
        joined.withColumns({"next_state": next_state, "weight": weight})
    )
