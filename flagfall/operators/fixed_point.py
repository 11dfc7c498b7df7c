"""Fixed-point solver for ``value = base + sum(weight * value of source)`` over a graph.

The residual is propagated along the edges with a join and a sum, several steps per checkpoint.
The values are then updated with the linear combination of those steps that minimises the residual
(reduced rank extrapolation), which converges in a fraction of the steps of plain iteration. Only
the inner products of the steps, a few dozen numbers, are collected to the driver.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, literal
from flagfall.operators.sizing import checkpoint_df, create_snapshot

STEPS_PER_PASS = 8
MAX_PASSES = 200

_STEP_COLUMNS = [f"step_{i}" for i in range(STEPS_PER_PASS + 1)]


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str], tolerance: float = 1e-12
) -> DataFrame:
    """Return the keys and ``value`` of every node, solved to within a relative tolerance.

    ``nodes`` has the keys and ``base``. ``edges`` has the target node's keys, the source node's
    keys prefixed with ``source_``, and ``weight``; a source missing from ``nodes`` has value 0.
    Bases and weights must be non-negative, and either every node's incoming weights or every
    node's outgoing weights must sum to less than 1.
    """
    source_keys = [f"source_{key}" for key in keys]
    # A zero-weight self-loop on each node preserves its columns across a step.
    self_loops = nodes.selectExpr(*keys, *keys, "0D", "true")
    edges = checkpoint_df(
        edges.selectExpr(*keys, *source_keys, "weight", "false AS own").union(
            self_loops
        )
    )
    inner_products = {
        f"{a}_{b}": f"sum({a} * {b})"
        for a, b in combinations_with_replacement(_STEP_COLUMNS, 2)
    }

    state = nodes.selectExpr(*keys, "0D AS value", "double(base) AS step_0")
    for _ in range(MAX_PASSES):
        if state.filter(f"abs(step_0) > {literal(tolerance)} * abs(value)").isEmpty():
            return state.select(*keys, "value")
        for prev_step, next_step in zip(_STEP_COLUMNS, _STEP_COLUMNS[1:]):
            passthrough_aggs = {
                name: f"max(if(own, {name}, NULL))"
                for name in state.columns[len(keys) :]
            }
            source_state = state.toDF(*source_keys, *passthrough_aggs).hint(
                "shuffle_hash"
            )
            aggs = {**passthrough_aggs, next_step: f"sum(weight * {prev_step})"}
            state = aggregate(
                edges.join(source_state, source_keys), keys, **aggs
            ).dropna(subset="value")
        snapshot = create_snapshot(state, **inner_products)
        coeffs = [literal(coeff) for coeff in _solve_step_weights(snapshot.figures)]
        delta = " + ".join(
            f"{coeff} * {step}" for coeff, step in zip(coeffs, _STEP_COLUMNS)
        )
        propagated_delta = " + ".join(
            f"{coeff} * {step}" for coeff, step in zip(coeffs, _STEP_COLUMNS[1:])
        )
        state = snapshot.rows.selectExpr(
            *keys,
            f"value + {delta} AS value",
            f"step_0 - ({delta}) + {propagated_delta} AS step_0",
        )
    raise ArithmeticError("The values do not settle; the weights are too large")


def _solve_step_weights(inner_products: dict[str, float]) -> np.ndarray:
    """Solve for the extrapolation coefficient of each step.

    Applying a step subtracts it from the residual and adds the next step.
    """
    gram = np.array(
        [
            [inner_products[f"{min(a, b)}_{max(a, b)}"] for a in _STEP_COLUMNS]
            for b in _STEP_COLUMNS
        ]
    )
    diff_matrix = -np.diff(np.eye(len(_STEP_COLUMNS)), axis=0)
    normal_matrix = diff_matrix @ gram @ diff_matrix.T
    rhs = diff_matrix @ gram[:, -1]
    # Solve for a correction to plain iteration, so ill-conditioned directions default to it.
    scale = np.sqrt(np.abs(normal_matrix.diagonal())) + np.finfo(float).tiny ** 0.25
    correction = (
        np.linalg.lstsq(normal_matrix / np.outer(scale, scale), rhs / scale, 1e-13)[0]
        / scale
    )
    squared_residual = gram[-1, -1] - correction @ rhs
    # Minimisation can stall if the residual must grow before it shrinks; fall back to plain iteration.
    return (
        1 + correction
        if squared_residual < 0.8 * gram[0, 0]
        else np.ones(STEPS_PER_PASS)
    )
