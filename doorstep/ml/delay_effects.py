"""Estimate the separate effects of seller and destination state on delivery time.

The two are confounded: a seller who ships far looks slow, and a state served by slow sellers looks
remote. Fitting `days = mean + seller effect + state effect` by ridge regression separates them.

Given the state effects, each seller effect has a closed form. Substituting it leaves a linear
system in the state effects alone, which conjugate gradient solves in about a dozen passes over the
(seller, state) aggregates. The solver is matrix-free, and the effects stay in DataFrames throughout.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from doorstep.operators.joins import broadcast_if_small, skew_safe_join
from doorstep.session import materialize

PENALTY = 20.0
"""L2 regularization strength, equivalent to adding this many orders with zero effect."""

TOLERANCE_DAYS = 1e-8
"""Convergence tolerance: the maximum distance of the state effects from the exact solution."""

MAX_ITERATIONS = 1_000


def seller_state_delay_effects(
    documents: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Return `orders` and `adjusted_days` (mean plus effect) for each seller and customer state."""
    # Wrap the state in a struct to make the join key null-safe.
    destination = struct("customer.state").alias("to")
    pair_stats = materialize(
        documents.groupBy(col("seller.id").alias("seller"), destination)
        .agg(count("*").alias("orders"), F.sum("delivery.actual_days").alias("days"))
        .withColumns(
            {
                "seller_weight": F.sum("orders").over(_seller_window()) + penalty,
                "seller_days": F.sum("days").over(_seller_window()),
            }
        )
    )
    mean, state_count = pair_stats.selectExpr(
        "sum(days) / sum(orders)", "count(DISTINCT to)"
    ).first()
    mean = mean or 0.0
    pair_stats = pair_stats.withColumns(
        {
            "excess": col("days") - mean * col("orders"),
            "seller_excess": col("seller_days")
            - mean * (col("seller_weight") - penalty),
            "pull": col("orders") / col("seller_weight"),
        }
    )
    # Partition by seller so iterations don't reshuffle. Lost partitions are rebuilt from the checkpoint.
    by_seller = (
        pair_stats.repartition("seller").sortWithinPartitions("seller").persist()
    )
    try:
        states = _solve_state_effects(by_seller, state_count, penalty)
    finally:
        by_seller.unpersist()
    state_effects = broadcast_if_small(states.select("to", "effect"), state_count)
    sellers = (
        skew_safe_join(pair_stats, state_effects, "to")
        .groupBy("seller")
        .agg(
            F.sum("orders").alias("orders"),
            expr("sum((excess - orders * effect) / seller_weight) AS effect"),
        )
    )
    return (
        sellers.selectExpr("'seller' AS kind", "seller AS member", "orders", "effect")
        .unionByName(
            states.selectExpr(
                "'state' AS kind", "to.state AS member", "orders", "effect"
            )
        )
        .select(
            "kind", "member", "orders", (mean + col("effect")).alias("adjusted_days")
        )
    )


def _solve_state_effects(
    pair_stats: DataFrame, state_count: int, penalty: float
) -> DataFrame:
    """Solve by conjugate gradient, preconditioned by each state's `weight` (orders plus penalty)."""
    states = materialize(
        pair_stats.groupBy("to")
        .agg(
            F.sum("orders").alias("orders"),
            expr("sum(excess - pull * seller_excess) AS residual"),
        )
        .withColumns({"weight": col("orders") + penalty, "effect": lit(0.0)})
        .withColumn("direction", col("residual") / col("weight"))
    )
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    for _ in range(MAX_ITERATIONS):
        states = materialize(_with_matvec_product(states, pair_stats, state_count))
        residual_norm, rho, curvature, cross_term, quadratic_term = states.selectExpr(
            "sqrt(sum(residual * residual))",
            "sum(residual * residual / weight)",
            "sum(direction * image)",
            "sum(residual * image / weight)",
            "sum(image * image / weight)",
        ).first()
        # No eigenvalue of the system is below the penalty, so this bounds the remaining error.
        if (residual_norm or 0.0) / penalty <= TOLERANCE_DAYS:
            return states
        alpha = rho / curvature
        beta = (
            max(rho - 2 * alpha * cross_term + alpha * alpha * quadratic_term, 0.0)
            / rho
        )
        states = states.withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual / col("weight") + beta * direction)
    raise ArithmeticError(
        f"The delay effects did not converge in {MAX_ITERATIONS} steps."
    )


def _with_matvec_product(
    states: DataFrame, pair_stats: DataFrame, state_count: int
) -> DataFrame:
    """Set `image` to the product of the system matrix and `direction`."""
    directions = broadcast_if_small(states.select("to", "direction"), state_count)
    seller_total = F.sum(col("orders") * col("direction")).over(_seller_window())
    corrections = (
        skew_safe_join(pair_stats, directions, "to")
        .withColumn("absorbed", col("pull") * seller_total)
        .groupBy("to")
        .agg(F.sum("absorbed").alias("absorbed"))
    )
    matvec = expr("weight * direction - absorbed")
    return states.join(corrections, "to").withColumn("image", matvec).drop("absorbed")


def _seller_window() -> WindowSpec:
    """Return a per-seller window. Each partition has one row per state, whatever its order count."""
    return Window.partitionBy("seller")
