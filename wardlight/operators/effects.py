"""Ridge regression on two crossed factors, with every coefficient kept in a DataFrame.

MLlib holds a model's coefficients in one vector, which fails when factor cardinality grows with the data. Here
the second factor is eliminated algebraically, and the first is solved by conjugate gradients with a
diagonal preconditioner, in the form that needs one reduction per iteration (Chronopoulos and Gear, 1989).
The iterations only involve levels of the second factor that occur with several levels of the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import join_lookup, salted_join
from wardlight.operators.skew import find_hot_keys
from wardlight.scratch import Stored, materialize, release, store

_MAX_ITERATIONS = 1000


def fit_crossed_effects(
    observations: DataFrame, penalty: float, tolerance: float = 2e-3
) -> tuple[DataFrame, DataFrame]:
    """Minimise sum((y - first effect - second effect)^2) + penalty * sum(effect^2).

    `observations` has three columns: the two levels and y. Returns (level, cases, effect) for each
    factor, with every effect within `tolerance` of its value at the minimum.
    """
    cases = F.col("cases")
    total = F.col("total")
    weight = F.col("second_weight")
    cells = materialize(
        observations.toDF("first", "second", "y")
        .groupBy("first", "second")
        .agg(F.count("*").alias("cases"), F.sum("y").alias("total"))
    )
    second_stats = cells.groupBy("second").agg(
        (F.sum(cases) + float(penalty)).alias("second_weight"),
        F.sum(total).alias("second_total"),
        (F.count("*") > 1).alias("shared"),
    )
    weighted_cells = store(
        join_lookup(cells, second_stats, ["second"]).withColumn("share", cases / weight)
    )
    share = F.col("share")
    equations = weighted_cells.frame.groupBy("first").agg(
        F.sum(cases).alias("first_cases"),
        F.sum(total - share * F.col("second_total")).alias("residual"),
        (F.sum(cases * (1 - share)) + penalty).alias("diagonal"),
        (
            F.sum(F.when(F.col("shared"), cases).otherwise(cases * (1 - share)))
            + penalty
        ).alias("own_weight"),
        ((F.sum(share) + 1) * penalty).alias("row_sum"),
    )

    first_effects = _solve(materialize(equations), weighted_cells, tolerance)
    second_effects = (
        join_lookup(cells, first_effects.select("first", "effect"), ["first"])
        .groupBy(F.col("second").alias("level"))
        .agg(
            F.sum(cases).alias("cases"),
            (F.sum(total - cases * F.col("effect")) / (F.sum(cases) + penalty)).alias(
                "effect"
            ),
        )
    )
    return (
        first_effects.select("first", "first_cases", "effect").toDF(
            "level", "cases", "effect"
        ),
        second_effects,
    )


def _solve(equations: DataFrame, weighted_cells: Stored, tolerance: float) -> DataFrame:
    """Solve by preconditioned conjugate gradients. The matrix is diagonally dominant with no positive
    off-diagonal entries, so max(|residual| / row sum) bounds the error of every effect.
    """
    shared_cells = weighted_cells.frame.filter("shared").select(
        "first", "second", "cases", "share"
    )
    first_hot_keys = find_hot_keys(weighted_cells, ["first"])
    second_hot_keys = find_hot_keys(weighted_cells, ["second"])
    residual = F.col("residual")
    precond_residual = F.col("guess")
    matvec = F.col("guess_image")

    def compute_matvec(state: DataFrame) -> Stored:
        state = state.withColumn("guess", residual / F.col("diagonal"))
        second_sums = salted_join(
            shared_cells, state.select("first", "guess"), ["first"], first_hot_keys
        )
        second_sums = second_sums.groupBy("second").agg(
            F.sum(F.col("cases") * precond_residual).alias("load")
        )
        cross_terms = salted_join(
            shared_cells, second_sums, ["second"], second_hot_keys
        )
        cross_terms = cross_terms.groupBy("first").agg(
            F.sum(F.col("share") * F.col("load")).alias("pull")
        )
        return store(
            state.join(cross_terms, "first", "left")
            .withColumn(
                "guess_image",
                F.col("own_weight") * precond_residual - F.coalesce("pull", F.lit(0.0)),
            )
            .drop("pull"),
            energy=F.sum(residual * precond_residual),
            curvature=F.sum(matvec * precond_residual),
            error=F.max(F.abs(residual) / F.col("row_sum")),
        )

    state = equations.withColumns(
        {name: F.lit(0.0) for name in ("effect", "direction", "direction_image")}
    )
    checkpoint = compute_matvec(state)
    prev_residual_dot = float("inf")
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        if not checkpoint.rows or checkpoint.metrics["error"] <= tolerance:
            return checkpoint.frame
        residual_dot = checkpoint.metrics["energy"]
        beta = residual_dot / prev_residual_dot
        step_size = residual_dot / (
            checkpoint.metrics["curvature"] - beta * residual_dot / step_size
        )
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = checkpoint.frame.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        )
        prev_checkpoint = checkpoint
        checkpoint = compute_matvec(state)
        prev_residual_dot = residual_dot
        release(prev_checkpoint)
    raise RuntimeError(f"The effects did not settle within {_MAX_ITERATIONS} steps.")
