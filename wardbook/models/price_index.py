"""Hospital price index, adjusted for diagnosis case mix.

Log charges are modelled with two-way fixed effects for facility and diagnosis. Given the facility
effects, the optimal effect of a diagnosis is its mean residual. Substituting it yields a linear
system in the facility effects alone, solved by the conjugate gradient method with two aggregations
per iteration. Each vector is stored as a DataFrame with one row per facility.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, checkpoint, pin

# Floating-point error that each stay can contribute to the sum of residuals.
_NOISE_PER_STAY = 1e-12


def fit_price_index(
    stays: DataFrame, tolerance: float = 5e-4, max_steps: int = 2_000
) -> DataFrame:
    """Return the number of `stays` used and the `price_index`, exp(effect), for each facility.

    Each iteration preconditions the residuals by dividing by the facility's stay count. This keeps
    the stay-weighted mean effect at zero in each connected component of the facility-diagnosis
    graph, without computing the components. The fit converges when the residual L1 norm is within
    `tolerance`. The tolerance is absolute because an error between two large groups connected by a
    single stay appears only in that stay's residual.
    """
    aggregates_df = _aggregate_by_facility_diagnosis(stays)
    shared_diagnoses_df = aggregates_df.filter("weight < 1")
    state = pin(
        aggregates_df.groupBy("facility_id")
        .agg(
            F.sum("stays").alias("stays"),
            F.expr("sum(if(weight < 1, stays, 0)) AS shared_stays"),
            F.expr("sum(if(weight < 1, excess, 0)) AS residual"),
        )
        .selectExpr("*", "0D AS effect", "0D AS direction", "0D AS direction_response")
    )
    previous_norm, previous_alpha = float("inf"), 1.0
    for _ in range(max_steps):
        state = _with_residual_response(state, shared_diagnoses_df)
        norm, curvature, residual_l1, stay_count = (
            state.metrics[name] or 0 for name in ("norm", "curvature", "left", "stays")
        )
        if residual_l1 <= tolerance + _NOISE_PER_STAY * stay_count:
            return state.rows.selectExpr(
                "facility_id", "stays", "exp(effect) AS price_index"
            )
        beta = norm / previous_norm
        alpha = norm / (curvature - beta * norm / previous_alpha)
        state = replace(state, rows=_update_solver_state(state.rows, beta, alpha))
        previous_norm, previous_alpha = norm, alpha
    raise RuntimeError(f"the price index did not converge in {max_steps} steps")


def _aggregate_by_facility_diagnosis(stays: DataFrame) -> DataFrame:
    """Aggregate stays by facility and diagnosis.

    `weight` is the facility's share of the stays with that diagnosis. `excess` is the summed
    deviation of its log charges from the diagnosis mean.
    """
    valid_df = stays.dropna(subset=["facility_id", "primary_diagnosis"]).filter(
        "total_charges > 0"
    )
    aggregates_df = checkpoint(
        valid_df.groupBy("facility_id", fold("primary_diagnosis").alias("key")).agg(
            *alias_columns(stays=F.count("*"), logs=F.sum(F.log("total_charges")))
        )
    )
    diagnosis_totals_df = (
        aggregates_df.groupBy("key")
        .agg(*alias_columns(all_stays=F.sum("stays"), all_logs=F.sum("logs")))
        .withColumn("diagnosis", F.monotonically_increasing_id())
    )
    return checkpoint(
        lookup(aggregates_df, pin(diagnosis_totals_df), "key").selectExpr(
            "facility_id",
            "diagnosis",
            "stays",
            "stays / all_stays AS weight",
            "logs - stays * all_logs / all_stays AS excess",
        )
    )


def _with_residual_response(state: Pinned, aggregates_df: DataFrame) -> Pinned:
    """Add `response`, the system matrix times the preconditioned residual (residual / stays)."""
    mean_residual = "residual / stays"
    preconditioned = replace(
        state, rows=state.rows.selectExpr("facility_id", f"{mean_residual} AS move")
    )
    diagnosis_means = lookup(
        aggregates_df, preconditioned, "facility_id", "inner"
    ).groupBy("diagnosis")
    diagnosis_means = diagnosis_means.agg(F.expr("sum(weight * move) AS mean_move"))
    diagnosis_terms_df = lookup(
        aggregates_df, diagnosis_means, "diagnosis", "inner"
    ).selectExpr("facility_id", "-stays * mean_move AS response")
    facility_terms_df = state.rows.withColumn(
        "response", F.expr(f"shared_stays * {mean_residual}")
    )
    return pin(
        facility_terms_df.unionByName(diagnosis_terms_df, allowMissingColumns=True)
        .groupBy("facility_id")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in facility_terms_df.columns[1:]
            )
        ),
        norm=F.expr(f"sum(residual * {mean_residual})"),
        curvature=F.expr(f"sum(response * {mean_residual})"),
        left=F.expr("sum(abs(residual))"),
        stays=F.sum("stays"),
    )


def _update_solver_state(state_df: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction_updates = {
        "direction": F.expr(f"residual / stays + {beta}D * direction"),
        "direction_response": F.expr(f"response + {beta}D * direction_response"),
    }
    solution_updates = {
        "effect": F.expr(f"effect + {alpha}D * direction"),
        "residual": F.expr(f"residual - {alpha}D * direction_response"),
    }
    return state_df.withColumns(direction_updates).withColumns(solution_updates)
