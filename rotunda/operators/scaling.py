"""Compute the first principal axis of each group's sparse matrix."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.operators.groups import dispatch_by_group_size, apply_per_group
from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import materialize

# Restart Lanczos from the current Ritz vector after this many steps to bound memory use.
STEPS_PER_START = 96
# A group has converged once its relative eigenvector residual is within this tolerance.
RESIDUAL_TOLERANCE = 1e-6


def principal_axis(cells_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each ``member``'s ``coordinate`` on the first principal axis of its group's matrix.

    ``cells_df`` has ``member``, ``item`` and ``value``. Missing cells are 0, and no matrix may be
    all zeros. The coordinates maximize the sum over items of (sum of coordinate * value) squared.
    They are scaled to a mean square of 1 and signed so that the member that sorts first is positive.

    Uses the Lanczos method: within one task for a matrix whose measured size fits, and with joins
    and aggregations for a larger one. Both paths use the same initialization and convergence test.
    """
    steps_per_restart = STEPS_PER_START

    def run_local_lanczos(members, member_idx, item_idx, values, initial_values):
        def multiply_by_gram(vector):
            return np.bincount(
                member_idx,
                values * np.bincount(item_idx, values * vector[member_idx])[item_idx],
            )

        ritz_vector = multiply_by_gram(
            np.bincount(member_idx, initial_values) / np.bincount(member_idx)
        )
        residual = 1.0
        while residual > RESIDUAL_TOLERANCE:
            basis = np.empty((0, len(members)))
            next_vector = ritz_vector
            alphas = []
            betas = []
            while residual > RESIDUAL_TOLERANCE and len(basis) < steps_per_restart:
                basis = np.vstack([basis, next_vector / np.linalg.norm(next_vector)])
                image = multiply_by_gram(basis[-1])
                # Orthogonalize twice so that rounding errors do not cause a loss of orthogonality.
                next_vector = image - basis @ image @ basis
                next_vector -= basis @ next_vector @ basis
                alphas.append(image @ basis[-1])
                ritz_coeffs = np.linalg.eigh(
                    np.diag(alphas) + np.diag(betas, -1)
                ).eigenvectors[:, -1]
                betas.append(np.linalg.norm(next_vector))
                residual = betas[-1] * abs(ritz_coeffs[-1]) / max(alphas)
            ritz_vector = ritz_coeffs @ basis
        scale = np.copysign(np.sqrt(len(members)), ritz_vector[0])
        return {"member": members, "coordinate": ritz_vector * scale}

    result_schema = "member string, coordinate double"
    initial_value = (F.hash("member") / 2**31).alias("scatter")
    return dispatch_by_group_size(
        cells_df.select(*group, "member", "item", "value", initial_value),
        group,
        lambda df: apply_per_group(
            df, group, ["value", "scatter"], run_local_lanczos, result_schema
        ),
        lambda df: _principal_axis_distributed(df, group),
    )


def _principal_axis_distributed(cells_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Run distributed Lanczos, storing ``basis`` entries per member and coefficients per group."""
    member_key = [*group, "member"]
    image = F.col("image")
    current_vector = F.element_at("basis", -1)
    previous_vector = F.coalesce(F.try_element_at("basis", F.lit(-2)), F.lit(0.0))

    terms = F.zip_with("basis", "mix", lambda entry, weight: entry * weight)
    ritz_vector = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    initial_basis = F.array("scatter").alias("basis")
    initial_df = _multiply_by_gram(
        cells_df, cells_df.select(*member_key, initial_basis).distinct(), group
    )
    vectors_df = _rescale_by_group(initial_df, group, image, F.sqrt(F.sum(image**2)))
    vectors_df = vectors_df.select(*member_key, F.array("coordinate").alias("basis"))
    empty_steps = (
        F.array().cast("array<struct<alpha: double, beta: double>>").alias("steps")
    )
    active_groups_df = initial_df.select(*group, empty_steps).distinct()
    converged_dfs = []

    for step in count(1):
        step_df = _multiply_by_gram(cells_df, vectors_df, group)
        alpha = F.sum(image * current_vector)
        previous_beta = F.sum(image * previous_vector)
        beta = F.sqrt(
            F.greatest(F.sum(image**2) - alpha**2 - previous_beta**2, F.lit(0))
        )
        coefficients_df = step_df.groupBy(*group).agg(
            alpha.alias("alpha"), beta.alias("beta"), previous_beta.alias("back")
        )
        state_df = materialize(
            _with_ritz_vector(coefficients_df.join(active_groups_df, list(group)))
        )
        step_df = skew_join(step_df, state_df, group)
        if not state_df.where("is_done").isEmpty():
            converged_dfs.append(step_df.where("is_done"))
        next_vector = (
            image - F.col("alpha") * current_vector - F.col("back") * previous_vector
        ) / F.col("beta")
        unconverged_df = step_df.where(~F.col("is_done"))
        vectors_df = unconverged_df.select(
            *member_key, F.array_append("basis", next_vector).alias("basis")
        )
        active_groups_df = state_df.where(~F.col("is_done")).select(*group, "steps")
        if active_groups_df.isEmpty():
            break
        if step % STEPS_PER_START == 0:
            vectors_df = _rescale_by_group(
                unconverged_df, group, ritz_vector, F.sqrt(F.sum(ritz_vector**2))
            )
            vectors_df = vectors_df.select(
                *member_key, F.array("coordinate").alias("basis")
            )
            active_groups_df = active_groups_df.select(*group, empty_steps)

    sign = F.when(F.min_by(ritz_vector, "member") < 0, -1).otherwise(1)
    return _rescale_by_group(
        reduce(DataFrame.union, converged_dfs),
        group,
        ritz_vector,
        sign * F.sqrt(F.avg(ritz_vector**2)),
    )


def _multiply_by_gram(
    cells_df: DataFrame, vectors_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add ``image``: the latest basis vector multiplied by the matrix and then by its transpose."""
    member_key = [*group, "member"]
    item_key = [*group, "item"]
    current_vector_df = vectors_df.select(
        *member_key, F.element_at("basis", -1).alias("factor")
    )
    dot_product = F.sum(F.col("value") * F.col("factor"))
    loadings_df = (
        skew_join(cells_df, current_vector_df, member_key)
        .groupBy(*item_key)
        .agg(dot_product.alias("factor"))
    )
    images_df = (
        skew_join(cells_df, loadings_df, item_key)
        .groupBy(*member_key)
        .agg(dot_product.alias("image"))
    )
    return materialize(images_df.join(vectors_df, member_key))


def _with_ritz_vector(coefficients_df: DataFrame) -> DataFrame:
    """Record a Lanczos step and add the Ritz coefficients (``mix``) and a convergence flag."""

    @F.pandas_udf("array<double>")
    def top_eigenvector(diagonals: pd.Series, subdiagonals: pd.Series) -> pd.Series:
        matrices = (
            np.diag(a) + np.diag(b[:-1], -1) for a, b in zip(diagonals, subdiagonals)
        )
        return pd.Series(
            [np.linalg.eigh(matrix).eigenvectors[:, -1] for matrix in matrices]
        )

    steps_df = coefficients_df.withColumn(
        "steps", F.array_append("steps", F.struct("alpha", "beta"))
    )
    ritz_df = steps_df.withColumn("mix", top_eigenvector("steps.alpha", "steps.beta"))
    residual = (
        F.col("beta") * F.abs(F.element_at("mix", -1)) / F.array_max("steps.alpha")
    )
    return ritz_df.withColumn("is_done", residual <= RESIDUAL_TOLERANCE)


def _rescale_by_group(
    df: DataFrame, group: Sequence[str], value: Column, scale: Column
) -> DataFrame:
    """Divide each member's ``value`` by ``scale``, an aggregate expression over its group."""
    with_scale_df = skew_join(df, df.groupBy(*group).agg(scale.alias("scale")), group)
    return with_scale_df.select(
        *group, "member", (value / F.col("scale")).alias("coordinate")
    )
