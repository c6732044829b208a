"""Estimate each lesson's quiz difficulty, controlling for student ability.

The model is `score = mean + student effect + lesson effect`, fitted by ridge regression. Given
the lesson effects, each student's effect has a closed form. Substituting it leaves one linear
system `A x = b` in the lesson effects alone:

    A = diag(attempts + penalty) - sum over students of  w w'
    w = the student's attempts per lesson / sqrt(the student's total attempts + penalty)
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from opsflow.operators.keyed import skew_aware_join
from opsflow.storage import materialize, materialize_with_metrics

L2_PENALTY = 5.0

# Relative residual tolerance. The solver raises if it does not converge within the iteration limit.
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000


def estimate_lesson_difficulty(
    lessons_df: DataFrame, penalty: float = L2_PENALTY, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each lesson's `attempts` and the `expected_score` for a student of average ability."""
    grouped_scores = lessons_df.filter("score BETWEEN 0 AND 1").groupBy(
        "student_id", "lesson_key"
    )
    student_lessons_df = materialize(
        grouped_scores.agg(
            count("*").alias("n"), F.sum("score").cast("double").alias("total")
        ),
        "cells",
    )
    global_mean = student_lessons_df.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    student_lessons_df = materialize(
        _eliminate_student_effects(student_lessons_df, global_mean, penalty), "cells"
    )
    system_df = student_lessons_df.groupBy("lesson_key").agg(
        F.sum("n").alias("attempts"), F.sum("b").alias("b")
    )
    effects_df = _solve_conjugate_gradient(
        student_lessons_df,
        system_df.withColumn("diagonal", col("attempts") + penalty),
        max_steps,
    )
    return effects_df.select(
        "lesson_key", "attempts", (global_mean + col("x")).alias("expected_score")
    )


def _eliminate_student_effects(
    student_lessons_df: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Compute each (student, lesson) pair's contribution to `w` and `b`."""
    student_lessons_df = student_lessons_df.withColumn(
        "excess", col("total") - global_mean * col("n")
    )
    student_totals_df = student_lessons_df.groupBy("student_id").agg(
        (F.sum("n") + penalty).alias("weight"), F.sum("excess").alias("own_excess")
    )
    return skew_aware_join(
        student_lessons_df, student_totals_df, "student_id", "inner"
    ).selectExpr(
        "student_id",
        "lesson_key",
        "n",
        "n / sqrt(weight) AS w",
        "excess - n * own_excess / weight AS b",
    )


def _solve_conjugate_gradient(
    student_lessons_df: DataFrame, system_df: DataFrame, max_steps: int
) -> DataFrame:
    """Solve `A x = b` by Jacobi-preconditioned conjugate gradient, materializing once per iteration.

    Each vector is a column of the per-lesson DataFrame: solution x, residual r and search direction p.
    """
    x, r, p, product, diagonal = map(col, ("x", "r", "p", "product", "diagonal"))
    terms = [
        r * r / diagonal,
        p * product,
        r * product / diagonal,
        product * product / diagonal,
    ]
    dot_products = [coalesce(F.sum(term), lit(0.0)) for term in terms]
    state_df = system_df.selectExpr("*", "0d AS x", "b AS r", "b / diagonal AS p")
    threshold = None
    for _ in range(max_steps):
        materialized_df, metrics = materialize_with_metrics(
            _with_matrix_vector_product(student_lessons_df, state_df),
            "gradient",
            *dot_products,
        )
        error, curvature, cross_term, quadratic_term = metrics
        threshold = threshold or error * TOLERANCE**2
        if error <= threshold:
            return materialized_df
        step_size = error / curvature
        next_error = error - 2 * step_size * cross_term + step_size**2 * quadratic_term
        next_r = r - step_size * product
        updates = {
            "x": x + step_size * p,
            "r": next_r,
            "p": next_r / diagonal + next_error / error * p,
        }
        state_df = materialized_df.withColumns(updates).drop("product")
    raise ArithmeticError(
        f"the lesson effects have not converged after {max_steps} steps"
    )


def _with_matrix_vector_product(
    student_lessons_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Add `A p` as the `product` column without explicitly constructing A."""
    directions_df = student_lessons_df.join(
        state_df.select("lesson_key", "p"), "lesson_key"
    )
    student_sums_df = directions_df.groupBy("student_id").agg(
        expr("sum(w * p) AS share")
    )
    joined_df = skew_aware_join(
        student_lessons_df, student_sums_df, "student_id", "inner"
    )
    lesson_sums_df = joined_df.groupBy("lesson_key").agg(
        expr("sum(w * share) AS shared")
    )
    product = expr("diagonal * p - shared")
    return (
        state_df.join(lesson_sums_df, "lesson_key")
        .withColumn("product", product)
        .drop("shared")
    )
