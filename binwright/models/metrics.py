"""Regression metrics for predicted versus observed improvement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import alias_columns


def r_squared(prediction_col: str) -> Column:
    """Return an aggregate expression for the R-squared of a prediction column; null if the labels are constant."""
    total_sum_squares = F.var_pop("improvement") * F.count("improvement")
    return F.when(
        total_sum_squares >= 1e-12,
        1
        - F.sum((F.col(prediction_col) - F.col("improvement")) ** 2)
        / total_sum_squares,
    )


def regression_metrics() -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` aggregate expressions for the ``prediction`` column."""
    error = F.col("prediction") - F.col("improvement")
    return alias_columns(
        {
            "mae": F.avg(F.abs(error)),
            "rmse": F.sqrt(F.avg(error**2)),
            "r2": r_squared("prediction"),
        }
    )


def evaluate_by_bin(predictions: DataFrame) -> DataFrame:
    """Compute regression metrics per bin, plus an overall row with ``bin_name`` set to ``*``."""
    grain = F.when(F.grouping("bin_name") == 1, "all").otherwise("bin")
    return (
        predictions.rollup("bin_name")
        .agg(
            grain.alias("grain"), F.count("*").alias("run_count"), *regression_metrics()
        )
        .withColumn(
            "bin_name",
            F.when(F.col("grain") == "all", "*").otherwise(F.col("bin_name")),
        )
        .select("grain", "bin_name", "run_count", "mae", "rmse", "r2")
    )
