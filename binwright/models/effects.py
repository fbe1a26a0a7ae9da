"""Additive model of improvement: global mean + seed effect + bin effect.

The effects minimize squared error plus a ridge penalty. There is one coefficient per seed and per bin,
too many to fit on one machine, so they are stored in DataFrames and fitted by alternating least
squares. Each step is one join and one aggregation over the seed-bin pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.models.split import Split
from binwright.plans.skew import lookup_join
from binwright.plans.staging import release_staged, stage_with_metrics
from binwright.schema import NAME_COLUMNS

PENALTY = 3.0
TOLERANCE = 8e-5
# Over-relaxation by this factor roughly halves the iteration count; any factor below 2 converges.
OVER_RELAXATION = 1.4


@dataclass(frozen=True)
class Effects:
    """A fitted model: the global ``mean`` and ``effect`` lookup tables for ``seed`` and ``bin_name``."""

    mean: float
    tables: dict[str, DataFrame]

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add a ``prediction`` column based on ``seed`` and ``bin_name``. Unseen keys get an effect of zero."""
        joined = dataset
        for key, table in self.tables.items():
            joined = lookup_join(
                joined, table.select(key, F.col("effect").alias(f"_{key}")), [key]
            )
        prediction = self.mean + F.zeroifnull("_seed") + F.zeroifnull("_bin_name")
        return joined.select(*dataset.columns, prediction.alias("prediction"))


def fit_effects(
    pairs: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> Effects:
    """Fit seed and bin effects to pairs with ``improvement`` and ``weight`` columns.

    Stops when every effect is within ``tolerance`` of its optimum with all other effects held fixed.
    """
    mean = pairs.agg(_weighted_mean()).first()[0] or 0.0
    tables: dict[str, DataFrame] = {}
    residuals: dict[str, float] = {}
    active_key, fixed_key = NAME_COLUMNS
    while True:
        if fixed_key in tables:
            other_effects = tables[fixed_key].select(
                fixed_key, F.col("effect").alias("partner"), "pairs"
            )
            terms = lookup_join(pairs, other_effects, [fixed_key], rows="pairs")
        else:
            terms = pairs.withColumn("partner", F.lit(0.0))
        updated = _update_effects(
            terms, active_key, tables.get(active_key), mean, penalty
        )
        staged, (old_residual, new_residual) = stage_with_metrics(
            updated, _max_residual("previous"), _max_residual("effect")
        )
        if active_key in tables:
            if max(old_residual, residuals[fixed_key]) <= tolerance:
                return Effects(mean, tables)
            release_staged(tables[active_key])
        tables[active_key], residuals[active_key] = staged, new_residual
        active_key, fixed_key = fixed_key, active_key


def compute_adjusted_effects(
    pair_statistics: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Return the fitted effect and unadjusted mean improvement of each seed and bin, weighting all runs equally."""
    pairs = pair_statistics.selectExpr(
        *NAME_COLUMNS,
        "seedbin_avg_improvement AS improvement",
        "seedbin_count AS weight",
    )
    tables = fit_effects(pairs, penalty).tables
    seeds, bins = (
        tables[key].select(
            F.lit(kind), key, "total_weight", "avg_improvement", "effect"
        )
        for kind, key in (("seed", "seed"), ("bin", "bin_name"))
    )
    return seeds.union(bins).toDF(
        "node_kind", "node_name", "run_count", "avg_improvement", "effect"
    )


def predict_unseen_pairs(
    pair_statistics: DataFrame,
    penalty: float = 1.0,
    tolerance: float = 3e-3,
    split: Split = Split(),
) -> DataFrame:
    """Predict improvement for every pair, excluding the ``is_test`` holdout (20% by default) from the fit.

    The tolerance is loose because it only needs to be small relative to the prediction error.
    """
    observed_exprs = (
        "seedbin_count AS run_count",
        "seedbin_avg_improvement AS improvement",
    )
    pairs = split.assign(
        pair_statistics.selectExpr(*NAME_COLUMNS, *observed_exprs), NAME_COLUMNS
    ).drop("fold")
    train_pairs = pairs.filter("NOT is_test").selectExpr(
        *NAME_COLUMNS, "improvement", "1L AS weight"
    )
    return fit_effects(train_pairs, penalty, tolerance).transform(pairs)


def _update_effects(
    terms: DataFrame,
    key: str,
    previous_effects: DataFrame | None,
    mean: float,
    penalty: float,
) -> DataFrame:
    """Return each key's ``previous`` effect, its optimum given the other effects (``best``) and its new ``effect``.

    Previous effects are unioned into the aggregation input to avoid a join.
    """
    weight = F.col("weight")
    previous = F.col("previous")
    terms = terms.select(
        key, weight, "improvement", "partner", F.lit(0.0).alias("effect")
    )
    if previous_effects is not None:
        terms = terms.unionByName(
            previous_effects.select(key, "effect"), allowMissingColumns=True
        )
    residual_sum = F.sum(weight * (F.col("improvement") - mean - F.col("partner")))
    aggregated = terms.groupBy(key).agg(
        F.count(weight).alias("pairs"),
        F.sum(weight).alias("total_weight"),
        _weighted_mean().alias("avg_improvement"),
        F.sum("effect").alias("previous"),
        (residual_sum / (F.sum(weight) + penalty)).alias("best"),
    )
    relaxation_factor = 1.0 if previous_effects is None else OVER_RELAXATION
    return aggregated.withColumn(
        "effect", previous + relaxation_factor * (F.col("best") - previous)
    )


def _weighted_mean() -> Column:
    return F.sum(F.col("weight") * F.col("improvement")) / F.sum("weight")


def _max_residual(column_name: str) -> Column:
    return F.zeroifnull(F.max(F.abs(F.col("best") - F.col(column_name))))
