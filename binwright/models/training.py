"""Training, cross-validation and hyperparameter tuning for the improvement model."""

import math
import statistics
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.models.boosting import (
    VECTOR_COLUMN,
    ImprovementModel,
    ModelSettings,
    with_vectors,
)
from binwright.models.metrics import regression_metrics, r_squared
from binwright.models.split import HOLDOUT_FOLD, Split
from binwright.operators.features import (
    build_feature_table,
    with_features,
    with_unseen_pair_defaults,
)
from binwright.operators.history import History
from binwright.operators.statistics import PAIR_MEANS
from binwright.plans.staging import run_concurrently, enable_checkpoints

# Each tree runs one task per partition, so task startup overhead dominates on small partitions.
MIN_PARTITION_ROWS = 60_000
MAX_PARTITION_ROWS = 1_000_000
SMALL_PARTITIONS = 64


class TooFewRunsError(ValueError):
    """Raised when the runs cannot be split into usable training and test sets."""


class Trial(NamedTuple):
    """A fitted model and its unrounded scores on the held-out fold."""

    model: ImprovementModel
    scores: dict[str, float | None]


class TrainingSet:
    """Feature ``rows`` with fold assignments, and their ``vectors``, materialized once and reused across fits.

    The vectors are hash-partitioned by ``run_key`` and checkpointed. Boosting also samples rows by that key, so
    training produces the same model on any cluster.
    """

    def __init__(self, rows: DataFrame, fold_sizes: dict[int, int]):
        self.spark = rows.sparkSession
        self.rows = rows
        self.fold_sizes = fold_sizes
        self.total_rows = sum(fold_sizes.values())
        preferred_partitions = min(
            self.total_rows // MIN_PARTITION_ROWS, SMALL_PARTITIONS
        )
        self.partitions = max(
            preferred_partitions, math.ceil(self.total_rows / MAX_PARTITION_ROWS), 1
        )
        if self.partitions > (num_cores := self.spark.sparkContext.defaultParallelism):
            # Round up to a multiple of the core count, since each pass waits for the core with the most partitions.
            self.partitions += -self.partitions % num_cores
        enable_checkpoints(self.spark)
        self.vectors = (
            with_vectors(rows)
            .select(
                "run_key", "fold", "improvement", "seed_avg_improvement", VECTOR_COLUMN
            )
            .repartition(self.partitions, "run_key")
            .checkpoint()
        )

    @classmethod
    def of(cls, history: History, split: Split = Split()) -> "TrainingSet":
        """Build a training set from the feature table of a run history."""
        features, sizes = run_concurrently(
            history.spark,
            lambda: split.assign(build_feature_table(history)),
            lambda: fold_sizes(history.runs, split),
        )
        return cls(features, sizes)

    def fit(
        self, settings: ModelSettings, test_fold: int = HOLDOUT_FOLD
    ) -> ImprovementModel:
        """Fit a model on all rows outside ``test_fold``."""
        return self._models([(settings, test_fold)])[0]

    def trials(self, configs: Sequence[tuple[ModelSettings, int]]) -> list[Trial]:
        """Fit and evaluate one model per (settings, test fold) pair. Fits in a batch share passes over the data."""
        for _, fold in configs:
            if not self.fold_sizes[fold]:
                fold_label = "The test set" if fold == HOLDOUT_FOLD else f"Fold {fold}"
                num_folds = len(self.fold_sizes)
                raise TooFewRunsError(
                    f"{fold_label} is empty: {self.total_rows} runs are too few for {num_folds} folds."
                )
        batch_size = min(
            settings.simultaneous_fits or len(configs) for settings, _ in configs
        )
        models = [
            model
            for batch in batched(configs, batch_size)
            for model in self._models(batch)
        ]
        model_folds = zip(models, (fold for _, fold in configs), strict=True)
        return run_concurrently(
            self.spark,
            *(partial(self._trial, *model_fold) for model_fold in model_folds),
        )

    def _models(
        self, configs: Sequence[tuple[ModelSettings, int]]
    ) -> list[ImprovementModel]:
        if any(self.total_rows == self.fold_sizes[fold] for _, fold in configs):
            raise TooFewRunsError(
                f"None of the {self.total_rows} runs is left for training."
            )
        return ImprovementModel.fit(self.vectors, configs)

    def _trial(self, model: ImprovementModel, test_fold: int) -> Trial:
        # Coalesce because every task deserializes all trees, and one fold of a partition is too small to amortize that.
        test_vectors = self.vectors.filter(F.col("fold") == test_fold).coalesce(
            self.spark.sparkContext.defaultParallelism
        )
        predictions = model.predict(test_vectors)
        baseline = r_squared("seed_avg_improvement").alias("baseline_r2")
        return Trial(
            model, predictions.agg(*regression_metrics(), baseline).first().asDict()
        )


def fold_sizes(runs: DataFrame, split: Split) -> dict[int, int]:
    """Return the number of runs in each fold, in fold order."""
    count_exprs = (F.count("*").alias("runs"), F.count("improvement").alias("labelled"))
    fold_counts = split.assign(runs).groupBy("fold").agg(*count_exprs).collect()
    if any(row.labelled < row.runs for row in fold_counts):
        raise TooFewRunsError(
            "A coverage column has no values, so there is no improvement to learn from."
        )
    return dict.fromkeys(range(split.folds), 0) | {
        row.fold: row.runs for row in fold_counts
    }


def cross_validate(
    training_set: TrainingSet, settings: ModelSettings = ModelSettings()
) -> list[Trial]:
    """Run k-fold cross-validation and return one trial per fold, in fold order."""
    return training_set.trials([(settings, fold) for fold in training_set.fold_sizes])


def summarize_cv_scores(trials: Sequence[Trial]) -> dict[str, float | None]:
    """Return the mean and population standard deviation of R-squared; both are None if any fold has no score."""
    scores = [trial.scores["r2"] for trial in trials]
    if None in scores:
        return {"cv_r2_mean": None, "cv_r2_std": None}
    return _round_scores(
        {"cv_r2_mean": statistics.fmean(scores), "cv_r2_std": statistics.pstdev(scores)}
    )


def train(
    training_set: TrainingSet, settings: ModelSettings = ModelSettings()
) -> ImprovementModel:
    """Fit a model on the training rows and attach its holdout and cross-validation scores as ``metrics``."""
    trials = cross_validate(training_set, settings)
    model, scores = trials[HOLDOUT_FOLD]
    return replace(model, metrics=_round_scores(scores) | summarize_cv_scores(trials))


def tune(
    training_set: TrainingSet, grid: Sequence[ModelSettings]
) -> tuple[list[Trial], ImprovementModel]:
    """Run a grid search and return all trials and the model with the lowest holdout RMSE. Ties favor simpler trees."""
    trials = training_set.trials([(settings, HOLDOUT_FOLD) for settings in grid])

    def sort_key(trial: Trial) -> tuple[float, int, int]:
        return (
            trial.scores["rmse"],
            trial.model.settings.max_depth,
            -trial.model.settings.min_leaf_rows,
        )

    model, scores = min(trials, key=sort_key)
    return trials, replace(model, metrics=_round_scores(scores))


def predict_without_leakage(
    history: History, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add a ``prediction`` to every run, using only training rows for feature statistics and fitting.

    Training uses leave-one-out pair statistics. This matches what the model sees at inference time,
    including unseen pairs, and prevents target leakage from pairs with a single run.
    """
    runs = settings.split.assign(history.runs)
    train_history = History(runs.filter("NOT is_test"))
    stat_tables, sizes = run_concurrently(
        history.spark,
        lambda: train_history.statistics(with_codes=True),
        lambda: fold_sizes(history.runs, settings.split),
    )
    features = with_features(runs, *stat_tables)
    model = TrainingSet(
        _with_leave_one_out_statistics(features.filter("NOT is_test")), sizes
    ).fit(settings)
    return model.transform(features)


def _with_leave_one_out_statistics(features: DataFrame) -> DataFrame:
    run_count = F.col("seedbin_count")
    other_count = F.when(run_count > 1, run_count - 1)
    means = {
        mean_col: (F.col(mean_col) * run_count - F.col(value_col)) / other_count
        for mean_col, value_col in PAIR_MEANS.items()
    }
    return with_unseen_pair_defaults(
        features.withColumns(means | {"seedbin_count": other_count})
    )


def _round_scores(scores: dict[str, float | None]) -> dict[str, float | None]:
    return {
        name: None if score is None else round(score, 4)
        for name, score in scores.items()
    }
