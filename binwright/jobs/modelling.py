"""Jobs that train and evaluate models to predict a seed's coverage improvement on a bin."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwright.jobs.folders import (
    read_input_table,
    job,
    load_keyed_history,
    output_path,
    load_run_history,
    read_validated_runs,
)
from binwright.models import clusters, effects, explain, metrics, refresh, training
from binwright.models.boosting import MODEL_NAME, ImprovementModel, ModelSettings
from binwright.models.split import HOLDOUT_FOLD, Split
from binwright.models.training import TrainingSet
from binwright.operators import features, rankings, scoring
from binwright.operators.cleaning import compute_medians
from binwright.operators.scoring import BlendScorer, Scorer
from binwright.plans.staging import run_concurrently, create_local_dataframe, stage
from binwright.schema import RUN_COLUMNS
from binwright.sources import tables

# (max_depth, min_leaf_rows) combinations for the grid search.
PARAM_GRID = ((5, 3), (5, 5), (6, 3), (6, 5))
TRIAL_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


@job
def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the training feature table: each cleaned run with its bin, seed and pair statistics."""
    features_df = features.build_feature_table(load_run_history(spark, data_dir)).drop(
        "run_key"
    )
    return tables.publish_and_read(
        features_df, output_path(spark, output_dir, "feature_table"), compression="zstd"
    )


@job
def bin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin-level model features, one row per bin."""
    return features.select_bin_features(load_run_history(spark, data_dir).coded_bins)


@job
def seed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed-level model features, one row per seed."""
    return features.select_seed_features(load_run_history(spark, data_dir).coded_seeds)


@job
def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the bins and high-cardinality seeds in the sweep history as consecutive integers."""
    return features.encode_names(read_validated_runs(spark, data_dir, "sweep_runs"))


@job
def holdout_split(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Deterministically assign the cleaned runs to a train/test split and five folds."""
    return split.assign(load_keyed_history(spark, data_dir).runs).select(
        *RUN_COLUMNS, "is_test", "fold"
    )


@job
def scorer_metrics(
    spark: SparkSession, data_dir: str, scorer: Scorer = BlendScorer()
) -> DataFrame:
    """Compute a scorer's error metrics on the run history, overall and per bin."""
    features_df = features.build_history_features(
        load_run_history(spark, data_dir), scoring.features_read(scorer)
    )
    return metrics.evaluate_by_bin(scorer.transform(features_df))


@job
def train_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train, evaluate and publish the improvement model. Test labels leak into features, so scores are optimistic."""
    training_set = _load_training_set(spark, data_dir, settings)
    model = training.train(training_set, settings)
    model.save(spark, output_path(spark, output_dir, "model"))
    total_rows = training_set.total_rows
    test_rows = training_set.fold_sizes[HOLDOUT_FOLD]
    return create_local_dataframe(
        spark,
        [
            (
                MODEL_NAME,
                settings.trees,
                total_rows,
                total_rows - test_rows,
                test_rows,
                *model.metrics.values(),
            )
        ],
        "model_name string, trees int, total_rows bigint, train_rows bigint, test_rows bigint, "
        + ", ".join(f"{name} double" for name in model.metrics),
    )


@job
def cross_validation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return five-fold cross-validation scores. Their standard deviation determines recommendation confidence."""
    training_set = _load_training_set(spark, data_dir, settings)
    trials = training.cross_validate(training_set, settings)
    cv_summary = training.summarize_cv_scores(trials).values()
    total_rows = training_set.total_rows
    return create_local_dataframe(
        spark,
        [
            (
                fold,
                total_rows,
                total_rows - size,
                size,
                trials[fold].scores["r2"],
                trials[fold].scores["baseline_r2"],
                *cv_summary,
            )
            for fold, size in training_set.fold_sizes.items()
        ],
        "fold int, total_rows bigint, train_rows bigint, test_rows bigint, "
        "r2 double, baseline_r2 double, cv_r2_mean double, cv_r2_std double",
    )


@job
def tune_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Grid-search tree depth and leaf size on a single holdout set and publish the best model with its settings."""
    training_set = _load_training_set(spark, data_dir, settings)
    grid = [
        replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        for depth, leaf_size in PARAM_GRID
    ]
    trials, best_model = training.tune(training_set, grid)
    best_model.save(spark, output_path(spark, output_dir, "tuned_model"))
    sizes = (
        settings.trees,
        training_set.total_rows,
        training_set.fold_sizes[HOLDOUT_FOLD],
    )
    return create_local_dataframe(
        spark,
        [
            (
                params.max_depth,
                params.min_leaf_rows,
                *sizes,
                *trial.scores.values(),
                params == best_model.settings,
            )
            for params, trial in zip(grid, trials, strict=True)
        ],
        "max_depth int, min_leaf_rows int, trees int, total_rows bigint, test_rows bigint, "
        "mae double, rmse double, r2 double, baseline_r2 double, is_best boolean",
    )


@job
def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return predictions for all runs, with test rows flagged, for error analysis."""
    training_set = _load_training_set(spark, data_dir, settings)
    return (
        training_set.fit(settings)
        .transform(training_set.rows)
        .select(*RUN_COLUMNS, "improvement", "is_test", "prediction")
    )


@job
def feature_importances(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Rank the model's features by importance."""
    model = _load_training_set(spark, data_dir, settings).fit(settings)
    ranked_features = enumerate(model.importances().items(), start=1)
    rows = [
        (name, model.features.index(name) + 1, importance, rank)
        for rank, (name, importance) in ranked_features
    ]
    return create_local_dataframe(
        spark, rows, "feature string, feature_order int, importance double, rank int"
    )


@job
def leak_free_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Generate predictions without test label leakage to estimate accuracy on unseen runs."""
    predictions_df = training.predict_without_leakage(
        load_keyed_history(spark, data_dir), settings
    )
    return predictions_df.select(
        *RUN_COLUMNS, "improvement", "is_test", "pair_seen", "prediction"
    )


@job
def model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    cutoff: datetime = TRIAL_CUTOFF,
) -> DataFrame:
    """Retrain with recent runs and promote the new model only if it performs better on runs from ``cutoff`` onward."""
    raw_df = read_validated_runs(spark, data_dir)
    history, medians = run_concurrently(
        spark,
        lambda: load_keyed_history(spark, data_dir),
        lambda: compute_medians(raw_df),
    )
    candidates = refresh.hold_trial(
        history,
        medians,
        read_input_table(spark, data_dir, "run_feed"),
        cutoff,
        settings,
    )
    selected_name = refresh.winner(candidates)
    candidates[selected_name].bundle.save(
        output_path(spark, output_dir, "served_model")
    )
    return create_local_dataframe(
        spark,
        [
            (
                name,
                settings.trees,
                *row_counts,
                *bundle.model.metrics.values(),
                name == selected_name,
            )
            for name, (bundle, *row_counts) in candidates.items()
        ],
        "model string, trees int, history_rows bigint, trial_rows bigint, seen_rows bigint, "
        "mae double, rmse double, baseline_mae double, is_served boolean",
    )


@job
def recommend_seeds(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend the top five seeds for each priority bin by predicted improvement, including untried seeds.

    If ``model_dir`` is set, load the saved model instead of training a new one.
    """
    history = load_keyed_history(spark, data_dir)
    if model_dir:
        model = ImprovementModel.load(spark, model_dir)
    else:
        model = training.train(TrainingSet.of(history, settings.split), settings)
    return scoring.recommend(
        history, rankings.get_priority_bins(history.bins), model, model.cv_std
    ).select(
        "bin_name",
        "rank",
        "seed",
        "coverage_before",
        "bin_weight",
        *scoring.rounded_scores(),
        F.lit(model.cv_std).alias("cv_std"),
    )


@job
def explain_recommendations(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute feature contributions for each recommended seed, using the average run as the baseline."""
    history = load_keyed_history(spark, data_dir)
    training_set = TrainingSet.of(history, settings.split)
    model, baseline = run_concurrently(
        spark,
        lambda: training_set.fit(settings),
        lambda: explain.average_run(training_set.rows),
    )
    recommendations_df = stage(
        scoring.recommend(history, rankings.get_priority_bins(history.bins), model)
    )
    return explain.explain(
        recommendations_df, ["bin_name", "rank", "seed"], model, baseline
    )


@job
def adjusted_seed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seed's effect, adjusted for the difficulty of the bins it ran on."""
    return effects.compute_adjusted_effects(load_run_history(spark, data_dir).pairs)


@job
def unseen_pair_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict improvement for unseen seed-bin pairs, evaluated on a 20% holdout of the observed pairs."""
    return effects.predict_unseen_pairs(load_run_history(spark, data_dir).pairs)


@job
def bin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bins by coverage, responsiveness and weight so that similar bins can be handled together."""
    return clusters.cluster_bins(load_run_history(spark, data_dir).bins)


def _load_training_set(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> TrainingSet:
    return TrainingSet.of(load_keyed_history(spark, data_dir), settings.split)
