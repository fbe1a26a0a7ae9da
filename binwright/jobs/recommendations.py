"""Jobs that recommend the next seeds to run for each bin using a caller-supplied scorer."""

from pyspark.sql import DataFrame, SparkSession

from binwright.defaults import CV_STD, SEEDS_PER_BIN
from binwright.functions.numeric import round_half_up
from binwright.jobs.folders import read_input_table, job, load_run_history
from binwright.operators import features, rankings, records, scoring, targets, untried
from binwright.operators.scoring import BlendScorer, Scorer


@job
def target_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report request's target bins, explicitly listed or automatically selected, with their status."""
    return targets.select_targets(
        read_input_table(spark, data_dir, "report_requests"),
        load_run_history(spark, data_dir).bins,
    )


@job
def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for every known seed on every priority bin, with defaults for untried pairs."""
    history = load_run_history(spark, data_dir).prepare(
        "coded_bins", "coded_seeds", "pairs"
    )
    return features.build_candidate_features(
        history, rankings.get_priority_bins(history.bins)
    )


@job
def scored_candidates(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer = BlendScorer(),
    cv_std: float = CV_STD,
) -> DataFrame:
    """Compute projected coverage, weighted value and confidence for every seed on every priority bin."""
    history = load_run_history(spark, data_dir).prepare("bins", "seeds", "pairs")
    scored_df = scoring.score_candidates(
        history, rankings.get_priority_bins(history.bins), scorer, cv_std
    )
    confidence_band = scoring.confidence_band(round_half_up("confidence_score"))
    return scored_df.select(
        "bin_name", "seed", *scoring.SCORES, confidence_band.alias("confidence")
    )


@job
def recommend_all_bins(
    spark: SparkSession,
    data_dir: str,
    scorer: BlendScorer = BlendScorer(),
    count: int = SEEDS_PER_BIN,
) -> DataFrame:
    """Recommend the top seeds for every bin in the design, including untried seeds."""
    return untried.recommend_everywhere(
        load_run_history(spark, data_dir), scorer, count=count
    )


@job
def untried_strong_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each under-covered bin, return the most reliable strong seeds that have not been run on it."""
    return untried.untried_strong_seeds(load_run_history(spark, data_dir))


@job
def bin_analysis(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer = BlendScorer(),
    top_seeds: int = SEEDS_PER_BIN,
) -> DataFrame:
    """Report each priority bin's current state, best historical seed, ranked seeds and projected result."""
    return records.priority_bin_records(
        load_run_history(spark, data_dir), scorer, top_seeds=top_seeds
    )


@job
def next_best_action(
    spark: SparkSession, data_dir: str, scorer: Scorer = BlendScorer()
) -> DataFrame:
    """Return the best seed-bin pair to run next for each report request."""
    requests_df = read_input_table(spark, data_dir, "report_requests")
    return records.next_best_actions(
        load_run_history(spark, data_dir), requests_df, scorer
    )
