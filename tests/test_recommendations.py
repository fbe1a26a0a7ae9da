"""Tests for seed recommendations: ties, cold starts, custom scorers and plans."""

import math

import pytest
from binwright.operators import features, rankings, statistics
from binwright.operators.history import History
from tests.samples import run
from tests.support import make_runs_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def history(spark) -> History:
    cleaned_runs = [
        run("S1", "A", 10, 100, 0.2, 0.3, 2, 50),
        run("S2", "A", 41, 100, 0.4, 1.0, 4, 41),
        run("S3", "A", 90, 100, 0.3, 0.5, 0, 45.5),
        run("S1", "A", 0, 0, 0.4, 0.6, 3, 1),
        run("S2", "B", 60, 200, 0.9, 0.55, 2, 60),
        *(
            run("S2", "EDGE", before=coverage, after=coverage, weight=0)
            for coverage in (0.1, 0.7, 1.0)
        ),
    ]
    return History(make_runs_df(spark, cleaned_runs))


def test_ranking_and_profile_priorities_differ_when_weights_vary(history):
    assert rankings.get_priority_bins(
        history.bins
    ).first().avg_weighted_priority == pytest.approx(1.45)
    assert (
        statistics.build_bin_profile(history.bins)
        .filter("bin_name = 'A'")
        .first()
        .weighted_priority
        == 1.5188
    )


def test_low_coverage_bins_exclude_bin_at_threshold(history):
    assert collect_sorted_tuples(
        rankings.get_low_coverage_bins(history.bins).select("bin_name")
    ) == [("A",)]


def test_single_run_seed_has_inflated_reliability_but_is_not_ranked(history):
    assert history.seeds.filter("seed = 'S3'").first().reliability == pytest.approx(2e8)
    assert collect_sorted_tuples(
        rankings.get_best_seeds(history.seeds).select("seed")
    ) == [("S2",)]


def test_unseen_seed_bin_pair_falls_back_to_bin_statistics(history):
    candidates_df = features.build_candidate_features(history, history.bins)
    assert candidates_df.count() == 9
    unseen_pair_df = candidates_df.filter("bin_name = 'B' AND seed = 'S1'").select(
        *statistics.PAIR_STATISTICS
    )
    assert collect_sorted_tuples(unseen_pair_df) == [(0, 0, 60, 60, 0)]
