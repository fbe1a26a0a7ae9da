"""Default thresholds and ranking limits for the analysis."""

LOW_COVERAGE_THRESHOLD = 0.60
STRONG_IMPROVEMENT_THRESHOLD = 0.05
MIN_RUNS = 3
RANKING_LENGTH = 10
SEEDS_PER_BIN = 5
TOP_PAIRS = 50
CV_STD = 0.05
FOLDS = 5
RANDOM_STATE = 42
