"""Deterministic assignment of rows to cross-validation folds and a holdout set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.defaults import FOLDS, RANDOM_STATE

HOLDOUT_FOLD = 0


@dataclass(frozen=True)
class Split:
    """A k-fold split. One fold is also the holdout set, so holdout evaluation and cross-validation share a fit."""

    folds: int = FOLDS
    random_state: int = RANDOM_STATE

    def assign(self, df: DataFrame, keys: Sequence[str] = ("run_key",)) -> DataFrame:
        """Add ``is_test`` and ``fold`` columns by hashing ``keys``, independent of row order and partitioning."""
        fold = F.pmod(
            F.xxhash64(F.lit(self.random_state), *keys), F.lit(self.folds)
        ).cast("int")
        return df.withColumns({"is_test": fold == HOLDOUT_FOLD, "fold": fold})
