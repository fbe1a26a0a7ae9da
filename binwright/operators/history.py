"""Cleaned run history and its aggregates, shared by all multi-pass analyses."""

from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from binwright.operators import statistics
from binwright.operators.audits import audit_notes
from binwright.operators.cleaning import clean_typed_runs, repaired_measures
from binwright.operators.validation import cast_run_columns
from binwright.plans.ordering import with_row_number
from binwright.plans.skew import key_hash
from binwright.plans.staging import run_concurrently, stage
from binwright.schema import RUN_COLUMNS


class Aggregates(NamedTuple):
    """Historical statistics at the bin, seed and pair grains."""

    bins: DataFrame
    seeds: DataFrame
    pairs: DataFrame


class History:
    """Cleaned ``runs`` with their metrics. Each aggregate is computed lazily and cached.

    ``run_key`` is a hash that identifies a run in random splits, making them independent of
    row order and file layout.
    """

    def __init__(self, clean_runs: DataFrame):
        run_key = (
            "run_key"
            if "run_key" in clean_runs.columns
            else key_hash(RUN_COLUMNS).alias("run_key")
        )
        self.spark = clean_runs.sparkSession
        self.clean_runs = clean_runs
        self.runs = statistics.with_metrics(clean_runs.select(*RUN_COLUMNS, run_key))

    @classmethod
    def from_raw(cls, raw_runs: DataFrame) -> "History":
        """Build a history by cleaning raw runs. Keys hash the raw values, so runs made equal by cleaning keep distinct keys.

        ``clean_runs`` also includes any extra input columns and the audit columns.
        """
        runs = cast_run_columns(raw_runs)
        return cls(
            clean_typed_runs(
                runs,
                repaired_measures(),
                notes={"run_key": key_hash(runs.columns)} | audit_notes(),
            )
        )

    def prepare(self, *aggregates: str) -> "History":
        """Materialize the named aggregates concurrently. Seed aggregates run after the pair aggregates they build on."""

        def compute(*names: str) -> None:
            for name in names:
                getattr(self, name)

        uncached = [name for name in aggregates if name not in vars(self)]
        sequential = [
            name for name in ("pairs", "seeds", "coded_seeds") if name in uncached
        ]
        if uncached:
            independent_tasks = (
                partial(compute, name) for name in uncached if name not in sequential
            )
            run_concurrently(
                self.spark, partial(compute, *sequential), *independent_tasks
            )
        return self

    def tables(self) -> list[DataFrame]:
        """Return the runs and all aggregates computed so far."""
        return [value for value in vars(self).values() if isinstance(value, DataFrame)]

    def statistics(self, with_codes: bool = False) -> Aggregates:
        """Return all three aggregates, computed concurrently. Label encoding is optional because it sorts all names."""
        names = (
            ("coded_bins", "coded_seeds", "pairs")
            if with_codes
            else ("bins", "seeds", "pairs")
        )
        self.prepare(*names)
        return Aggregates(*(getattr(self, name) for name in names))

    @cached_property
    def bins(self) -> DataFrame:
        """One row of statistics per bin."""
        if "coded_bins" in vars(self):
            return self.coded_bins.drop("bin_name_encoded")
        return stage(statistics.compute_bin_statistics(self.runs))

    @cached_property
    def seeds(self) -> DataFrame:
        """One row of statistics per seed."""
        if "coded_seeds" in vars(self):
            return self.coded_seeds.drop("seed_encoded")
        return stage(self._seed_statistics())

    @cached_property
    def pairs(self) -> DataFrame:
        """One row of statistics per observed (seed, bin) pair."""
        return stage(statistics.compute_pair_statistics(self.runs))

    @cached_property
    def coded_bins(self) -> DataFrame:
        """``bins`` with bin names label-encoded in sort order."""
        bins = (
            self.bins
            if "bins" in vars(self)
            else statistics.compute_bin_statistics(self.runs)
        )
        return with_row_number(bins, ["bin_name"], "bin_name_encoded", start=0)

    @cached_property
    def coded_seeds(self) -> DataFrame:
        """``seeds`` with seed names label-encoded in sort order."""
        seeds = self.seeds if "seeds" in vars(self) else self._seed_statistics()
        return with_row_number(seeds, ["seed"], "seed_encoded", start=0)

    def _seed_statistics(self) -> DataFrame:
        return statistics.compute_seed_statistics(self.runs, vars(self).get("pairs"))
