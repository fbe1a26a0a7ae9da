"""Required columns of every runs table."""

NAME_COLUMNS = ("seed", "bin_name")
MEASURE_COLUMNS = (
    "hits",
    "total",
    "coverage_before",
    "coverage_after",
    "bin_weight",
    "times_executed",
)
RUN_COLUMNS = NAME_COLUMNS + MEASURE_COLUMNS

# Column names used in exported files, in the same order as RUN_COLUMNS.
EXPORT_COLUMNS = (
    "Seed",
    "Bin_Name",
    "Hits",
    "Total",
    "Coverage_Before",
    "Coverage_After",
    "Bin_Weight",
    "Times_Executed",
)

# Words with special capitalization in exported column names.
_CAPITALIZATION_OVERRIDES = {
    "seedbin": "SeedBin",
    "mae": "MAE",
    "rmse": "RMSE",
    "cv": "CV",
}


def exported_name(name: str) -> str:
    """Convert a column name to the export naming convention, such as ``Avg_Bin_Weight``."""
    return "_".join(
        _CAPITALIZATION_OVERRIDES.get(word, word.capitalize())
        for word in name.split("_")
    )
