"""Tests for cleaning and validation, using datasets small enough to verify by hand."""

import logging
import math

import pytest

from binwright.functions.names import normalize_name
from binwright.functions.numeric import round_half_up
from binwright.jobs import modelling
from binwright.operators import audits, cleaning, validation
from binwright.plans.staging import create_local_dataframe
from binwright.sources import tables
from tests import samples
from tests.samples import run
from tests.support import collect_dicts, make_runs_df, collect_sorted_tuples

RAW_RUNS = [
    run("s1", "A", 10, 100, 0.25, 0.3, 2, 50),
    run("s1", "A", 10, 100, 0.25, 0.3, 2, 50),
    run("s2", "A", None, 100, 0.5, 1.5, 4, 41),
    run("s3", "A", 90, math.nan, None, 0.5, -1, None),
    run("s1", "a ", -5, 0, None, 0.75, 3, 0),
    run("s2", "B", 70, 200, 0.9, None, 1, 60),
]


def test_cleaning_rules_apply_in_order(spark):
    assert collect_sorted_tuples(
        cleaning.clean_runs(make_runs_df(spark, RAW_RUNS))
    ) == [
        # "a " is a separate bin until names are normalized, so imputation falls back to the global median.
        run("S1", "A", 0, 0, 0.5, 0.75, 3, 1),
        run("S1", "A", 10, 100, 0.25, 0.3, 2, 50),
        # Missing hits are filled from times_executed.
        run("S2", "A", 41, 100, 0.5, 1.0, 4, 41),
        run("S2", "B", 60, 200, 0.9, 0.625, 1, 60),
        # times_executed is imputed after hits are capped, so hits may exceed it.
        run("S3", "A", 90, 100, 0.375, 0.5, 0, 45.5),
    ]


def test_missing_hits_can_be_imputed_with_median(spark):
    cleaned_df = cleaning.clean_runs(
        make_runs_df(spark, RAW_RUNS), fill_missing_hits=True
    )
    assert cleaned_df.filter("seed = 'S2' AND bin_name = 'A'").first().hits == 50


def test_null_bin_names_use_global_median_and_all_null_column_stays_null(spark):
    rows = [run(None, None, total=value, weight=None) for value in (None, 1)]
    rows += [run(total=value, weight=None) for value in (50, 70)]
    cleaned_df = cleaning.clean_runs(make_runs_df(spark, rows)).select(
        "seed", "bin_name", "total", "bin_weight"
    )
    assert collect_sorted_tuples(cleaned_df)[:2] == [
        ("NAN", "NAN", 1, None),
        ("NAN", "NAN", 50, None),
    ]


def test_deduplication_treats_nan_as_null_and_keeps_rows_made_equal_by_cleaning(spark):
    rows = [run(total=None), run(total=math.nan), run(total=20), run(" s", total=20)]
    assert (
        collect_sorted_tuples(cleaning.clean_runs(make_runs_df(spark, rows)))
        == [run()] * 3
    )


def test_columns_are_resolved_by_name_and_extra_columns_are_preserved(spark):
    schema = (
        "`sim.args` string, Times_Executed int, Seed bigint, Bin_Name string, Hits int, Total int, "
        "Coverage_Before double, Coverage_After double, Bin_Weight double"
    )
    raw_df = create_local_dataframe(
        spark,
        [
            (args, 10, 2**63 - 1, "b", 5, 20, 0.25, 0.5, 1.0)
            for args in ("x", "x", None)
        ],
        schema,
    )
    assert collect_sorted_tuples(cleaning.clean_runs(raw_df)) == [
        (*run("9223372036854775807"), args) for args in (None, "x")
    ]


def test_name_normalization_matches_python_strip_and_upper(spark):
    names = [
        "\tseed_1 ",
        "\N{NO-BREAK SPACE}é\N{IDEOGRAPHIC SPACE}",
        "straße",
        "ﬁfo",
        "a b\n",
        " ",
        "\x85x\x1f",
    ]
    df = create_local_dataframe(
        spark, [(name,) for name in [*names, None]], "name string"
    )
    actual = [row[0] for row in df.select(normalize_name("name")).collect()]
    assert actual == [name.strip().upper() for name in names] + ["NAN"]


@pytest.mark.parametrize(
    ("value", "shown"),
    [
        (0.12345, 0.1235),
        (0.12345 - 1e-12, 0.1235),
        (0.123449, 0.1234),
        (-0.12345, -0.1234),
        (1e30, 1e30),
    ],
)
def test_round_half_up_tolerates_floating_point_error(spark, value, shown):
    assert (
        create_local_dataframe(spark, [(value,)], "value double")
        .select(round_half_up("value"))
        .first()[0]
        == shown
    )


def test_warnings_count_raw_rows(spark):
    findings = collect_sorted_tuples(
        validation.validate(make_runs_df(spark, RAW_RUNS)).drop("severity")
    )
    assert findings == [
        ("above_executions", "hits", 1, 16.7),
        ("duplicate_rows", "*", 1, 16.7),
        ("missing", "coverage_after", 1, 16.7),
        ("missing", "coverage_before", 2, 33.3),
        ("missing", "hits", 1, 16.7),
        ("missing", "times_executed", 1, 16.7),
        ("missing", "total", 1, 16.7),
        ("negative", "bin_weight", 1, 16.7),
        ("negative", "hits", 1, 16.7),
        ("not_positive", "times_executed", 1, 16.7),
        ("out_of_range", "coverage_after", 1, 16.7),
    ]


def test_warnings_are_logged(spark, caplog):
    with caplog.at_level(logging.WARNING):
        validation.log_warnings(make_runs_df(spark, RAW_RUNS), distinct_rows=5)
    assert "duplicate_rows in *: 1 rows (16.7%)" in caplog.messages


def test_valid_runs_have_no_findings(spark):
    assert validation.validate(make_runs_df(spark, [run()])).isEmpty()


def test_fatal_findings_suppress_other_findings(spark):
    findings_df = validation.validate(
        make_runs_df(spark, RAW_RUNS).drop("hits", "seed")
    )
    assert collect_sorted_tuples(findings_df) == [
        ("missing_column", name, "fatal", 0, None) for name in ("hits", "seed")
    ]
    assert collect_sorted_tuples(validation.validate(make_runs_df(spark, []))) == [
        ("empty", "*", "fatal", 0, None)
    ]


def test_audit_returns_zero_counts_for_empty_input(spark):
    assert set(
        collect_dicts(audits.audit_cleaning(make_runs_df(spark, [])))[0].values()
    ) == {0}


@pytest.mark.parametrize("job", [modelling.feature_table, modelling.train_model])
@pytest.mark.parametrize(
    "content", [samples.table([]), samples.table(RAW_RUNS).drop_columns("total")]
)
def test_job_fails_on_unusable_runs_before_writing_output(
    spark, tmp_path, job, content
):
    data_dir = samples.write(tmp_path / "in", "coverage_runs", content)
    with pytest.raises(validation.UnusableRunsError):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
