"""Synthetic input tables with frequent data quality issues of every kind, skewed toward one bin and one seed."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from binwright.schema import MEASURE_COLUMNS

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
RUNS_SCHEMA = pa.schema(
    [
        ("seed", pa.string()),
        ("bin_name", pa.string()),
        *((name, pa.float64()) for name in MEASURE_COLUMNS),
    ]
)
FEED_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("finished_at", TIMESTAMP_TYPE),
        ("received_at", TIMESTAMP_TYPE),
        *RUNS_SCHEMA,
    ]
)
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

SEEDS = [f"SEED_{number}" for number in range(24)] + [
    "straße",
    "1000",
    "200",
    "",
    "nan",
    None,
]
BINS = [
    f"UNIT{unit}.{block}.P{point}"
    for unit in range(3)
    for block in ("FIFO", "ARB")
    for point in range(3)
]
BINS += [
    'odd, "quoted"',
    "état.é",
    "..",
    "UNWEIGHTED",
    "WEIGHTLESS",
    "SEED_1",
    "",
    None,
]


def run(
    seed="S",
    bin_name="B",
    hits=5,
    total=20,
    before=0.25,
    after=0.5,
    weight=1,
    times_executed=10,
) -> tuple:
    """Build a raw run row, using valid defaults for unspecified values."""
    measures = (hits, total, before, after, weight, times_executed)
    return (
        seed,
        bin_name,
        *(None if value is None else float(value) for value in measures),
    )


def make_feed_row(
    run_id: int,
    finished_minute: float | None,
    *,
    received_minute: float = 10_000,
    **run_kwargs,
) -> tuple:
    """Build a feed row. Times are offsets in minutes from ``START_TIME``."""
    finished_at = (
        None
        if finished_minute is None
        else START_TIME + timedelta(minutes=finished_minute)
    )
    return (
        run_id,
        finished_at,
        START_TIME + timedelta(minutes=received_minute),
        *run(**run_kwargs),
    )


def table(rows: list[tuple], schema: pa.Schema = RUNS_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(directory: Path, name: str, arrow_table: pa.Table) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def make_edge_case_runs(count: int, rng: random.Random) -> list[tuple]:
    return [_make_edge_case_run(rng) for _ in range(count)]


def make_edge_case_history() -> list[tuple]:
    rng = random.Random(1)
    rows = make_edge_case_runs(1500, rng)
    equivalent_seed_runs = [
        run(seed, name, after=0.3)
        for seed in ("TWIN_A", "TWIN_B", "TWIN_C")
        for name in BINS[1:7]
    ]
    rows += equivalent_seed_runs + [
        run("COUSIN", name, after=0.2) for name in BINS[1:8]
    ]
    rows += [run("LOSER", BINS[2], hits, after=0.125) for hits in range(4)] + [
        run("ONCE", "LONELY")
    ]
    rows += [run("SOLE", "ISLAND", hits) for hits in range(3)] + [(None,) * 8] * 3
    rows += rng.choices(rows, k=60) + [rows[0]] * 700
    rng.shuffle(rows)
    return rows


def make_edge_case_feed() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for run_id, values in enumerate(
        make_edge_case_runs(500, rng) + [run("NEWCOMER", "NEW.BIN")] * 3
    ):
        finished_at = START_TIME + timedelta(minutes=10 * rng.randrange(4 * 144))
        received_at = finished_at + timedelta(
            minutes=rng.choice([-5, 1, 1, 1, 60, 61, 3000])
        )
        rows.append(
            (run_id, None if rng.random() < 0.05 else finished_at, received_at, *values)
        )
    rows += rng.choices(rows, k=40) + [rows[7]] * 200
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(directory: Path) -> str:
    write(directory, "coverage_runs", table(make_edge_case_history()))
    write(directory, "run_feed", table(make_edge_case_feed(), FEED_SCHEMA))
    write(directory, "sweep_runs", _make_sweep_table())
    return write(directory, "report_requests", _make_requests_table())


def _make_edge_case_run(rng: random.Random) -> tuple:
    seed_index, bin_index = (
        0 if rng.random() < 1 / 3 else rng.randrange(len(names))
        for names in (SEEDS, BINS)
    )
    times_executed = rng.randrange(10, 200)
    before = round(0.15 + 0.13 * (bin_index % 6) + rng.gauss(0, 0.04), 3)
    gain = (
        0.03 * (seed_index * 5 % 7) + 0.03 * (bin_index % 4) - 0.05 + rng.gauss(0, 0.01)
    )
    weight = {"UNWEIGHTED": None, "WEIGHTLESS": 0}.get(
        BINS[bin_index], 1 + bin_index % 5 + rng.choice([0, 0.5])
    )
    measures = [
        round(before * times_executed),
        2 * times_executed,
        before,
        round(before + gain, 3),
        weight,
        times_executed,
    ]
    edge_values_by_measure = [[-3, 999], [0, 2.0**32], [-0.3], [1.5], [-1], [0, -2]]
    for index, edge_values in enumerate(edge_values_by_measure):
        if measures[index] is not None and rng.random() < 0.04:
            measures[index] = rng.choice(
                [None, None, None, math.nan, math.nan, *edge_values]
            )
    return run(
        _perturb_name(SEEDS[seed_index], rng),
        _perturb_name(BINS[bin_index], rng),
        *measures,
    )


def _perturb_name(name: str | None, rng: random.Random) -> str | None:
    if name is None or rng.random() > 0.08:
        return name
    return rng.choice(
        [name.lower(), f" {name}", f"{name}\t", f"\N{NO-BREAK SPACE}{name}\N{EM SPACE}"]
    )


def _make_sweep_table() -> pa.Table:
    rng = random.Random(3)
    numeric_seeds = [1, 1, 1, 200, 1000, None, 2**63 - 1, 2**63 - 2, *range(5000, 5030)]
    records = []
    for (
        _,
        bin_name,
        hits,
        total,
        before,
        after,
        weight,
        times_executed,
    ) in make_edge_case_runs(300, rng):
        counts = {"times_executed": times_executed, "total": total, "hits": hits}
        record = {
            "seed": rng.choice(numeric_seeds),
            "test_name": "smoke",
            "bin_name": bin_name,
            "bin_weight": weight,
        }
        record |= {
            name: None if value is None or math.isnan(value) else int(value)
            for name, value in counts.items()
        }
        records.append(
            record
            | {"coverage_before": before, "coverage_after": after, "sim_args": None}
        )
    return pa.Table.from_pylist(
        records
        + records[:20]
        + [record | {"sim_args": "+fast"} for record in records[10:40]]
    )


def _make_requests_table() -> pa.Table:
    schema = pa.schema(
        {
            "request_id": pa.int64(),
            "target_bins": pa.list_(pa.string()),
            "top_seeds": pa.int32(),
            "threshold": pa.float64(),
            "max_bins_output": pa.int32(),
            "max_seeds_per_bin": pa.int32(),
            "compact_output": pa.bool_(),
        }
    )
    rows = [
        (1, None, None, None, None, None, None),
        (2, [], 8, 0.3, None, 7, True),
        (3, [], None, math.nan, 2, None, False),
        (4, [], None, 0.0, None, None, None),
        (
            5,
            ["nowhere", " weightless", None, "WEIGHTLESS", "État.É", "lonely"],
            2,
            None,
            3,
            None,
            True,
        ),
        (6, None, 0, None, 4, None, None),
        (7, None, None, None, -1, None, None),
        (8, ["island"], 3, None, 20, 0, False),
        (9, ["island"], 2**31 - 1, None, 2**31 - 1, 2**31 - 1, False),
    ]
    return table(rows, schema)
