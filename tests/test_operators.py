"""Operators against brute-force versions on small inputs built here."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drivefleet.operators.quantiles import approx_quantiles, exact_quantiles
from drivefleet.operators.rows import pick_row
from drivefleet.operators.shaping import global_row_number, latest_pivot, percent_share

PROBS = (0.25, 0.5, 0.75)
NAMES = ("q25", "q50", "q75")


def brute_quantiles(pdf: pd.DataFrame, rule: str) -> dict:
    out = {}
    for g, part in pdf.dropna(subset=["v"]).groupby("g"):
        vals = sorted(part["v"])
        n = len(vals)
        qs = []
        for p in PROBS:
            r = math.ceil(p * n) if rule == "ceil" else math.floor(p * n)
            qs.append(vals[max(1, r) - 1])
        out[g] = (n, vals[0], vals[-1], *qs)
    return out


def sample(seed: int) -> pd.DataFrame:
    rng = random.Random(seed)
    rows = []
    # a hot group, a few small ones, heavy ties, a one-row group and nulls
    for _ in range(3000):
        rows.append(("hot", float(rng.choice([0, 0.5, 24, 24, 48, rng.randint(0, 500)]))))
    for g in ("a", "b", "c"):
        for _ in range(rng.randint(1, 40)):
            rows.append((g, float(rng.randint(-5, 5))))
    rows.append(("single", 7.0))
    rows.append(("a", None))
    rows.append(("nulls_only", None))
    return pd.DataFrame(rows, columns=["g", "v"])


def records(pdf: pd.DataFrame) -> list[tuple]:
    return [(g, None if v is None or v != v else float(v)) for g, v in pdf.itertuples(index=False, name=None)]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("rule", ["ceil", "floor"])
@pytest.mark.parametrize("width", [4096.0, 3.0])
def test_exact_quantiles_match_brute_force(spark, seed, rule, width):
    pdf = sample(seed)
    df = spark.createDataFrame(records(pdf), "g string, v double").repartition(5)
    got = exact_quantiles(df, ["g"], "v", PROBS, NAMES, rule=rule, width=width).toPandas()
    got = {r.g: (r.n, r["min"], r["max"], r.q25, r.q50, r.q75) for _, r in got.iterrows()}
    assert got == brute_quantiles(pdf, rule)


def test_approx_quantiles_within_rank_error(spark):
    pdf = sample(3)
    df = spark.createDataFrame(records(pdf), "g string, v double")
    got = approx_quantiles(df, ["g"], "v", PROBS, NAMES).toPandas()
    for _, row in got.iterrows():
        vals = sorted(pdf[(pdf.g == row.g)]["v"].dropna())
        n = len(vals)
        assert row.n == n and row["min"] == vals[0] and row["max"] == vals[-1]
        for p, name in zip(PROBS, NAMES, strict=True):
            target = max(1, math.ceil(p * n))
            positions = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert positions and min(abs(r - target) for r in positions) <= math.ceil(0.01 * n)


def test_pick_row_breaks_ties_in_order(spark):
    rows = [
        ("d1", 1, 5.0, "m2"),
        ("d1", 2, 3.0, "m2"),
        ("d1", 2, 3.0, "m1"),
        ("d1", 2, 1.0, "m0"),
        ("d2", 1, 9.0, "m9"),
    ]
    df = spark.createDataFrame(rows, "k string, day int, h double, m string").repartition(3)
    got = pick_row(df, ["k"], [("day", "desc"), ("h", "desc"), ("m", "asc")], ["day", "h", "m"]).toPandas()
    assert sorted(map(tuple, got.values.tolist())) == [("d1", 2, 3.0, "m1"), ("d2", 1, 9.0, "m9")]


@pytest.mark.parametrize("split_width", [None, 16])
def test_global_row_number_is_a_dense_total_order(spark, split_width):
    rng = random.Random(5)
    rows = [(rng.randint(-1000, 100000) * 7 + i % 7, rng.choice([0, 0, 0, 1, 2, 5])) for i in range(500)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "id int, f long").repartition(7)
    got = global_row_number(df, [("f", "desc"), ("id", "asc")], "rank", split_width=split_width).toPandas()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(int(r.id), int(r.f)) for r in got.sort_values("rank").itertuples()] == want
    assert sorted(got["rank"]) == list(range(1, len(rows) + 1))


def test_percent_share_adds_to_100(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long")
    got = {r.k: r.s for r in percent_share(df, "n", "s").collect()}
    assert got == {"a": 25.0, "b": 75.0}


def test_latest_pivot_takes_latest_and_leaves_gaps(spark):
    # Made-up run-log rows.
    rows = [
        ("Q1", "Parquet", "2024-01-01T00:00:00", 1.0),
        ("Q1", "Parquet", "2024-02-01T00:00:00", 2.0),
        ("Q1", "Parquet", "2024-02-01T00:00:00", 3.0),
        ("Q1", "CSV", "2024-01-05T00:00:00", 4.0),
        ("Q2", "Parquet", "2024-01-01T00:00:00", 5.0),
        ("Q3", "JSON", "2024-01-01T00:00:00", 6.0),
    ]
    df = spark.createDataFrame(rows, "q string, f string, t string, s double")
    got = {r.q: (r.Parquet, r.CSV) for r in latest_pivot(df, "q", "f", "s", "t", ["Parquet", "CSV"]).collect()}
    assert got == {"Q1": (3.0, 4.0), "Q2": (5.0, None), "Q3": (None, None)}


def test_global_row_number_split_follows_a_descending_second_key(spark):
    rows = [(i * 3 - 200, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, f long").repartition(5)
    got = global_row_number(df, [("f", "asc"), ("id", "desc")], "rank", split_width=10).toPandas()
    want = sorted(rows, key=lambda r: (r[1], -r[0]))
    assert [(int(r.id), int(r.f)) for r in got.sort_values("rank").itertuples()] == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    values=st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-3, 40).map(lambda x: x / 2)),
        min_size=1,
        max_size=300,
    ),
    rule=st.sampled_from(["ceil", "floor"]),
    width=st.sampled_from([0.75, 7.0, 4096.0]),
)
def test_exact_quantiles_property(spark, values, rule, width):
    pdf = pd.DataFrame(values, columns=["g", "v"])
    df = spark.createDataFrame(values, "g string, v double").repartition(4)
    got = exact_quantiles(df, ["g"], "v", PROBS, NAMES, rule=rule, width=width).toPandas()
    got = {r.g: (r.n, r["min"], r["max"], r.q25, r.q50, r.q75) for _, r in got.iterrows()}
    assert got == brute_quantiles(pdf, rule)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["k1", "k2", "k3"]),
            st.integers(0, 5),
            st.sampled_from([0.0, 0.5, 1.0, 24.0]),
            st.sampled_from(["m a", "m b", "m c "]),
        ),
        min_size=1,
        max_size=120,
    )
)
def test_pick_row_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "k string, day int, h double, m string").repartition(3)
    got = pick_row(df, ["k"], [("day", "desc"), ("h", "desc"), ("m", "asc")], ["day", "h", "m"]).collect()
    want = {}
    for k, day, h, m in sorted(rows, key=lambda r: (r[0], -r[1], -r[2], r[3])):
        want.setdefault(k, (k, day, h, m))
    assert sorted(tuple(r) for r in got) == sorted(want.values())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    ids=st.sets(st.integers(-5000, 5000), min_size=1, max_size=150),
    seed=st.integers(0, 1000),
    split_width=st.sampled_from([None, 1, 7, 100]),
)
def test_global_row_number_matches_sorting(spark, ids, seed, split_width):
    rng = random.Random(seed)
    rows = [(i, rng.choice([0, 0, 1, 3])) for i in sorted(ids)]
    df = spark.createDataFrame(rows, "id int, f long").repartition(5)
    got = global_row_number(df, [("f", "desc"), ("id", "asc")], "rank", split_width=split_width).collect()
    want = {r: n for n, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert {(r.id, r.f): r["rank"] for r in got} == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["Query1", "Query2", "Query3"]),
            st.sampled_from(["Parquet", "CSV", "JSON"]),
            st.sampled_from(["2024-10-01T10:00:00", "2024-10-01T10:00:01", "2024-11-05T09:59:59"]),
            st.sampled_from([1.5, 2.0, 12.25, 30.0]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_latest_pivot_matches_python(spark, rows):
    # Made-up run-log rows.
    df = spark.createDataFrame(rows, "q string, f string, t string, s double")
    got = {r.q: (r.Parquet, r.CSV) for r in latest_pivot(df, "q", "f", "s", "t", ["Parquet", "CSV"]).collect()}
    want = {}
    for q in {r[0] for r in rows}:
        cells = []
        for fmt in ("Parquet", "CSV"):
            runs = [(t, s) for qq, f, t, s in rows if qq == q and f == fmt]
            cells.append(max(runs)[1] if runs else None)
        want[q] = tuple(cells)
    assert got == want
