"""ordered_scan against a brute-force scan in Python, with one group holding most rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendstar.operators.ordered_scan import ordered_scan


def test_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if rng.random() < 0.6 else f"g{rng.randint(0, 40)}"
        rows.append((g, rng.randint(0, 500), i, float(rng.randint(-5, 20)), rng.choice(["a", "b", "c"])))
    df = spark.createDataFrame(rows, "g string, o int, tie int, v double, name string")
    out = ordered_scan(
        df,
        keys=["g"],
        order=[F.col("o").desc(), F.col("tie").asc()],
        sums={"run_v": "v"},
        lags={"prev_name": "name"},
        leads={"next_tie": "tie"},
        row_number="rn",
        slices=7,
    ).collect()

    expected = {}
    by_group: dict[str, list] = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for g, items in by_group.items():
        items.sort(key=lambda r: (-r[1], r[2]))
        total = 0.0
        for i, r in enumerate(items):
            total += r[3]
            prev_name = items[i - 1][4] if i > 0 else None
            next_tie = items[i + 1][2] if i + 1 < len(items) else None
            expected[r[2]] = (i + 1, total, prev_name, next_tie)
    got = {r["tie"]: (r["rn"], r["run_v"], r["prev_name"], r["next_tie"]) for r in out}
    assert got == expected


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 20), st.integers(-3, 3)),
        min_size=1,
        max_size=300,
    ),
    slices=st.integers(1, 9),
)
def test_running_sums_match_brute_force_for_any_input(spark, rows, slices):
    data = [(g, o, i, v) for i, (g, o, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, o int, tie int, v int")
    out = ordered_scan(
        df.repartition(3), keys=["g"], order=["o", "tie"], sums={"run": "v"}, lags={"prev": "tie"}, row_number="rn", slices=slices
    ).collect()
    expected = {}
    for g in {r[0] for r in data}:
        items = sorted((r for r in data if r[0] == g), key=lambda r: (r[1], r[2]))
        total = 0
        for i, r in enumerate(items):
            total += r[3]
            expected[r[2]] = (i + 1, total, items[i - 1][2] if i else None)
    assert {r["tie"]: (r["rn"], r["run"], r["prev"]) for r in out} == expected


def test_a_null_key_is_one_group_over_all_slices(spark):
    df = spark.createDataFrame([(None, i) for i in range(20)], "g string, v int")
    rows = ordered_scan(df, keys=["g"], order=["v"], sums={"total": "v"}, row_number="rn", slices=4).orderBy("v").collect()
    assert [r["rn"] for r in rows] == list(range(1, 21))
    assert rows[-1]["total"] == sum(range(20))
