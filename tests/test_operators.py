"""Domain-free operators against brute force on random made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from roadstar.operators.keys import dense_ids, extend_ids
from roadstar.operators.temporal import band_join, nearest_event

DAY = 86400


def random_rows(seed, n_probes=300, n_events=400):
    rng = random.Random(seed)
    keys = ["a", "b", "c", None]
    # Times cluster so that ties, exact-tolerance distances and bucket edges occur.
    grid = [i * 1800 for i in range(0, 200)] + [DAY - 1, DAY, DAY + 1, 2 * DAY]
    probes = [(rng.choice(keys), rng.choice(grid + [None])) for _ in range(n_probes)]
    events = [(rng.choice(keys), rng.choice(grid + [None]), rng.choice(["x", "y", "z", None]))
              for _ in range(n_events)]
    return probes, events


def brute_nearest(probes, events, tol):
    best = {}
    for k, t in set(probes):
        if k is None or t is None:
            continue
        cands = [(abs(t - et), et, d) for ek, et, d in events
                 if ek == k and et is not None and abs(t - et) < tol]
        if cands:
            dist = min(c[0] for c in cands)
            et = min(c[1] for c in cands if c[0] == dist)
            descs = [c[2] for c in cands if c[0] == dist and c[1] == et]
            d = None if None in descs else min(descs)
            best[(k, t)] = (et, d, dist)
        else:
            best[(k, t)] = (None, None, None)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_event_matches_brute_force(spark, seed):
    probes, events = random_rows(seed)
    p = spark.createDataFrame(probes, "k string, t bigint")
    e = spark.createDataFrame(events, "k string, et bigint, d string")
    # Reduce to one event per time with NULL first, as the fact load does.
    reduced = e.groupBy("k", "et").agg(F.min(F.struct("d")).alias("m")).select("k", "et", "m.d")
    got = {(r["k"], r["t"]): (r["et"], r["d"], r["distance"])
           for r in nearest_event(p, reduced, "k", "t", "et", DAY, ["d"]).collect()}
    assert got == brute_nearest(probes, events, DAY)


@pytest.mark.parametrize("seed", [4, 5])
def test_band_join_matches_plain_join(spark, seed):
    probes, events = random_rows(seed)
    left = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(probes)], "i int, k string, t bigint")
    right = spark.createDataFrame([(j, k, t, d) for j, (k, t, d) in enumerate(events)],
                                  "j int, ek string, et bigint, d string")
    got = sorted((r["i"], r["j"]) for r in band_join(left, right, "k", "ek", "t", "et", DAY).collect())
    expected = sorted((i, j) for i, (k, t) in enumerate(probes) for j, (ek, et, _) in enumerate(events)
                      if k is not None and k == ek and t is not None and et is not None
                      and abs(t - et) < DAY)
    assert got == expected


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rng = random.Random(9)
    # Made-up keys with NULL parts, repeated case variants and non-ASCII text.
    values = ["A1", "a1", "Ä1", "B", None, "", " B"]
    rows = list({(rng.choice(values), rng.choice(values)) for _ in range(200)})
    df = spark.createDataFrame(rows, "x string, y string")
    runs = []
    for parts in (1, 3, 16, None):
        ids = dense_ids(df.repartition(parts or 5), ["x", "y"], "id", partitions=parts).collect()
        runs.append({(r["x"], r["y"]): r["id"] for r in ids})
    assert runs[0] == runs[1] == runs[2] == runs[3]
    ordered = sorted(rows, key=lambda r: tuple((v is not None, (v or "").encode()) for v in r))
    assert [runs[0][r] for r in ordered] == list(range(1, len(rows) + 1))


def test_extend_ids_keeps_existing_and_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "b"), (2, "d")], "id bigint, k string")
    batch = spark.createDataFrame([("a",), ("d",), ("e",), (None,)], "k string")
    new = {r["k"]: r["id"] for r in extend_ids(existing, batch, ["k"], "id").collect()}
    assert new == {None: 3, "a": 4, "e": 5}
    merged = existing.unionByName(spark.createDataFrame([(v, k) for k, v in new.items()], "id bigint, k string"))
    assert extend_ids(merged, batch, ["k"], "id").count() == 0


def test_overlap_join_equals_all_pairs(spark):
    import random
    from roadstar.operators.intervals import overlap_join
    rng = random.Random(11)

    def made_up(n):
        rows = []
        for i in range(n):
            start = rng.randrange(-5000, 5000)
            rows.append((i, rng.choice("xxy"), start, start + rng.choice([0, 0, 1, 30, 1023, 1024, 9000, -5])))
        return rows + [(n, None, 0, 9), (n + 1, "x", None, 9), (n + 2, "x", 0, None)]

    a, b = made_up(150), made_up(120)
    schema = "id int, k string, s long, e long"
    got = overlap_join(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), "k", "s", "e")
    whole = lambda rows: [r for r in rows if None not in r and r[2] <= r[3]]
    expected = sorted((l[0], r[0]) for l in whole(a) for r in whole(b) if l[1] == r[1] and l[2] <= r[3] and r[2] <= l[3])
    assert sorted((r["left"]["id"], r["right"]["id"]) for r in got.collect()) == expected
    assert overlap_join(spark.createDataFrame([], schema), spark.createDataFrame(b, schema), "k", "s", "e").count() == 0
