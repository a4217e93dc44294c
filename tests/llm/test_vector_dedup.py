import numpy as np

from canopy.llm import vector_dedup


def expected(rows, limit):
    units = {}
    for i, v, label in rows:
        if label is not None and v is not None and None not in v and np.isfinite(v).all() and any(v):
            units[i] = (np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)), label)
    group, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}
    for i, (u, a) in units.items():
        for j, (w, b) in units.items():
            if i < j and a == b and u @ w >= limit:
                links[i] += 1
                links[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return sorted((i, links[i], group[i], group[i] == i) for i in group)


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = [b + rng.normal(size=8) * s for b in base for s in (0, 0, 0.1, 0.2, 0.3, 0.5)]
    values = [np.float32(v).tolist() for v in vectors]
    values += [values[0]] * 30 + [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i * 3, v, [0, 1, 1, None][k]) for (i, v), k in zip(enumerate(values), rng.integers(0, 4, len(values)))]
    rng.shuffle(rows)
    rows = [(int(i), v, k) for i, v, k in rows]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(5)
    assert sorted(map(tuple, vector_dedup.near_vectors(table).collect())) == expected(rows, 0.93)
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0
