"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np

from gaugeflow.llm import neighbours
from gaugeflow.llm.neighbours import audited_recall, embedding_classes


def brute_force(rows, threshold=0.93):
    """Class and links of each row, from the full matrix of cosines."""
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) and y is not None and i is not None for i, v, y in rows]
    links = {n: set() for n in range(len(rows))}
    for a, (_, v, y) in enumerate(rows):
        for b in range(a):
            if usable[a] and usable[b] and y == rows[b][2] and len(v) == len(rows[b][1]):
                if np.dot(v, rows[b][1]) / np.linalg.norm(v) / np.linalg.norm(rows[b][1]) >= threshold:
                    links[a].add(b)
                    links[b].add(a)
    out = []
    for n in links:
        seen, todo = {n}, [n]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((rows[n][0], rows[n][0] if len(seen) == 1 else min(rows[m][0] for m in seen), len(links[n])))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(rng.standard_normal(16), int(rng.integers(2))) for _ in range(500)]
    rows += [(rows[n // 4][0] + 0.1 * rng.standard_normal(16), rows[n // 4][1]) for n in range(60)]
    rows += [(rows[0][0] + 0.15 * rng.standard_normal(16), rows[0][1]) for _ in range(300)]
    rows += [(rows[5][0], rows[5][1]), (rows[5][0] * 3, rows[5][1]), (rows[5][0], None), (np.zeros(16), 1), (rows[6][0][:8], rows[6][1])]
    listed = [(i, v.tolist(), y) for i, (v, y) in enumerate(rows)]
    listed += [(9000, None, 1), (9001, [], 1), (9002, [None, 1.0], 1), (9003, [float("nan")] * 16, 1), (9004, [float("inf")] * 16, 1), (None, listed[0][1], listed[0][2])]
    df = spark.createDataFrame(listed, "vec_id long, embedding array<double>, label int").withColumnRenamed("x", "y").repartition(4)
    got = sorted((tuple(r) for r in embedding_classes(df).collect()), key=str)
    wrong = [(g, e) for g, e in zip(got, brute_force(listed), strict=True) if g != e]
    assert len(wrong) <= 0.005 * len(listed), wrong[:5]


def test_empty_table(spark):
    assert embedding_classes(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_all_pairs_are_compared_when_audits_fail(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1300, 16))
    vectors[1000:] = vectors[:300] + 0.3 * rng.standard_normal((300, 16))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    # No audit reaches a recall of 2.
    found = embedding_classes(df, partitions=1, least_recall=2.0, most_audits=1)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(rows)


def test_audit_sees_isolated_pairs_beside_a_large_cluster(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([np.ones((300, 32)) + 0.01 * rng.standard_normal((300, 32)), np.repeat(rng.standard_normal((10, 32)), 2, axis=0)])
    vectors[300::2] += 0.01
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    first = spark.createDataFrame([(i, 1, 1, bytearray(u.tobytes())) for i, u in enumerate(units)], "id long, copies long, space long, unit binary")

    def recall(links_of_pairs):
        classes = spark.createDataFrame([(i, 0, 299 if i < 300 else links_of_pairs) for i in range(320)], "id long, class_id long, n_links long")
        return audited_recall(first, classes, 0.93, 320)

    assert recall(1) == 1.0
    assert recall(0) == 0.0


def test_descent_finds_what_the_start_misses(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((2400, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    aside = vectors[800:1600] - (vectors[800:1600] * vectors[:800]).sum(axis=1)[:, None] * vectors[:800]
    vectors[800:1600] = 0.935 * vectors[:800] + np.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")

    def recall():
        # Every audit passes, so neither further partitions nor a comparison of all pairs help.
        return embedding_classes(df, least_recall=0.0).where("n_links > 0").count() / 1600

    assert recall() >= 0.98
    monkeypatch.setattr(neighbours, "_refine", lambda lists, *_: (lists, []))
    assert recall() < 0.8
