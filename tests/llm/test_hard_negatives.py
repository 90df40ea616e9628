import math
import random

from pyspark.sql import functions as F

from quarry.llm.hard_negatives import hard_negatives
from quarry.llm.queries import mined_negatives


def mined(rows, every=100, positives=5, negatives=10, low=30, high=90):
    """Every row scored for every anchor."""
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, own, a in rows:
        if anchor % every:
            continue
        scored = sorted((-dot(a, v), i, label) for i, label, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fitting = [s for s in scored if s[2] != own and low * -score <= 100 * -s[0] <= high * -score][:negatives]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting, 1)]
    return sorted(out)


def vectors(n=1_500, dims=6, seed=3):
    """Clusters with many equal vectors, one label far larger than the others."""
    r = random.Random(seed)
    centres = [[r.gauss(0, 0.3) for _ in range(dims)] for _ in range(12)]
    return [(k, r.choice([0, 0, 0, 1, 2, 3, 9]), [c + (r.random() < 0.5) * r.gauss(0, 0.1) for c in r.choice(centres)]) for k in range(n)]


def test_equals_scoring_every_row(spark, tmp_path):
    rows = vectors()
    odd = [(10_000, None, [1.0] * 6), (10_100, 1, None), (10_200, 1, [0.1, None, 1.0, 1.0, 1.0, 1.0]), (10_300, 1, [float("nan")] * 6), (10_400, 1, [float("inf")] * 6)]
    schema = "vec_id long, embedding array<float>, label int, anchor_id long, rank int"
    given = spark.createDataFrame([(i, v, label, 7, 7) for i, label, v in rows + odd], schema)
    given.write.parquet(f"{tmp_path}/embeddings.parquet")
    exact = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in given.collect() if r.vec_id < 10_000}
    wanted = mined([(i, (label + 1) % 10 if i % 7 == 0 else label, exact[i]) for i, label, _ in rows])
    assert wanted and sorted(tuple(r) for r in mined_negatives(spark, str(tmp_path)).collect()) == wanted

    own = spark.createDataFrame([(i, label, exact[i]) for i, label, _ in rows], "vec_id long, label int, vector array<long>")
    found = hard_negatives(own, F.col("vec_id") % 300 == 0, 2, 4, 50, 100, leaf=8).collect()
    assert sorted(map(tuple, found)) == mined([(i, label, exact[i]) for i, label, _ in rows], 300, 2, 4, 50, 100)


def test_odd_rows(spark):
    schema = "vec_id long, label int, vector array<long>"
    anchor = F.col("vec_id") == 0
    rows = [(0, 1, [3, 4]), (0, 1, [3, 4]), (0, 0, [9, 9]), (1, 1, [3]), (2, 2, [1, 1]), (3, 2, [1, 1, 5]), (4, 2, []), (None, 2, [1, 1]), (5, None, [1, 1])]
    found = hard_negatives(spark.createDataFrame(rows, schema), anchor).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2, 9, 7), (0, 1, 2, 3, 9, 7)]
    large = [(0, 1, [2**40, 1]), (1, 1, [2**15, 1]), (2, 2, [2**14, 0])]  # beyond what floats hold exactly
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame(large, schema), anchor).collect()] == [(0, 1, 1, 2, 2**55 + 1, 2**54)]
    for none in ([], [(0, 1, [1])], [(0, 1, [1]), (1, 1, [-1]), (2, 2, [1])]):
        assert hard_negatives(spark.createDataFrame(none, schema), anchor).count() == 0
