import math

import numpy as np

from blotter.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, top, every):
    valid = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(np.float64)).astype(int)) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = max(len(v) for _, v in valid)
    valid = [(i, np.pad(v, (0, size - len(v)))) for i, v in valid]
    out = []
    for q, (query, vector) in enumerate(valid):
        if query % every == 0:
            scores = sorted((-int(vector @ v), i) for n, (i, v) in enumerate(valid) if n != q)[:top]
            out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect())


def test_equals_a_comparison_of_all_rows(spark):
    r = np.random.default_rng(1)
    centres = r.normal(0, 1, (12, 16))
    vectors = [(centres[i % 12] * r.uniform(0.2, 2) + r.normal(0, 0.1, 16)).tolist() for i in range(3000)]
    vectors[500:1500] = [vectors[0]] * 1000  # a third are one vector, so ties decide
    rows = list(enumerate(vectors)) + [(6000, None), (6050, [1.0, None]), (6100, [math.nan] * 16), (6150, [math.inf] * 16), (None, vectors[3]), (50, vectors[7]), (6200, []), (6250, [3.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    assert found(nearest(df)) == expected(rows, 5, 50)


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 2.0]), (50, [0.5, 0.0]), (3, [0.0, 0.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    assert found(nearest(df)) == expected(rows, 5, 50)
    assert nearest(spark.createDataFrame([], SCHEMA)).count() == 0
