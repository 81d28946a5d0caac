"""One malformed vector must not shut out all others."""

import numpy as np
from pyspark.sql import functions as F

from cadence.llm import nearest_vectors


def test_most_frequent_length_takes_part(spark):
    """Invented unit vectors and one with an extra component; an empty table has no neighbours."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame([*rows, (60, [1.0] * 9)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=59).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(q, i) for q in (0, 20, 40) for i in range(60) if i != q}
    assert nearest_vectors.nearest_vectors(table.where("false"), F.lit(True)).count() == 0
