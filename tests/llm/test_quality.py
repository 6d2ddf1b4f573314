import os

import numpy as np

from quarry.llm import quality
from tests.llm.corpus import ODD, documents


def test_scores_separate_the_labels_of_held_out_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = quality.document_quality(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    held = [(labels[r["doc_id"]], r["predicted"], r["score"]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    real, predicted, scores = map(np.array, zip(*held, strict=True))
    assert (real == predicted).mean() > 0.97
    assert (predicted[real == 1] == 1).mean() > 0.98
    assert scores[real == 1].mean() > scores[real == 0].mean() + 0.8


def test_density_matches_the_formula():
    rng = np.random.default_rng(1)
    sides = [rng.normal(m, s, (500, 3)) for m, s in ((0, 1), (1, 2))]
    model = quality.Discriminant([(len(x), x.sum(axis=0), x.T @ x) for x in sides], shrinkage=0.3)
    at = rng.normal(0, 2, (5, 3))
    logs = []
    every = np.concatenate(sides)
    for x in sides:
        z = (x - every.mean(axis=0)) / every.std(axis=0)
        c = np.cov(z.T, bias=True)
        c = 0.7 * c + 0.3 * np.trace(c) / 3 * np.eye(3)
        d = (at - every.mean(axis=0)) / every.std(axis=0) - z.mean(axis=0)
        logs.append(-0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(c), d) - 0.5 * np.log(np.linalg.det(c)))
    assert np.allclose(model.score(at), 1 / (1 + np.exp(logs[0] - logs[1])), atol=1e-5)


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}
    some = spark.createDataFrame([(i, i % 2, "clash") for i in range(1, 9)] + [(None, 1, ""), (3, None, "")], "doc_id long, quality int, text string")
    found = quality.score_quality(docs, some).collect()
    assert len(found) == len(ODD) and all(0 <= r["score"] <= 1 for r in found)
    assert quality.score_quality(documents(spark, []), some).count() == 0
