"""Whitening against a full eigendecomposition, on small vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from audra.llm import whitening


def vectors(spark, rows, kind="array<double>"):
    return spark.createDataFrame([(k, r if r is None else [float(v) if v is not None else None for v in r]) for k, r in enumerate(rows)], f"id long, v {kind}")


@pytest.mark.parametrize("spread", [np.linspace(5, 1, 40), np.repeat([9.0, 1.0], [3, 37]), 0.7 ** np.arange(40)])
def test_components_equal_a_full_decomposition(spark, spread):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 40)) * np.sqrt(spread) @ np.linalg.qr(rng.standard_normal((40, 40)))[0] + 1000
    table = vectors(spark, x.tolist())
    model = whitening.fit_whitening(table.select("v"), 4)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-10) and np.isclose(model.total, values.sum())
    assert np.allclose(np.abs((model.components * axes[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-10)
    done = whitening.whiten(table, "v", model)
    assert whitening.identity_error(done.select("whitened"), 4) < 1e-10
    one = done.filter("id = 7").first()
    assert np.allclose(one.whitened, (x[7] - x.mean(axis=0)) @ model.components / np.sqrt(model.variances))


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    table = vectors(spark, [[1, 2], [1, 2], [3, 1], None, [], [1, None], [nan, 1], [1, -inf], [1, 2, 3], [5, 5]])
    assert [r.id for r in whitening.finite_vectors(table, "v").orderBy("id").collect()] == [0, 1, 2, 9]


@pytest.mark.parametrize("rows", [[], [[2, 2, 2]], [[4, 4], [4, 4]]])
def test_rows_without_variance_have_no_components(spark, rows):
    table = vectors(spark, rows)
    model = whitening.fit_whitening(table.select("v"))
    assert not len(model.variances) and [r.whitened for r in whitening.whiten(table, "v", model).collect()] == [[]] * len(rows)


def test_query_reports_exact_deviations(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [*rng.standard_normal((50, 12)).tolist(), None]
    table = vectors(spark, rows, "array<float>").select(F.col("id").alias("vec_id"), F.col("v").alias("embedding"), F.lit("clash").alias("whitened"), F.lit(1).alias("steps"))
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    steps = np.floor(np.float32(rows[:-1]).astype(float) * 1024).astype(int) + 100_000
    exact = ((50 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == 50 * 8 and all(r.n == 50 and r.deviation == exact[r.vec_id] and r.identity_error < 1e-10 for r in got)
    values = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1]
    assert all(np.isclose(r.explained, values[r.component - 1] / values.sum()) for r in got)
