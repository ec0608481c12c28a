"""Test linear models against row-level NumPy references and their optimality conditions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from afterflight.models import kernels, robust
from afterflight.models.data import TrainingGroup, TrainingTable
from afterflight.models.kernels import KernelSupportVector
from afterflight.models.linear import ElasticNet, LeastSquares
from afterflight.models.robust import Huber, SupportVector
from afterflight.models.training import fit
from afterflight.plans import passes
from afterflight.plans.moments import Moments


def _fit_ridge(x, y, alpha):
    augmented_x = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1]))
    )[0]
    return y.mean() - x.mean(axis=0) @ weights, weights


def _fit_coordinate_descent(x, y, alpha, l1_ratio):
    centred = x - x.mean(axis=0)
    weights = np.zeros(x.shape[1])
    gram = centred.T @ centred / len(y)
    xy_cov = centred.T @ y / len(y)
    for _ in range(1500):
        for j in range(len(weights)):
            rho = xy_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(rho)
                * max(abs(rho) - alpha * l1_ratio, 0)
                / (gram[j, j] + alpha * (1 - l1_ratio))
            )
    return y.mean() - x.mean(axis=0) @ weights, weights


def _fit_reference_model(x, y, alpha, l1_ratio):
    return (
        _fit_coordinate_descent(x, y, alpha, l1_ratio)
        if l1_ratio
        else _fit_ridge(x, y, alpha)
    )


def _cross_validation_errors(x, y, alpha, l1_ratio):
    for fold in np.array_split(np.arange(len(y)), 5):
        intercept, weights = _fit_reference_model(
            np.delete(x, fold, axis=0), np.delete(y, fold), alpha, l1_ratio
        )
        yield np.mean((y[fold] - intercept - x[fold] @ weights) ** 2), y[fold].var()


def test_least_squares_returns_minimum_norm_solution():
    a = np.arange(20.0)
    weights = LeastSquares().solve(
        Moments.of(np.column_stack([a, 2 * a, np.full(20, 0.1), 5 * a + 1]))
    )
    np.testing.assert_allclose(weights, [1, 2, 0], atol=1e-10)


def test_lasso_converges_with_more_features_than_rows():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(8, 25)) * 10.0 ** rng.integers(-1, 4, 25)
    values[:, 1] = values[:, 0]
    weights = ElasticNet(0.001, 1).solve(Moments.of(values))
    centred = values - values.mean(axis=0)
    neg_gradient = centred[:, :-1].T @ (centred[:, -1] - centred[:, :-1] @ weights) / 8
    assert np.abs(neg_gradient).max() <= 0.001 * 1.01
    np.testing.assert_allclose(
        neg_gradient[weights != 0], 0.001 * np.sign(weights[weights != 0]), rtol=0.01
    )


def _huber_objective(x, y, intercept, weights, scale):
    z = np.abs(y - intercept - x @ weights) / scale
    return (
        scale + scale * np.where(z < 1.35, z**2, 2.7 * z - 1.35**2)
    ).sum() + 1e-4 * weights @ weights


def _fit_huber_irls_objective(x, y):
    design = np.column_stack([np.ones(len(y)), x])
    scale = y.std()
    abs_residuals = np.zeros(len(y))
    for _ in range(3000):
        sample_weights = np.minimum(1, 1.35 * scale / np.maximum(abs_residuals, 1e-300))
        penalty = np.diag([0, *[1e-4 * scale] * x.shape[1]])
        coefs = np.linalg.solve(
            (design.T * sample_weights) @ design + penalty,
            (design.T * sample_weights) @ y,
        )
        abs_residuals = np.abs(y - design @ coefs)
        scale = max(
            np.sqrt(np.mean(np.minimum(abs_residuals, 1.35 * scale) ** 2)), 1e-10
        )
    return _huber_objective(x, y, coefs[0], coefs[1:], scale)


def _svr_primal_objective(x, y, intercept, weights):
    return (
        np.maximum(np.abs(y - intercept - x @ weights) - 0.1, 0).sum()
        + weights @ weights / 2
    )


def _svr_dual_objective(x, y, intercept, weights):
    """Evaluate the dual objective at the Lagrange multipliers implied by the primal solution."""
    residuals = y - intercept - x @ weights
    on_margin = np.abs(np.abs(residuals) - 0.1) < 1e-4
    multipliers = np.sign(residuals) * (np.abs(residuals) > 0.1) * ~on_margin
    design = np.column_stack([np.ones(len(y)), x])
    multipliers[on_margin] = np.linalg.lstsq(
        design[on_margin].T, np.append(0, weights) - design.T @ multipliers
    )[0]
    assert np.abs(multipliers).max() <= 1 + 1e-6 and abs(multipliers.sum()) < 1e-5
    return (
        multipliers @ y
        - 0.1 * np.abs(multipliers).sum()
        - ((x.T @ multipliers) ** 2).sum() / 2
    )


def _make_training_group(x, y):
    block = passes.Block(np.arange(len(y), dtype=np.uint64), np.full(len(y), 5), y, x.T)
    return TrainingGroup(block, [f"x{i}" for i in range(x.shape[1])])


def test_huber_ignores_outliers_in_noiseless_data():
    x = np.column_stack([np.arange(40.0), np.arange(40.0) % 7])
    y = 3 + x @ [2, -1] + 500 * (np.arange(40) % 10 == 0)
    [model] = fit(_make_training_group(x, y), [Huber()])
    assert (model.intercept, *model.coefficients) == pytest.approx((3, 2, -1), abs=1e-4)
    assert 0 < model.error_scale < 1e-4


@pytest.mark.parametrize(
    "recipe", [Huber(), SupportVector(), replace(SupportVector(), c=100.0)]
)
@pytest.mark.parametrize("n_rows", [1, 2, 30])
def test_robust_models_fit_constant_target(recipe, n_rows):
    x = np.column_stack([np.arange(n_rows), np.zeros(n_rows)]).astype(float)
    [model] = fit(_make_training_group(x, np.full(n_rows, 4.0)), [recipe])
    assert (model.intercept, *model.coefficients) == pytest.approx((4, 0, 0), abs=1e-6)


def _exact_kernel_svr_predictions(x, y, x_test, c, epsilon):
    """Fit SVR on the full kernel matrix with SMO (maximal violating pair) and return predictions for `x_test`."""
    kernel = np.exp(
        -((np.vstack([x, x_test])[:, None] - x) ** 2).sum(axis=2)
        / (x.shape[1] * x.var())
    )
    multipliers = np.zeros(len(y))
    residuals = y.copy()
    while True:
        gains = np.where(
            multipliers < c,
            residuals - np.where(multipliers < 0, -epsilon, epsilon),
            -np.inf,
        )
        losses = np.where(
            multipliers > -c,
            residuals - np.where(multipliers > 0, epsilon, -epsilon),
            np.inf,
        )
        up, down = gains.argmax(), losses.argmin()
        if gains[up] - losses[down] < 1e-3:
            return kernel[len(y) :] @ multipliers + (gains[up] + losses[down]) / 2
        max_steps = (
            -alpha if alpha < 0 else c - alpha
            for alpha in (multipliers[up], -multipliers[down])
        )
        step = min(
            (gains[up] - losses[down]) / max(2 - 2 * kernel[up, down], 1e-12),
            *max_steps,
        )
        multipliers[[up, down]] += step, -step
        residuals -= step * (kernel[up] - kernel[down])


def _make_sinusoidal_data(n_rows):
    rng = np.random.default_rng(3)
    x = rng.standard_t(3, (n_rows, 3))
    return x, 5 * np.sin(1.5 * x).sum(axis=1) + rng.normal(0, 0.1, n_rows)


def _landmark_rbf_kernel(model, x):
    return np.exp(
        -model.gamma * ((np.array(model.landmarks)[:, None] - x) ** 2).sum(axis=2)
    )


def test_rbf_svr_matches_exact_solution_with_many_landmarks():
    x, y = _make_sinusoidal_data(600)
    [model] = fit(
        _make_training_group(x[:400], y[:400]), [KernelSupportVector(c=100.0)]
    )
    actual = model.intercept + model.weights @ _landmark_rbf_kernel(model, x[400:])
    expected = _exact_kernel_svr_predictions(x[:400], y[:400], x[400:], 100, 0.1)
    assert np.mean((actual - y[400:]) ** 2) == pytest.approx(
        np.mean((expected - y[400:]) ** 2), rel=0.01
    )
    assert len(model.landmarks) > 64


def test_landmarks_approximate_kernel_across_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(passes, "BLOCK_ROWS", 70)
    x, y = _make_sinusoidal_data(250)
    df = spark.createDataFrame(
        pd.DataFrame(x, columns=list("abc")).assign(y=y, row_id=range(250))
    )
    [model] = fit(TrainingTable(df, "abc", "y"), [KernelSupportVector()])
    factor = np.linalg.cholesky(_landmark_rbf_kernel(model, model.landmarks))
    assert (np.linalg.solve(factor, _landmark_rbf_kernel(model, x)) ** 2).sum(
        axis=0
    ) == pytest.approx(1, abs=1.01e-7)


def test_exceeding_max_landmarks_raises(monkeypatch):
    monkeypatch.setattr(kernels, "MAX_LANDMARKS", 20)
    with pytest.raises(ArithmeticError, match="more than 20 landmarks"):
        fit(_make_training_group(*_make_sinusoidal_data(100)), [KernelSupportVector()])


def test_wide_solver_hessian_is_symmetric_and_matches_base_solver():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 500))
    y = rng.normal(size=500)
    block = passes.Block(np.arange(500, dtype=np.uint64), np.full(500, 5), y, x)
    data = TrainingGroup(block, [f"x{i}" for i in range(60)])
    wide_hessian, base_hessian = (
        solver_cls(
            data.moments(data.everything), data.everything, robust.SupportVector()
        )
        .measure(block, None, {})
        .hessian
        for solver_cls in (robust.WideSupportVectorSolver, robust.SupportVectorSolver)
    )
    np.testing.assert_allclose(wide_hessian, base_hessian[0], atol=1e-9)
    np.testing.assert_array_equal(wide_hessian, wide_hessian.T)
