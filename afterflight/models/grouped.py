"""Per-group linear regression that scales to millions of groups of any size.

A standard aggregation reduces each group to its cross-products, and the normal equations are then solved with column
expressions. No group is ever collected into a single task, and all computation stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterflight.functions.sql import (
    all_of,
    extend,
    number,
    quoted,
    stack_records,
    aggregate_by,
    has_multiple_values,
)
from afterflight.operators.rows import drop_incomplete_rows
from afterflight.operators.series import (
    add_daily_adstock,
    adstock_column_name,
    aggregate_daily_totals,
)
from afterflight.plans.joins import join_lookup
from afterflight.plans.staging import materialize

CANDIDATE_DECAY_RATES = (0.3, 0.5, 0.7, 0.9)
# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_regression_by_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    alpha: float = 0.0,
) -> DataFrame:
    """Fit least squares per group with L2 penalty ``alpha`` and an unpenalised intercept. Rows must be complete.

    Returns the keys, ``n_rows``, ``intercept``, ``<feature>_coefficient``, ``error`` (residual sum of squares) and
    ``deviation`` (total sum of squares). The intercept, coefficients and error are null if the solution is not unique.
    """
    value_exprs = [f"double({quoted(name)})" for name in (*features, target)]
    target_idx = len(features)
    aggregates = {"n_rows": "count(*)"}
    for i, a in enumerate(value_exprs):
        aggregates[f"mean_{i}"] = f"avg({a})"
        for j, b in enumerate(value_exprs[i:], start=i):
            penalty = number(alpha if i == j < target_idx else 0)
            aggregates[f"s_{i}_{j}"] = (
                f"IF({has_multiple_values(a)} AND {has_multiple_values(b)}, covar_pop({a}, {b}) * count(*), 0) + {penalty}"
            )
    equations_df = extend(
        aggregate_by(df, keys, aggregates),
        {f"size_{i}": f"s_{i}_{i}" for i in range(target_idx + 1)},
    )

    # Gaussian elimination leaves the minimum of the penalised objective in the bottom-right matrix entry.
    for p in range(target_idx):
        equations_df = extend(
            equations_df,
            {
                f"s_{i}_{j}": f"s_{i}_{j} - s_{p}_{i} * try_divide(s_{p}_{j}, s_{p}_{p})"
                for i in range(p + 1, target_idx + 1)
                for j in range(i, target_idx + 1)
            },
        )
    is_full_rank = all_of(
        f"s_{i}_{i} > {number(0 if alpha else _COLLINEARITY_TOLERANCE)} * size_{i}"
        for i in range(target_idx)
    )
    for i in reversed(range(target_idx)):
        solved_terms = "".join(
            f" - s_{i}_{j} * w_{j}" for j in range(i + 1, target_idx)
        )
        equations_df = extend(
            equations_df,
            {
                f"w_{i}": f"IF({is_full_rank}, (s_{i}_{target_idx}{solved_terms}) / s_{i}_{i}, NULL)"
            },
        )

    l2_penalty = " + ".join(
        f"{number(alpha)} * w_{i} * w_{i}" for i in range(target_idx)
    )
    return equations_df.selectExpr(
        *map(quoted, keys),
        "n_rows",
        f"mean_{target_idx}{''.join(f' - w_{i} * mean_{i}' for i in range(target_idx))} AS intercept",
        *(
            f"w_{i} AS {quoted(name + '_coefficient')}"
            for i, name in enumerate(features)
        ),
        f"abs(s_{target_idx}_{target_idx} - ({l2_penalty})) AS error",
        f"size_{target_idx} AS deviation",
    )


def fit_ridge_by_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    alpha: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression on the complete rows of each non-null key and report its in-sample ``rmse`` and ``r2``.

    For near-perfect fits, rounding in the cross-products dominates the error, so it is recomputed from row-level
    residuals. Such groups are rare and usually tiny.
    """
    complete_df = materialize(
        drop_incomplete_rows(df, [*keys, *features, target]).select(
            *map(quoted, (*keys, *features, target))
        )
    )
    fits_df = materialize(
        fit_regression_by_group(complete_df, keys, features, target, alpha)
    )
    near_perfect_df = join_lookup(
        complete_df, fits_df.filter("error < 1e-4 * deviation"), keys
    ).filter("intercept IS NOT NULL")
    residual_expr = (
        quoted(target)
        + " - intercept"
        + "".join(f" - {quoted(f)} * {quoted(f + '_coefficient')}" for f in features)
    )
    sse_df = aggregate_by(
        near_perfect_df, keys, {"summed_error": f"sum(pow({residual_expr}, 2))"}
    )
    sse_expr = "coalesce(summed_error, error)"
    metric_exprs = {
        "rmse": f"sqrt({sse_expr} / n_rows)",
        "r2": f"1 - try_divide({sse_expr}, deviation)",
    }
    return extend(fits_df.join(sse_df, list(keys), "left"), metric_exprs).drop(
        "error", "summed_error", "deviation"
    )


def select_decay_rate(
    df: DataFrame,
    key: str,
    spend_col: str,
    controls: Sequence[str],
    target: str,
    decay_rates: Sequence[float] = CANDIDATE_DECAY_RATES,
    min_days: int = 14,
) -> DataFrame:
    """Score each decay rate per key by regressing the daily target on the adstocked spend and the controls.

    ``is_best`` flags the rate with the highest ``r2``. Ties go to the lowest rate, which decays fastest.
    """
    columns = [spend_col, *controls, target]
    daily_df = add_daily_adstock(
        aggregate_daily_totals(drop_incomplete_rows(df, columns), [key], columns),
        [key],
        [spend_col],
        decay_rates,
    )
    rate_records = (
        {
            "decay_pct": str(int(r * 100)),
            "adstock": quoted(adstock_column_name(spend_col, r)),
        }
        for r in decay_rates
    )
    candidates_df = daily_df.selectExpr(
        *map(quoted, (key, *controls, target)), stack_records(rate_records)
    )
    fits_df = fit_regression_by_group(
        candidates_df, [key, "decay_pct"], ["adstock", *controls], target
    ).filter(f"n_rows >= {min_days}")
    scored_df = fits_df.selectExpr(
        quoted(key),
        "decay_pct",
        "n_rows AS n_days",
        "IF(deviation > 0, adstock_coefficient, NULL) AS adstock_coefficient",
        "1 - try_divide(error, deviation) AS r2",
    )
    key_window = f"OVER (PARTITION BY {quoted(key)})"
    flagged_df = extend(scored_df, {"leads": f"r2 >= max(r2) {key_window} - 1e-9"})
    return extend(
        flagged_df,
        {"is_best": f"decay_pct <=> min(IF(leads, decay_pct, NULL)) {key_window}"},
    ).drop("leads")
