"""Aggregate expressions for correlation and simple linear regression.

Spark's own ``corr`` raises on zero variance under ANSI mode; these forms
return NULL instead, which is the defined answer for degenerate input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson's r over rows where both values are non-NULL; NULL when fewer
    than two rows or either variance is zero."""
    x, y = F.col(x) if isinstance(x, str) else x, F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    r = F.covar_pop(xs, ys) / (F.sqrt(vx) * F.sqrt(vy))
    return F.when((n >= 2) & (vx > 0) & (vy > 0), r)


def ols_fit(x: str | Column, y: str | Column) -> list[Column]:
    """Ordinary least squares of ``y`` on ``intercept + slope * x``.

    Returns ``[slope, intercept, r2]`` aggregate columns, each NULL when fewer
    than two rows remain or either variable has zero variance. For a simple
    regression the coefficient of determination is the squared correlation.
    """
    x, y = F.col(x) if isinstance(x, str) else x, F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    cov = F.covar_pop(xs, ys)
    slope = cov / vx
    intercept = F.avg(ys) - slope * F.avg(xs)
    r2 = (cov * cov) / (vx * vy)
    return [F.when(ok, slope).alias("slope"), F.when(ok, intercept).alias("intercept"),
            F.when(ok, r2).alias("r2")]
