"""Distribution tails and the Shapiro-Wilk statistic, with numpy and the standard library.

Spark SQL has no normal, Student or F distribution functions, and SciPy is not
a dependency.  These helpers turn already-reduced statistics (one row per
experiment) into p-values; they are wrapped as Arrow-batched pandas UDFs and
never see fact rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_STD = NormalDist()


def normal_sf(z):
    """Upper tail of the standard normal."""
    z = np.asarray(z, dtype=float)
    return np.vectorize(lambda v: 0.5 * math.erfc(v / math.sqrt(2.0)) if np.isfinite(v) else (0.0 if v > 0 else 1.0))(z)


def _betacf(a, b, x, iters=300, eps=1e-15):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < eps):
            break
    return h


def betainc(a, b, x):
    """Regularised incomplete beta I_x(a, b), elementwise (continued fraction)."""
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    a, b, x = a.copy(), b.copy(), x.copy()
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lg = np.vectorize(math.lgamma)
        lbt = lg(am + bm) - lg(am) - lg(bm) + am * np.log(xm) + bm * np.log1p(-xm)
        front = np.exp(lbt)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def t_two_sided_p(t, df):
    """Two-sided p-value of Student's t with (possibly fractional) degrees of freedom."""
    t = np.asarray(t, float)
    df = np.asarray(df, float)
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_sf(f, df1, df2):
    """Upper tail of the F distribution."""
    f = np.asarray(f, float)
    df1 = np.asarray(df1, float)
    df2 = np.asarray(df2, float)
    return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


# Royston (1995) polynomial coefficients for the Shapiro-Wilk weights and p-value (AS R94).
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def _poly(coefs, x):
    return sum(c * x**i for i, c in enumerate(coefs))


def shapiro_wilk(values) -> tuple[float, float]:
    """W and its p-value for one sample (3 <= n; calibrated up to n = 5000)."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3:
        return (float("nan"), float("nan"))
    half = n // 2
    if n == 3:
        a = np.array([math.sqrt(0.5)])
    else:
        m = np.array([_STD.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        summ2 = float(np.sum(m * m))
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a1 = _poly(SW_C1, rsn) - m[0] / ssumm2
        a = np.empty(half)
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly(SW_C2, rsn)
            fac = math.sqrt((summ2 - 2.0 * m[0] ** 2 - 2.0 * m[1] ** 2) / (1.0 - 2.0 * a1**2 - 2.0 * a2**2))
            a[0], a[1] = a1, a2
            start = 2
        else:
            fac = math.sqrt((summ2 - 2.0 * m[0] ** 2) / (1.0 - 2.0 * a1**2))
            a[0] = a1
            start = 1
        for i in range(start, half):
            a[i] = -m[i] / fac
    spread = x[::-1][:half] - x[:half]
    ssq = float(np.sum((x - x.mean()) ** 2))
    if ssq == 0:
        return (float("nan"), float("nan"))
    w = min(1.0, float(np.sum(a * spread)) ** 2 / ssq)
    if n == 3:
        p = (6.0 / math.pi) * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return (w, max(0.0, p))
    y = math.log(1.0 - w) if w < 1 else -math.inf
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return (w, 1e-99)
        y = -math.log(gamma - y)
        mean = _poly(SW_C3, n)
        sd = math.exp(_poly(SW_C4, n))
    else:
        xx = math.log(n)
        mean = _poly(SW_C5, xx)
        sd = math.exp(_poly(SW_C6, xx))
    return (w, float(normal_sf((y - mean) / sd)))


@F.pandas_udf(DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided_p(t.to_numpy(float), df.to_numpy(float)))


@F.pandas_udf(DoubleType())
def f_p_value(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    return pd.Series(f_sf(f.to_numpy(float), df1.to_numpy(float), df2.to_numpy(float)))


@F.pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    return pd.Series(2.0 * normal_sf(np.abs(z.to_numpy(float))))
