"""Kolmogorov-Smirnov p-values.

``ks_limit_pvalue`` is the survival function of the limiting Kolmogorov
distribution as a Column expression, Q(z) = 2 * sum_{k>=1} (-1)^(k-1)
exp(-2 k^2 z^2), evaluated at z = D * sqrt(n m / (n + m)). For z < 1 the
equivalent theta-function form 1 - sqrt(2 pi)/z * sum exp(-(2k-1)^2 pi^2 /
(8 z^2)) converges faster and is used instead.

``ks_exact_pvalue`` is the exact two-sided p-value under the null by counting
lattice paths (Hodges 1958): with integer counts, the statistic is
D = dnum / (n m) and a path from (0, 0) to (n, m) stays inside when every
point (i, j) has |i m - j n| < dnum. The p-value is the share of the
C(n + m, n) paths that leave.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def ks_limit_pvalue(z: Column) -> Column:
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / z * sum(
        (F.exp(F.lit(-((2 * k - 1) ** 2) * math.pi**2 / 8.0) / (z * z)) for k in range(1, 8)),
        F.lit(0.0),
    )
    large = F.lit(2.0) * sum(
        (F.lit(float((-1) ** (k - 1))) * F.exp(F.lit(-2.0 * k * k) * z * z) for k in range(1, 21)),
        F.lit(0.0),
    )
    p = F.when(z <= 0, F.lit(1.0)).when(z < 1.0, small).otherwise(large)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def ks_exact_pvalue(n: int, m: int, dnum: int) -> float:
    """P(D >= dnum / (n m)) under the null, by exact path counting."""
    if n <= 0 or m <= 0:
        return float("nan")
    if dnum <= 0:
        return 1.0
    total = math.comb(n + m, n)
    # inside[j]: paths from the origin to (i, j) that stayed strictly inside.
    inside = [0] * (m + 1)
    for i in range(n + 1):
        for j in range(m + 1):
            if abs(i * m - j * n) >= dnum:
                inside[j] = 0
            elif i == 0 and j == 0:
                inside[j] = 1
            else:
                up = inside[j] if i > 0 else 0
                left = inside[j - 1] if j > 0 else 0
                inside[j] = up + left
    stayed = inside[m]
    return float(Fraction(total - stayed, total))
