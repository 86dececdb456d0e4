"""Statistical column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 26.2.17: coefficients of the polynomial approximation of the normal CDF.
AS_P = 0.2316419
AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(x) -> Column:
    """Standard normal CDF by Abramowitz and Stegun 26.2.17 (absolute error below 7.5e-8); NULL stays NULL."""
    x = F.col(x) if isinstance(x, str) else x
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * z)
    poly = t * (F.lit(AS_B[0]) + t * (F.lit(AS_B[1]) + t * (F.lit(AS_B[2]) + t * (F.lit(AS_B[3]) + t * F.lit(AS_B[4])))))
    upper = F.lit(1.0) - F.exp(-z * z / 2.0) / F.lit((2.0 * 3.141592653589793) ** 0.5) * poly
    return F.when(x >= 0, upper).otherwise(F.lit(1.0) - upper)
