"""Keyed random draws: reproducible, whatever the partitioning or row order.

Each draw hashes a salt, the seed and the columns that identify a row, so the same row gets
the same draw on every rerun and every executor.  Different purposes use different salts so
that, for instance, the train/test split and the fold assignment are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(salt: str, seed: int, *identity) -> Column:
    """A uniform number in [0, 1) drawn from the row's identity columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def poisson(mean: Column | float, u: Column, max_mean: float = 500.0) -> Column:
    """Inverse Poisson CDF: the smallest k whose cumulative probability reaches ``u``.

    Runs inside the JVM as one ``aggregate`` over a short sequence; means above ``max_mean``
    are refused because ``exp(-mean)`` would underflow.
    """
    lam = mean if isinstance(mean, Column) else F.lit(float(mean))
    limit = F.ceil(lam + F.lit(12.0) * F.sqrt(lam) + F.lit(12.0)).cast("int")
    start = F.struct(
        F.lit(0).alias("k"),
        F.exp(-lam).alias("p"),
        F.exp(-lam).alias("c"),
    )

    def step(acc, _i):
        nxt = acc["p"] * lam / (acc["k"] + F.lit(1)).cast("double")
        return F.when(acc["c"] >= u, acc).otherwise(
            F.struct((acc["k"] + F.lit(1)).alias("k"), nxt.alias("p"), (acc["c"] + nxt).alias("c"))
        )

    k = F.aggregate(F.sequence(F.lit(1), limit), start, step, lambda acc: acc["k"])
    return F.when(lam > F.lit(max_mean), F.raise_error(F.lit("Poisson mean too large"))).otherwise(
        F.when(lam <= F.lit(0.0), F.lit(0)).otherwise(k)
    )


def bucket(salt: str, seed: int, buckets: int, *identity) -> Column:
    """An integer in ``[0, buckets)``, uniform over rows, from the row's identity columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    return F.pmod(F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols), F.lit(buckets)).cast("int")
