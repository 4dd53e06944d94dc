"""Whiten embeddings along the principal components of their exact covariance.

Vectors are put on an integer grid, so that their scatter matrix is a matrix of integers without any rounding. Its
characteristic polynomial is found modulo many primes, each by Hessenberg reduction, and put together by Chinese
remaindering. All its roots are real, so counting sign changes isolates each of them to any precision, and inverse
iteration in long fixed-point numbers gives the components. Primes and components are spread over Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.staging import staged

STEPS, OFFSET = 64, 1_000_000  # an entry c lies at floor(STEPS * c) + OFFSET
LIMIT = 2.0 ** 62  # places this far out don't fit a long
LIMB = 22  # bits of the parts whose products are summed exactly in floating point
CHUNK = 512  # rows whose products of parts stay below 2**53
DIGIT = 40  # bits of the digits in which Spark adds up long integers
PRECISE = 160  # bits below the largest possible root to which roots are isolated


# ---------------------------------------------------------------- vectors on the grid


def _grid(vectors: pd.Series) -> tuple[np.ndarray, list[np.ndarray]]:
    """(whether each row has a usable vector, the places without OFFSET of those that do)."""
    usable, found = np.zeros(len(vectors), bool), []
    for k, v in enumerate(vectors):
        if v is None or not len(v):
            continue
        at = np.floor(np.asarray(v, np.float64) * STEPS)  # a missing entry is NaN here
        if (np.abs(at) < LIMIT).all():
            usable[k] = True
            found.append(at.astype(np.int64))
    return usable, found


def _packed(places: np.ndarray) -> bytes:
    """The shortest of two forms that hold the places; equal vectors have equal bytes."""
    small = places.astype("<i2")
    return (small if (small == places).all() else places.astype("<i8")).tobytes()


def _unpacked(data: pd.Series, dims: int) -> np.ndarray:
    return np.array([np.frombuffer(b, "<i2" if len(b) == 2 * dims else "<i8") for b in data], np.int64).reshape(len(data), dims)


def _packed_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        _, found = _grid(batch["embedding"])
        yield pd.DataFrame({"dims": [len(v) for v in found], "places": pd.Series([_packed(v) for v in found], dtype=object)}).astype({"dims": "int32"})


def fit_list(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Each distinct vector of ``vectors`` (embedding) on the grid once, and the number of dimensions.

    Null and empty vectors and those with a null, non-finite or very large entry (2**56 and more) are left out. Where
    numbers of dimensions differ, the one with the most distinct vectors counts, the larger one of equals.
    """
    packed = vectors.select("embedding").mapInPandas(_packed_vectors, "dims int, places binary")
    distinct = staged(packed.distinct(), "grid-vectors")
    top = distinct.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = top.dims if top else 0
    return distinct.where(F.col("dims") == dims).select("places"), dims


# ---------------------------------------------------------------- exact sums


def _product(y: np.ndarray) -> np.ndarray:
    """y.T @ y for at most CHUNK rows of 64-bit integers, as Python integers unless they surely fit."""
    parts, rest = [], y
    while True:
        if (np.abs(rest) < 1 << LIMB).all():
            parts.append(rest.astype(np.float64))
            break
        parts.append((rest & ((1 << LIMB) - 1)).astype(np.float64))
        rest = rest >> LIMB
    if len(parts) == 1:
        return (parts[0].T @ parts[0]).astype(np.int64)
    total = 0
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            total = total + (a.T @ b).astype(np.int64).astype(object) * (1 << LIMB * (i + j))
    return total


def _sums(dims: int):
    """For each task: the upper triangle of the sum of products with a leading 1, as signed digits of DIGIT bits."""
    i, j = np.triu_indices(dims + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            y = np.hstack([np.ones((len(batch), 1), np.int64), _unpacked(batch["places"], dims)])
            for k in range(0, len(y), CHUNK):
                total = total + _product(y[k:k + CHUNK])
        own = total[i, j]
        low = (1 << DIGIT) - 1
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "a": [int(v) & low for v in own],
                            "b": [int(v) >> DIGIT & low for v in own], "c": [int(v) >> 2 * DIGIT for v in own]})
    return run


def scatter(fit: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """(n, sums, scatter) of the fit list, exact: scatter is n * n times the covariance, as Python integers."""
    parts = fit.mapInPandas(_sums(dims), "i int, j int, a long, b long, c long")
    total = np.zeros((dims + 1, dims + 1), object)
    for r in parts.groupBy("i", "j").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("c").alias("c")).collect():
        total[r.i, r.j] = total[r.j, r.i] = r.a + (r.b << DIGIT) + (r.c << 2 * DIGIT)
    n, sums = total[0, 0], total[0, 1:]
    return n, list(sums), n * total[1:, 1:] - np.outer(sums, sums)


# ---------------------------------------------------------------- characteristic polynomial


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 2**32."""
    d, s = n - 1, 0
    while d % 2 == 0:
        d, s = d // 2, s + 1
    for base in (2, 3, 5, 7):
        x = pow(base, d, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(s - 1)):
            return False
    return True


def primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has over ``bits`` bits."""
    found, product, n = [], 1, (1 << 31) + 1
    while product.bit_length() <= bits:
        n -= 2
        if _is_prime(n):
            found.append(n)
            product *= n
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p`` below 2**31, constant first.

    The matrix is first brought into Hessenberg form by similarity steps, which keep the polynomial; the polynomials
    of its leading blocks then follow from each other.
    """
    h = np.array(matrix % p, np.int64)
    d = len(h)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        r = k + below[0]
        h[[k, r]] = h[[r, k]]
        h[:, [k, r]] = h[:, [r, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        weights, chain = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The integer coefficients of det(x - matrix), constant first, for a matrix without negative eigenvalues.

    A coefficient is a sum of products of eigenvalues, so it is below (1 + trace) ** dims. Each prime is a row of
    its own, so that the work for many dimensions spreads over the cluster.
    """
    found = primes(len(matrix) * (1 + int(np.trace(matrix))).bit_length() + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "c": [polynomial_modulo(matrix, int(p)) for p in batch["p"]]})

    rows = spark.createDataFrame([(p,) for p in found], "p long").repartition(min(len(found), spark.sparkContext.defaultParallelism))
    product = 1
    for p in found:
        product *= p
    total = [0] * (len(matrix) + 1)
    for p, residues in rows.mapInPandas(run, "p long, c array<long>").collect():
        rest = product // p
        unit = rest * pow(rest, -1, p)
        total = [t + c * unit for t, c in zip(total, residues)]
    total = [t % product for t in total]
    return [t - product if 2 * t > product else t for t in total]


# ---------------------------------------------------------------- roots and components


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots, repeats counted, are larger than ``a``; all roots must be real.

    That is the number of sign changes among the coefficients after moving ``a`` to the origin.
    """
    c = polynomial[::-1]
    for end in range(len(c), 1, -1):
        for k in range(1, end):
            c[k] += a * c[k - 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def isolate(polynomial: list[int], k: int, bound: int, bits: int) -> tuple[int, int, int]:
    """(place, first, size): the ``k``-th largest root lies at most 2**-bits below ``place`` / 2**bits.

    ``first`` and ``size`` are the number of the largest root in that gap and how many lie in it.
    """
    d = len(polynomial) - 1
    scaled = [c << bits * (d - i) for i, c in enumerate(polynomial)]  # its roots are 2**bits as large
    low, high, above_low, above_high = -1, (bound << bits) + 1, d, 0
    while high - low > 1:
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        if above >= k:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return high, above_high + 1, above_low - above_high


def null_space(matrix: np.ndarray, root: int, size: int, bits: int) -> np.ndarray:
    """``size`` orthonormal vectors that ``matrix`` scales by about ``root`` / 2**bits, by inverse iteration.

    The matrix less the root is factored once in fixed-point integers, long enough that only the null space grows.
    """
    d = len(matrix)
    extra = bits + 128
    unit = 1 << extra
    a = matrix * (1 << extra) - np.eye(d, dtype=object) * (root << (extra - bits))
    order = np.arange(d)
    for k in range(d):
        r = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, r]], order[[k, r]] = a[[r, k]], order[[r, k]]
        a[k, k] = a[k, k] or 1  # an exact root leaves nothing here
        a[k + 1:, k] = a[k + 1:, k] * unit // a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:]) // unit

    def solve(v: np.ndarray) -> np.ndarray:
        v = v[order]
        for k in range(d):
            v[k + 1:] -= a[k + 1:, k] * v[k] // unit
        for k in range(d - 1, -1, -1):
            v[k] = v[k] * unit // a[k, k]
            v[:k] -= a[:k, k] * v[k] // unit
        return v

    start = np.random.default_rng(0).integers(-(1 << 30), 1 << 30, (size, d))
    found: list[np.ndarray] = []
    for v in start:
        v = v.astype(object) * (unit >> 30)
        for _ in range(3):
            v = solve(v)
            v = v * unit // max(1, isqrt(int(v @ v)))
            for _ in range(2):
                for u in found:
                    v = v - u * int(u @ v) // (unit * unit)
                v = v * unit // max(1, isqrt(int(v @ v)))
        found.append(v)
    return np.array([[int(x) / unit for x in v] for v in found])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` distinct vectors with sums ``sums``, and the components by falling eigenvalue.

    ``roots`` are the eigenvalues of n * n times the covariance, ``explained`` their shares of its trace.
    """

    n: int
    sums: list[int]
    roots: np.ndarray
    explained: np.ndarray
    components: np.ndarray

    @property
    def dims(self) -> int:
        return len(self.sums)

    def centred(self, places: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact: 64-bit integers if they surely fit, else Python's."""
        widest = int(np.abs(places).max(initial=0)) * self.n + max(map(abs, self.sums), default=0)
        kind = np.int64 if widest < 1 << 62 else object
        return places.astype(kind) * self.n - np.array(self.sums, kind)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(np.float64) @ self.components.T / np.sqrt(self.roots)


def fit_whitening(fit: DataFrame, dims: int, components: int = 16) -> Whitening:
    """The whitening of a fit list, with at most ``components`` components.

    Components without any variance are left out, so there are none for fewer than two distinct vectors. Eigenvalues
    closer than 2**-160 of their sum count as one repeated eigenvalue; any orthonormal components fit those.
    """
    spark = fit.sparkSession
    n, sums, matrix = scatter(fit, dims)
    trace = int(np.trace(matrix)) if dims else 0
    if not trace:
        return Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros((0, dims)))
    polynomial = characteristic_polynomial(spark, matrix)
    rank = dims - next(k for k, c in enumerate(polynomial) if c)
    bits = max(0, PRECISE - trace.bit_length())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in batch["k"]:
                root, first, size = isolate(polynomial, int(k), trace, bits)
                own = null_space(matrix, 2 * root - 1, size, bits + 1)[k - first]
                yield pd.DataFrame({"k": [k], "root": [root / (1 << bits)], "explained": [root / (trace << bits)], "component": [own]})

    numbers = spark.range(1, 1 + min(components, rank), numPartitions=min(components, rank)).withColumnRenamed("id", "k")
    rows = sorted(numbers.mapInPandas(run, "k long, root double, explained double, component array<double>").collect())
    return Whitening(n, sums, np.array([r.root for r in rows]), np.array([r.explained for r in rows]), np.array([r.component for r in rows]))


# ---------------------------------------------------------------- whitened vectors


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened fit list is from the identity: the largest absolute difference."""
    size = len(model.roots)
    if not size:
        return None
    i, j = np.triu_indices(size + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            z = model.whitened(model.centred(_unpacked(batch["places"], model.dims)))
            z = np.hstack([np.ones((len(z), 1)), z])
            total += z.T @ z
        yield pd.DataFrame({"i": i, "j": j, "s": total[i, j]})

    total = np.zeros((size + 1, size + 1))
    for r in fit.mapInPandas(run, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        total[r.i, r.j] = total[r.j, r.i] = r.s / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size)).max())


def whitened_vectors(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for every usable row of ``vectors`` (vec_id, embedding).

    Rows that ``fit_list`` leaves out, those with another number of dimensions among them, are left out here too.
    ``deviation`` is the exact sum of squares of n times the distance from the mean, null where a long can't hold it.
    Repeated rows come back repeated, rows without an id with a null one; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usable, found = _grid(batch["embedding"])
            fits = np.array([len(v) == model.dims for v in found], bool)
            ids = batch["vec_id"][usable][fits]
            centred = model.centred(np.array([v for v in found if len(v) == model.dims], np.int64).reshape(len(ids), model.dims))
            wide = centred.astype(object) if int(np.abs(centred).max(initial=0)) ** 2 * model.dims >= 1 << 63 else centred
            squares = [int(s) if s < 1 << 63 else None for s in (wide * wide).sum(axis=1)]
            yield pd.DataFrame({"vec_id": ids.astype("Int64").to_numpy(), "deviation": pd.array(squares, "Int64"), "whitened": pd.Series(list(model.whitened(centred)), dtype=object)})

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInPandas(run, "vec_id long, deviation long, whitened array<double>")


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The landed embeddings along their first 16 components, one row for each vector and component."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    fit, dims = fit_list(vectors)
    model = fit_whitening(fit, dims)
    error = identity_error(fit, model)
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    rows = whitened_vectors(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
