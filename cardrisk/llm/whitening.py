"""Whitened embeddings: uncorrelated components of unit variance, from exact arithmetic.

Entries are taken as whole numbers x = floor(64 * entry) + 1,000,000. Then the scatter matrix
M = n * sum(x x') - (sum x)(sum x)' is one of whole numbers, and it is n^2 times the covariance.

1. Every task adds up its rows' products exactly; Spark adds up the tasks' sums by matrix row.
2. The characteristic polynomial of M has whole coefficients, too. For each of many primes,
   dealt over tasks, M is brought to Hessenberg form modulo the prime, which gives the
   polynomial modulo the prime. Chinese remaindering puts the coefficients together.
3. All roots are real, so the sign changes of the polynomial moved to a point count the roots
   beyond that point. Halving intervals by this count isolates each root, repeated ones too.
4. A component is the null space of M minus its root, by inverse iteration in whole numbers
   of a fixed precision. Components of equal roots are made orthogonal.

Memory on the driver is that of a few matrices of the embedding's size, whatever the rows.

Vectors that are null, or that hold a null or non-finite entry, get no result, nor do those of
another length than most have (of equally frequent lengths, the longest). Repeated rows count
each time. A direction without variance can't be whitened and gives no component, so equal
vectors or a single one have none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import pack_row, unpack_row

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Doubles hold whole numbers exactly up to here.
EXACT = 1 << 53
PRIMES_PER_TASK = 32
# Bits of a root, relative to the largest one, and of the numbers that components are solved in.
ROOT_BITS = 160
SOLVE_BITS = 256


# ---- whole numbers ------------------------------------------------------------------

def _whole(vectors: pd.Series) -> np.ndarray:
    """floor(64 * entry), one row per vector; without the offset, which no result depends on."""
    values = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * STEPS)
    if np.abs(values).max(initial=0) < EXACT:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _products(rows: np.ndarray) -> np.ndarray:
    """rows' rows, exactly: in doubles as far as these hold every sum, else in Python's integers."""
    most = int(np.abs(rows).max(initial=0))
    if most * most >= EXACT:
        return rows.astype(object).T @ rows.astype(object)
    step = max(1, EXACT // max(1, most * most))
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for i in range(0, len(rows), step):
        part = rows[i : i + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _task_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's number of rows, their sum and their products; numbers as text, a row each."""
    n, total, products = 0, 0, 0
    for batch in batches:
        if len(batch):
            rows = _whole(batch["vector"])
            n += len(rows)
            total = total + rows.sum(axis=0).astype(object)
            products = products + _products(rows)
    if n:
        lines = [[n], total, *products]
        yield pd.DataFrame({"line": range(len(lines)), "numbers": [" ".join(map(str, x)) for x in lines]})


def _add_lines(group: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.array([int(x) for x in line.split()], object) for line in group["numbers"])
    return pd.DataFrame({"line": group["line"].iloc[:1], "numbers": [" ".join(map(str, total))]})


def exact_scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sum, and the scatter matrix in Python's integers."""
    schema = "line int, numbers string"
    sums = vectors.mapInPandas(_task_sums, schema).groupBy("line").applyInPandas(_add_lines, schema)
    lines = [[int(x) for x in r.numbers.split()] for r in sums.orderBy("line").collect()]
    if not lines:
        return 0, [], np.zeros((0, 0), object)
    (n,), total, products = lines[0], lines[1], np.array(lines[2:], object)
    return n, total, n * products - np.outer(np.array(total, object), np.array(total, object))


# ---- characteristic polynomial ---------------------------------------------------------

def _is_prime(n: int) -> bool:
    """For n below 3,215,031,751, these bases tell without error."""
    if n % 2 == 0:
        return n == 2
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes under 2^31 whose product exceeds `bound`."""
    primes, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            primes.append(n)
            product *= n
        n -= 2
    return primes


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a prime under 2^31, the constant one first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        # Residues first: a sum of `size` of them stays within 64 bits.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    leading = [np.array([1] + [0] * size, np.int64)]
    for k in range(size):
        grown = (np.roll(leading[k], 1) - h[k, k] * leading[k]) % p
        path = 1
        for i in range(k - 1, -1, -1):
            path = path * int(h[i + 1, i]) % p
            if not path:
                break
            grown = (grown - int(h[i, k]) * path % p * leading[i]) % p
        leading.append(grown)
    return leading[-1].tolist()


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix) for a scatter matrix, the constant one first."""
    size = len(matrix)
    # The roots are at least 0 and add up to the trace, which bounds every coefficient.
    bound = (1 + -(-int(np.trace(matrix)) // size)) ** size
    primes = primes_beyond(2 * bound)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": found})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    product = math.prod(primes)
    total = np.zeros(size + 1, object)
    for r in dealt.mapInPandas(residues, "prime long, coefficients array<long>").toLocalIterator():
        rest = product // r.prime
        total += np.array(r.coefficients, object) * (rest * pow(rest, -1, r.prime))
    total %= product
    return [int(c) - product if 2 * c > product else int(c) for c in total]


# ---- roots ------------------------------------------------------------------------------

def roots_above(polynomial: list[int], numerator: int, bits: int) -> int:
    """How many roots, repeated ones each time, lie above numerator / 2^bits; all are real."""
    size = len(polynomial) - 1
    c = [a << bits * (size - i) for i, a in enumerate(polynomial)]
    for i in range(size):
        for j in range(size - 1, i - 1, -1):
            c[j] += numerator * c[j + 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots in falling order, each as (numerator, bits) of a fraction.

    They are right to ROOT_BITS bits of the largest one. Equal roots come as equal fractions.
    """
    top = 1
    while roots_above(polynomial, top, 0):
        top *= 2
    bits = max(0, ROOT_BITS - top.bit_length())
    found: list[tuple[int, int]] = []

    def narrow(low: int, high: int, above_low: int, above_high: int) -> None:
        """Roots in (low, high] / 2^bits, the larger half first."""
        if above_low == above_high or len(found) >= count:
            return
        if above_low - above_high == 1:
            low, high = _bisect(polynomial, low, high, bits)
        if high - low <= 1:
            found.extend([(high, bits)] * (above_low - above_high))
            return
        middle = (low + high) // 2
        above = roots_above(polynomial, middle, bits)
        narrow(middle, high, above, above_high)
        narrow(low, middle, above_low, above)

    narrow(0, top << bits, roots_above(polynomial, 0, 0), 0)
    return found[:count]


def _value(polynomial: list[int], numerator: int, bits: int) -> int:
    """The polynomial at numerator / 2^bits, times a power of two."""
    value = 0
    for i, c in enumerate(reversed(polynomial)):
        value = value * numerator + (c << bits * i)
    return value


def _bisect(polynomial: list[int], low: int, high: int, bits: int) -> tuple[int, int]:
    """The interval (low, high] of a single root, narrowed to one step by signs alone."""
    end = _value(polynomial, high, bits)
    if not end:
        return high - 1, high
    while high - low > 1:
        middle = (low + high) // 2
        value = _value(polynomial, middle, bits)
        if not value:
            return middle - 1, middle
        if (value > 0) == (end > 0):
            high = middle
        else:
            low = middle
    return low, high


# ---- components ----------------------------------------------------------------------------

class FixedPoint:
    """Elimination on a square matrix of whole numbers that stand for fractions of 2^SOLVE_BITS."""

    def __init__(self, matrix: np.ndarray):
        size = len(matrix)
        self.rows, self.order = matrix.copy(), list(range(size))
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(self.rows[k:, k])))
            self.rows[[k, pivot]] = self.rows[[pivot, k]]
            self.order[k], self.order[pivot] = self.order[pivot], self.order[k]
            # The matrix is singular but for rounding: the smallest step stands for a pivot of 0.
            self.rows[k, k] = self.rows[k, k] or 1
            factors = (self.rows[k + 1 :, k] << SOLVE_BITS) // self.rows[k, k]
            self.rows[k + 1 :, k + 1 :] -= np.outer(factors, self.rows[k, k + 1 :]) >> SOLVE_BITS
            self.rows[k + 1 :, k] = factors

    def solve(self, right: np.ndarray) -> np.ndarray:
        x = right[self.order]
        for k in range(len(x)):
            x[k + 1 :] -= self.rows[k + 1 :, k] * x[k] >> SOLVE_BITS
        for k in range(len(x) - 1, -1, -1):
            x[k] = (x[k] << SOLVE_BITS) // self.rows[k, k]
            x[:k] -= self.rows[:k, k] * x[k] >> SOLVE_BITS
        return x


def _unit(x: np.ndarray) -> np.ndarray:
    """The vector at length 1, in fractions of 2^SOLVE_BITS."""
    return (x << SOLVE_BITS) // max(1, math.isqrt(int((x * x).sum())))


def components_of(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit vector of the null space of `matrix` minus each root, as doubles, one per row."""
    size = len(matrix)
    # Scaled to entries of at most about 1, so that all precision lies behind the point.
    scale = int(np.trace(matrix)).bit_length()
    found: list[tuple[tuple[int, int], np.ndarray]] = []
    for number, (numerator, bits) in enumerate(roots):
        if not number or roots[number - 1] != roots[number]:
            shifted = (matrix << SOLVE_BITS) >> scale
            shifted[np.diag_indices(size)] -= (numerator << SOLVE_BITS) >> bits + scale
            solver = FixedPoint(shifted)
        equal = [v for root, v in found if root == roots[number]]
        x = _unit(np.array([1 + (number + 1) * (i + 1) ** 2 % 101 for i in range(size)], object))
        for _ in range(3):
            x = _unit(solver.solve(x))
            for v in equal:
                x = _unit(x - (v * (int((v * x).sum()) >> SOLVE_BITS) >> SOLVE_BITS))
        found.append((roots[number], x))
    unit = 1 << SOLVE_BITS
    return np.array([[int(a) / unit for a in v] for _, v in found]).reshape(len(roots), size)


# ---- whitening ----------------------------------------------------------------------------------

@dataclass
class Whitening:
    """What turns vectors into whitened components."""

    n: int
    total: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """A row of components for every row of whole numbers."""
        mean = np.array([t / self.n for t in self.total])
        return (rows.astype(np.float64) - mean) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Squared distance from the mean times n^2, exactly."""
        most = self.n * (int(np.abs(rows).max(initial=0)) + 1) * 2
        kind = np.int64 if most * most * max(1, rows.shape[1]) < 1 << 63 else object
        away = rows.astype(kind) * self.n - np.array(self.total, kind)
        return [int(d) for d in (away * away).sum(axis=1)]


def fit(vectors: DataFrame, count: int = COMPONENTS) -> Whitening:
    """The whitening of the column `vector`, whose rows are all finite and of one length."""
    n, total, scatter = exact_scatter(vectors)
    roots = []
    if n and np.trace(scatter):
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), count)
    # A fraction of large whole numbers becomes a double only at the end.
    variances = np.array([a / (n * n << bits) for a, bits in roots])
    explained = np.array([a / (int(np.trace(scatter)) << bits) for a, bits in roots])
    return Whitening(n, total, components_of(scatter, roots), variances, explained)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry by which the whitened covariance departs from the identity matrix."""
    if not len(whitening.components):
        return 0.0

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = whitening.apply(_whole(batch["vector"]))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pd.DataFrame({"line": range(len(total)), "products": list(total)})

    parts = vectors.mapInPandas(products, "line int, products array<double>")
    sums = parts.select("line", F.posexplode("products")).groupBy("line", "pos").agg(F.sum("col").alias("total"))
    same = (F.col("line") == F.col("pos")).cast("double")
    return sums.agg(F.max(F.abs(F.col("total") / whitening.n - same))).first()[0]


def whiten(vectors: DataFrame, vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Rows with a usable vector, each with up to `count` whitened components.

    Adds `whitened` (array<double>), `explained` (each component's share of all variance,
    largest first), `vectors` (how many were used), `deviation` (squared distance from the
    mean times the square of `vectors`, exact) and `identity_error` (see that function).
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    packed = pack_row(vectors.where(usable & (F.size(vector) > 0)), vector=values)
    most = packed.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    packed = packed.where(F.size("vector") == (most["size"] if most else 0))
    whitening = fit(packed.select("vector"), count)
    error = identity_error(packed.select("vector"), whitening)

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _whole(batch)
            yield pd.DataFrame({"whitened": list(whitening.apply(rows)), "deviation": map(str, whitening.deviations(rows))})

    found = packed.withColumn("found", F.pandas_udf(project, "whitened array<double>, deviation string")("vector"))
    return unpack_row(
        found, vectors.columns,
        whitened=F.col("found.whitened"), explained=F.array(*[F.lit(float(e)) for e in whitening.explained]),
        vectors=F.lit(whitening.n).cast("long"), deviation=F.col("found.deviation").cast("decimal(38,0)"),
        identity_error=F.lit(float(error)),
    )
