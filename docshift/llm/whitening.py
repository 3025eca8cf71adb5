"""Whitening of embeddings: centred projections on principal components, scaled to unit variance.

The covariance is never formed first. Each partition keeps the mean and the eigendecomposition of the scatter of the vectors it
has seen and adds one vector at a time as a centred rank-one update: the new eigenvalues are the roots of the secular
equation, after directions that do not change have been deflated. Partitions' spectra are combined in a tree, each
absorbed as successive rank-one updates along its eigenvectors and one along the difference of the means. A last distributed
pass projects all vectors on the basis found and diagonalises the small covariance there (Rayleigh-Ritz), which
brings the components to double precision whatever rounding the updates have gathered.

Vectors are quantised to integers, floor(256 * entry), and each distinct vector counts once, so copies do not pull the
components. Memory per task is a few matrices of dimension by dimension; the driver holds one.

Defined results: vectors that are null or hold null or non-finite entries take no part, nor do those whose length is not the
most frequent one. Directions without variance are no components, so a table of one distinct vector gives no rows.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.common import keep_table, read_table

COMPONENTS = 4
#: Partial results that one task combines.
COMBINED_AT_ONCE = 16
ROUNDING = np.finfo(float).eps
#: A relative step this small ends the search for a root: convergence is quadratic, so the error left is rounding.
SETTLED = 1e-9
#: Eigenvalues below this share of the total variance are rounding.
NO_VARIANCE = 1e-11


def secular_roots(poles: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Differences ``root - pole`` (roots by row) of 1 + sum(z^2 / (pole - x)) = 0 for rising poles and non-zero z.

    There is one root right of each pole. Each is sought as an offset from its nearer pole, as only that keeps small differences
    exact: the sums over the poles on either side are matched by one simple fraction each, whose common root is the next guess;
    a guess outside the known bracket is replaced by its middle.
    """
    m, weights = len(poles), z**2
    reach = weights.sum()
    right = np.append(poles[1:], poles[-1] + 2 * reach)  # the last root lies at most ``reach`` beyond its pole
    gap = right - poles
    half = poles + gap / 2
    at_half = 1 + (weights / (poles - half[:, None])).sum(axis=1)
    from_left = (at_half >= 0) | (np.arange(m) == m - 1)
    origin = np.where(from_left, poles, right)
    offsets = poles - origin[:, None]
    left, right = poles - origin, right - origin
    low = np.where(at_half >= 0, left, left + gap / 2)
    high = np.where(at_half >= 0, left + gap / 2, right)
    is_left = np.tri(m)
    is_right = 1 - is_left
    x = (low + high) / 2
    for _ in range(60):
        inverse = 1 / (offsets - x[:, None])
        value = 1 + inverse @ weights
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        inverse *= inverse
        slope_right = (inverse * is_right) @ weights
        slope_left = (inverse * is_left) @ weights
        to_left, to_right = left - x, right - x
        rest = value - to_left * slope_left - to_right * slope_right
        linear = rest * (to_left + to_right) + to_left**2 * slope_left + to_right**2 * slope_right
        root = np.sqrt(np.maximum(linear**2 - 4 * rest * to_left * to_right * value, 0))
        with np.errstate(all="ignore"):
            step = np.where(linear > 0, 2 * to_left * to_right * value / (linear + root), (linear - root) / (2 * rest))
        guess = x + step
        settled = np.abs(step) <= SETTLED * np.abs(x)
        x = np.where(settled | (guess > low) & (guess < high), guess, (low + high) / 2)
        if settled.all():
            break
    return x[:, None] - offsets


@dataclass
class Spectrum:
    """Mean and scatter (sum of centred outer products, as eigenvalues and eigenvectors) of ``n`` vectors."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add_direction(self, direction: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``direction`` to the scatter."""
        z = np.sqrt(weight) * (direction @ self.vectors)
        small = 8 * ROUNDING * max(self.values[-1], z @ z)
        z[np.abs(z) * np.sqrt(z @ z) <= small] = 0  # deflation: these eigenvectors stay
        active = np.flatnonzero(z)
        for i in np.flatnonzero(np.diff(self.values[active]) <= small):  # deflation: turn equal ones so that one stays
            a, b = active[i], active[i + 1]
            length = np.hypot(z[a], z[b])
            cos, sin = z[b] / length, z[a] / length
            first, second = self.vectors[:, a].copy(), self.vectors[:, b]
            self.vectors[:, a], self.vectors[:, b] = cos * first - sin * second, sin * first + cos * second
            z[a], z[b] = 0, length
        active = np.flatnonzero(z)
        if not len(active):
            return
        poles = self.values[active]
        from_pole = secular_roots(poles, z[active])
        # The z for which the roots found are exact: eigenvectors from it are orthogonal.
        m = len(active)
        nearest = np.where(np.tri(m, k=-1, dtype=bool).T, poles[:, None], np.append(poles[1:], 0)[:, None]) - poles
        nearest[-1] = 1
        exact = np.sqrt(np.abs(np.prod(from_pole / nearest, axis=0))) * np.sign(z[active])
        turned = (exact / from_pole).T
        self.vectors[:, active] = self.vectors[:, active] @ (turned / np.linalg.norm(turned, axis=0))
        self.values[active] = poles + from_pole.diagonal()
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector."""
        self.n += 1
        self.sums += vector
        away = vector - self.mean
        self.mean = self.mean + away / self.n
        if self.n > 1:
            self.add_direction(away, (self.n - 1) / self.n)

    def absorb(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.add_direction(vector, value)
        away, n = other.mean - self.mean, self.n + other.n
        self.add_direction(away, self.n * other.n / n)
        self.n, self.sums, self.mean = n, self.sums + other.sums, self.mean + away * (other.n / n)

    def packed(self) -> bytes:
        return pack(np.array(self.n), self.sums, self.mean, self.values, self.vectors)

    @classmethod
    def unpacked(cls, data: bytes) -> Spectrum:
        n, *arrays = unpack(data)
        return cls(int(n), *arrays)


def pack(*arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, *arrays)
    return file.getvalue()


def unpack(data: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(data)) as found:
        return [found[name] for name in found.files]


def vector_batches(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The column ``x`` of each batch as a matrix."""
    return (np.stack(b["x"].to_numpy()).astype(np.int64) for b in batches if len(b))


def combine(vectors: DataFrame, summarise: Callable, merge: Callable[[list[bytes]], bytes]) -> bytes | None:
    """One summary of all ``vectors``: per partition first, then merged by a few at a time until one is left."""

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (found := summarise(vector_batches(batches))) is not None:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "summary": [found]})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("part")
        return pd.DataFrame({"part": [ordered["part"].iloc[0] // COMBINED_AT_ONCE], "summary": [merge(list(ordered["summary"]))]})

    schema = "part long, summary binary"
    found = keep_table(vectors.select("x").mapInPandas(start, schema), "summaries")
    while found.count() > 1:
        found = found.groupBy(F.floor(F.col("part") / COMBINED_AT_ONCE)).applyInPandas(join, schema)
        found = keep_table(found, "summaries")
    last = found.first()
    return bytes(last["summary"]) if last else None


def partition_spectrum(batches: Iterator[np.ndarray]) -> bytes | None:
    spectrum = None
    for rows in batches:
        spectrum = spectrum or Spectrum.empty(rows.shape[1])
        for row in rows:
            spectrum.add(row)
    return spectrum and spectrum.packed()


def merged_spectrum(parts: list[bytes]) -> bytes:
    first, *rest = map(Spectrum.unpacked, parts)
    for other in rest:
        first.absorb(other)
    return first.packed()


@dataclass
class Whitening:
    """Exact count and sums of the distinct vectors, and their principal components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates, one row per vector."""
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Sum over the dimensions of (n * x - sum)^2, in whole numbers."""
        rough = ((self.n * vectors.astype(float) - self.sums) ** 2).sum(axis=1)
        if (rough > 2.0**63 * (1 - 1e-9)).any():
            raise OverflowError("a vector's deviation from the mean does not fit 64 bits")
        return ((self.n * vectors - self.sums) ** 2).sum(axis=1)


def quantise(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The usable rows with their vector as whole numbers in ``x``."""
    entry = F.col(column).cast("array<double>")
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(usable & (F.size(column) > 0))
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(column) == (lengths["length"] if lengths else 0))
    return rows.withColumn("x", F.transform(entry, lambda c: F.floor(256 * c)))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from distinct vectors (column ``x``, whole numbers of one length); None if there are none."""
    packed = combine(vectors, partition_spectrum, merged_spectrum)
    if packed is None:
        return None
    found = Spectrum.unpacked(packed)
    basis, _ = np.linalg.qr(found.vectors[:, ::-1])
    mean = found.sums / found.n

    def projected_scatter(batches: Iterator[np.ndarray]) -> bytes | None:
        total = None
        for rows in batches:
            inside = (rows - mean) @ basis
            total = inside.T @ inside + (0 if total is None else total)
        return None if total is None else pack(total)

    scatter = combine(vectors, projected_scatter, lambda parts: pack(sum(unpack(p)[0] for p in parts)))
    inside = unpack(scatter)[0] / found.n
    variances, turned = np.linalg.eigh((inside + inside.T) / 2)
    total = float(variances.sum())
    best = [i for i in np.argsort(-variances)[:components] if variances[i] > NO_VARIANCE * total]
    return Whitening(found.n, found.sums, basis @ turned[:, best], variances[best], total)


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The usable rows with all their columns, once per component.

    Adds ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (exact squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``: how far the covariance of the
    whitened distinct vectors is from the identity at most.
    """
    added = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
    own = [F.col(c) for c in embeddings.columns if c not in added]
    rows = keep_table(quantise(embeddings, column), "quantised")
    distinct = keep_table(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    if model is None or not len(model.variances):
        return rows.select(*own, *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).limit(0)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        found = np.stack(vectors.to_numpy()).astype(np.int64) if len(vectors) else np.zeros((0, len(model.sums)), np.int64)
        return pd.DataFrame({"deviation": model.deviations(found), "whitened": list(model.project(found))})

    size = len(model.variances)
    inside = distinct.select(project("x")["whitened"].alias("w"))
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    covariances = inside.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(covariances, pairs, strict=True))
    shares = F.lit([float(v / model.total_variance) for v in model.variances])
    projected = rows.select(*own, project("x").alias("_found"))
    return projected.select(
        *own, F.col("_found.deviation").alias("deviation"), F.posexplode("_found.whitened").alias("_at", "whitened")
    ).select(
        *own,
        (F.col("_at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("_at")].alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 4 whitened components of every usable vector of ``embeddings``."""
    return whiten(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")).drop("embedding")
