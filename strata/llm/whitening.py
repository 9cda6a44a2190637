"""Whitening of integer vectors: uncorrelated components of unit variance.

Equal vectors are grouped first. The mean and covariance are fitted over the
distinct vectors, each weighing one, or as often as it occurs; every distinct
vector is whitened once, and the result is joined back to its rows.

Vectors are centred on the integers nearest the mean before they are multiplied,
so their products are small whole numbers whatever the vectors' offset, and add
up exactly in any order (to double precision beyond 2**53). What the mean
exceeds these integers by is below one and taken off at the end.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import unused_name
from strata.operators.keys import checkpointed

COMPONENTS = 16
#: Components whose variance is below this share of the largest one are numerical noise.
NOISE = 1e-12
#: Vectors that a task multiplies at once.
BLOCK_ROWS = 4096
#: A vector with more copies than this share of all rows is joined back by several tasks.
HOT_SHARE = 10_000
MIN_HOT_ROWS = 500


class Fit(NamedTuple):
    """Mean and components of a set of vectors."""

    count: int              # total weight of the vectors
    sums: list[int]         # per dimension
    variances: np.ndarray   # of the components, falling
    total_variance: float
    axes: np.ndarray        # a column per component, divided by its standard deviation

    @classmethod
    def empty(cls) -> "Fit":
        return cls(0, [], np.empty(0), 0.0, np.empty((0, 0)))

    @property
    def nearest(self) -> np.ndarray:
        """The integers nearest the mean."""
        return np.array([round(Fraction(s, self.count)) for s in self.sums], np.int64)

    @property
    def remainder(self) -> np.ndarray:
        """What the mean exceeds them by."""
        return np.array([float(Fraction(s, self.count) - int(m)) for s, m in zip(self.sums, self.nearest, strict=True)])


def _grids(vectors: pa.Array) -> Iterator[np.ndarray]:
    """A list column as blocks of rows by dimensions."""
    for at in range(0, len(vectors), BLOCK_ROWS):
        block = vectors.slice(at, BLOCK_ROWS)
        yield block.flatten().to_numpy(zero_copy_only=False).reshape(len(block), -1)


def _products(rows: DataFrame, column: str, centre: np.ndarray, weight: str) -> np.ndarray:
    """Sum of weight * (x - centre)(x - centre)', one matrix per task, then few matrices merged on the driver."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            weights = batch[weight].to_numpy()
            for i, grid in enumerate(_grids(batch[column])):
                centred = (grid - centre).astype(float)
                total += centred.T @ (centred * weights[i * BLOCK_ROWS:][: len(grid), None])
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(centre) ** 2)
        for batch in batches:
            for matrix in batch["total"]:
                total += np.frombuffer(matrix.as_py())
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    partial = rows.select(column, weight).mapInArrow(multiply, "total binary")
    merged = partial.repartition(8).mapInArrow(merge, "total binary").collect()
    return sum(np.frombuffer(row.total) for row in merged).reshape(len(centre), -1)


def fit(distinct: DataFrame, column: str, weight: str, components: int = COMPONENTS) -> Fit:
    """Fit the components of ``distinct``; none if it has no rows.

    Raises ValueError if the vectors differ in length. Components without
    variance are left out, so there may be fewer than asked for.
    """
    sums = (
        distinct.select(weight, F.posexplode(column).alias("at", "entry"))
        .groupBy("at").agg(F.sum(F.col(weight)).alias("count"), F.sum(F.col("entry") * F.col(weight)).alias("total"))
        .orderBy("at").collect()
    )
    if not sums:
        return Fit.empty()
    if len({row["count"] for row in sums}) > 1:
        raise ValueError("the vectors differ in length")
    count, totals = sums[0]["count"], [row["total"] for row in sums]
    found = Fit.empty()._replace(count=count, sums=totals)
    products = _products(distinct, column, found.nearest, weight)
    covariance = products / count - np.outer(found.remainder, found.remainder)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    used = int((variances[:components] > NOISE * variances[0]).sum()) if variances[0] > 0 else 0
    return found._replace(
        variances=variances[:used], total_variance=float(np.trace(covariance)), axes=axes[:, :used] / np.sqrt(variances[:used])
    )


def whitener(fitted: Fit) -> Callable[[Column | str], Column]:
    """A column function from a vector to its components."""
    nearest, remainder, axes = fitted.nearest, fitted.remainder, fitted.axes

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            parts = [((grid - nearest) - remainder) @ axes for grid in _grids(vectors)]
            values = np.concatenate(parts).ravel() if parts else np.empty(0)
            yield pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * axes.shape[1], values)

    return F.arrow_udf(run, "array<double>")


def identity_error(whitened: DataFrame, column: str, weight: str, fitted: Fit) -> float:
    """Largest difference between the whitened vectors' covariance and the identity matrix."""
    size = len(fitted.variances)
    covariance = _products(whitened, column, np.zeros(size), weight) / fitted.count
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def whiten(
    vectors: DataFrame, column: str, into: str = "whitened", components: int = COMPONENTS, count_copies: bool = False
) -> tuple[DataFrame, Fit, float]:
    """Add the array ``into`` of whitened components to every row; also returns the fit and its identity error.

    ``column`` holds arrays of whole numbers of one length, without nulls. Rows
    whose vector is null or empty get a null. Every other column is kept, and
    one named ``into`` is replaced. Equal vectors weigh one, or as much as they
    occur with ``count_copies``.
    """
    vectors = vectors.drop(into) if into != column else vectors
    usable = vectors.filter(F.size(column) > 0).select(F.col(column).alias("vector"))
    distinct = checkpointed(
        usable.groupBy("vector").agg(F.count("*").alias("copies"))
        .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    )
    fitted = fit(distinct, "vector", "weight", components)
    if not len(fitted.variances):
        return vectors.withColumn(into, F.lit(None).cast("array<double>")), fitted, 0.0
    whitened = checkpointed(distinct.withColumn("components", whitener(fitted)("vector")))
    return _joined_back(vectors, column, whitened, into), fitted, identity_error(whitened, "components", "weight", fitted)


def _joined_back(vectors: DataFrame, column: str, whitened: DataFrame, into: str) -> DataFrame:
    """Join the components to the rows. The rows of a vector with many copies are dealt over several tasks.

    At most HOT_SHARE vectors have that many copies, whatever the number of rows.
    """
    most = max(MIN_HOT_ROWS, whitened.agg(F.sum("copies")).first()[0] // HOT_SHARE)
    deals = F.floor(F.col("copies") / most) + 1
    hash_, dealt, deal, vector = (unused_name(vectors, name) for name in ("_hash", "_dealt", "_deal", "_vector"))
    hot = whitened.filter(F.col("copies") >= most).groupBy(F.xxhash64("vector").alias(hash_)).agg(F.max(deals).alias(dealt))
    # Rows without a vector match nothing and are spread as well.
    parts = F.when(F.col(column).isNull(), HOT_SHARE).otherwise(F.coalesce(dealt, F.lit(1)))
    rows = (
        vectors.withColumn(hash_, F.xxhash64(column)).join(F.broadcast(hot), hash_, "left")
        .withColumn(deal, F.pmod(F.xxhash64(*vectors.columns), parts))
    )
    copies = whitened.join(
        F.broadcast(hot), F.xxhash64("vector") == F.col(hash_), "left"
    ).select(
        F.col("vector").alias(vector), F.col("components").alias(into),
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(dealt, F.lit(1)) - 1)).alias(f"{deal}_copy"),
    )
    met = (F.col(column) == F.col(vector)) & (F.col(deal) == F.col(f"{deal}_copy"))
    return rows.join(copies, met, "left").select(*vectors.columns, into)
