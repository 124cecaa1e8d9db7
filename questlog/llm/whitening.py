"""Whitening of embeddings on their distinct vectors.

Vectors are turned into whole numbers and grouped, so each distinct vector is
kept once with its number of copies. Mean and covariance weigh a distinct
vector by one or by its copies. The covariance is a sum of centred matrix
products, one per partition; only sums over dimensions reach the driver. Each
distinct vector is then projected once, and the result joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import join_per_key, read_table, whole_number_vectors, written

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Above this, a sum of squares may not fit a long.
LARGEST_LONG = 9e18


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Centre:
    """Weighted mean of a vector column, as whole part and rest: subtracting
    them one after the other loses no digits of large whole numbers."""

    def __init__(self, rows: DataFrame, column: str):
        entry = F.col("v") * F.col("weight")
        total = entry if dict(rows.dtypes)[column] == "array<double>" else entry.cast("decimal(38,0)")
        sums = (rows.select("weight", F.posexplode(column).alias("place", "v"))
                .groupBy("place").agg(F.sum(total).alias("total"), F.sum("weight").alias("n"))
                .orderBy("place").collect())
        self.n = int(sums[0].n) if sums else 0
        self.sums = [row.total for row in sums]
        whole = [int(total // self.n) for total in self.sums]
        self.whole = np.array(whole, np.int64)
        self.rest = np.array([float(total - w * self.n) / self.n for total, w in zip(self.sums, whole, strict=True)])

    def centred(self, column: pa.Array) -> np.ndarray:
        return (_matrix(column) - self.whole) - self.rest


def covariance(rows: DataFrame, column: str, centre: Centre) -> np.ndarray:
    """Weighted covariance of a vector column, divided by the sum of weights."""
    size = len(centre.sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = centre.centred(batch[column])
            total += values.T @ (values * batch["weight"].to_numpy()[:, None])
        yield pa.record_batch({"place": pa.array(np.arange(size * size)), "product": pa.array(total.ravel())})

    sums = (rows.select(column, "weight").mapInArrow(products, "place long, product double")
            .groupBy("place").agg(F.sum("product").alias("product")).orderBy("place").toPandas())
    return sums["product"].to_numpy().reshape(size, size) / max(centre.n, 1)


def principal_axes(cov: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(-values, kind="stable")[:components]
    return values[order], vectors[:, order]


def distinct_vectors(vectors: DataFrame, weigh_copies: bool = False) -> DataFrame:
    """``x, copies, weight``: the distinct vectors of the commonest length.

    ``weight`` is the number of copies, or one.
    """
    grouped = written(vectors.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    common = grouped.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
    length = common.orderBy(F.desc("rows"), "length").first()
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    return grouped.where(F.size("x") == (length.length if length else 0)).withColumn("weight", weight)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
           weigh_copies: bool = False) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per component:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``n`` is the sum of weights, ``deviation`` the sum over dimensions of
    ``(n * x - S) ** 2`` for the weighted sums S, ``explained`` the component's
    share of the variance, ``identity_error`` how far the covariance of the
    whitened distinct vectors is from the identity.

    Null vectors and those with null or non-finite entries are left out, as are
    vectors of another length than the commonest. Repeated rows and ids each
    get their own rows. A component without variance is 0 everywhere and does
    not count in ``identity_error``. ``deviation`` is null where it doesn't fit
    a long. Other columns are ignored; an empty table gives an empty result.
    """
    vectors = whole_number_vectors(rows, id_col, vector_col, SCALE, SHIFT)
    distinct = distinct_vectors(vectors, weigh_copies)
    centre = Centre(distinct, "x")
    cov = covariance(distinct, "x", centre)
    values, axes = principal_axes(cov, components)
    varied = values > np.finfo(float).eps * len(cov) * max(np.trace(cov), 0)
    projection = axes * np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)
    rests = np.array([int(total) - int(whole) * centre.n for total, whole in zip(centre.sums, centre.whole, strict=True)],
                     np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = centre.centred(batch["x"])
            fits = (centred ** 2).sum(axis=1) * float(centre.n) ** 2 < LARGEST_LONG
            exact = np.where(fits[:, None], _matrix(batch["x"]) - centre.whole, 0) * centre.n - rests * fits[:, None]
            flat = (centred @ projection).ravel()
            yield pa.record_batch({
                "x": batch["x"], "copies": batch["copies"], "weight": batch["weight"],
                "deviation": pa.array((exact ** 2).sum(axis=1), pa.int64(), mask=~fits),
                "whitened": pa.FixedSizeListArray.from_arrays(pa.array(flat), len(values)).cast(pa.list_(pa.float64()))})

    if not centre.n:
        schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                  "identity_error double")
        return rows.sparkSession.createDataFrame([], schema)
    projected = written(distinct.mapInArrow(
        project, "x array<long>, copies long, weight long, deviation long, whitened array<double>"), "whitened")
    off = covariance(projected, "whitened", Centre(projected, "whitened")) - np.eye(len(values))
    error = float(np.abs(off[np.ix_(varied, varied)]).max(initial=0.0))
    explained = F.array(*[F.lit(float(v)) for v in values / (np.trace(cov) or 1.0)])
    return (join_per_key(vectors, projected.drop("weight"), "x", "copies")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(centre.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
