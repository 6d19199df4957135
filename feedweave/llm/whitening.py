"""Whitening of embeddings: uncorrelated components of variance 1, strongest first.

The centred vectors form a distributed BlockMatrix.  Its transpose times itself gives
the scatter matrix, which has one row and column per dimension and is small enough for
the driver.  Its eigenvectors, scaled, are the whitening matrix; a second product
projects all vectors at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.numbering import number_rows
from feedweave.session import cut_lineage
from feedweave.sources.tables import read_table

#: Entries of a block (2 MB), and how many blocks of rows one task multiplies.
BLOCK_ENTRIES, BLOCKS_PER_TASK = 1 << 18, 8
MADE = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def whole_numbers(vectors: DataFrame, column: str, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Each vector as longs, floor(scale * entry) + offset, so that sums over any number of rows are exact.

    Rows without a vector, or with an entry that is null, infinite or not a number, go.
    """
    sound = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    exact = F.transform(column, lambda c: F.floor(scale * c.cast("double")) + F.lit(offset).cast("long"))
    return vectors.filter(sound).withColumn(column, exact)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself.

    The product is a single block, to which one task would multiply everything; so the
    rows are dealt over many tasks first, an option of `multiply` that only the JVM has.
    """
    splits = max(1, -(-matrix.numRowBlocks // BLOCKS_PER_TASK))
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(scatter: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Projection onto the strongest components, scaled to variance 1, and each one's share of the variance.

    A component without variance, up to rounding, gets zeros.
    """
    values, vectors = np.linalg.eigh(scatter / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = np.trace(scatter) / n
    real = values > total * len(scatter) * np.finfo(float).eps
    scale = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), 0)
    return vectors * scale, np.where(real, values / (total or 1), 0)


def whiten(vectors: DataFrame, column: str, components: int = 32) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance; the other columns stay.

    `column` holds arrays of longs.  Adds, in place of columns of these names: n (number
    of vectors), deviation (exact sum over dimensions of (n * entry - sum of all)^2),
    whitened, explained (the component's share of the variance) and identity_error (the
    largest deviation of the result's covariance from the identity).

    All vectors should have one length; those of another length than most (of equally
    frequent ones the shortest) and null vectors are left out.  Repeated rows count each
    time.  A component without variance has null in whitened and 0 in explained, and
    doesn't count in identity_error.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    own = F.struct(*[c for c in vectors.columns if c not in (column, *MADE)], F.lit(0).alias("_none")).alias("row")
    rows = cut_lineage(vectors.filter(F.size(column) > 0).select(F.col(column).alias("x"), own))
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = vectors.select(*[c for c in vectors.columns if c not in (column, *MADE)]).schema
    types = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], schema).select("*", *[F.lit(None).cast(t.split(" ")[1]).alias(t.split(" ")[0]) for t in types.split(", ")])
    d, n = common["d"], common["count"]
    placed = cut_lineage(number_rows(rows.filter(F.size("x") == d), [], []))
    sums = [r.s for r in placed.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]

    apart = F.zip_with("x", F.lit(sums), lambda x, s: x * n - s)
    centred = placed.select(F.col("place").alias("index"), array_to_vector(F.transform(apart, lambda a: a / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, d).toBlockMatrix(max(1, BLOCK_ENTRIES // d), d)
    project, explained = whitening_matrix(scatter(matrix), n, components)
    k = project.shape[1]
    small = spark.sparkContext.parallelize([((0, 0), Matrices.dense(d, k, project.ravel(order="F").tolist()))])
    white = matrix.multiply(BlockMatrix(small, d, k))
    real = explained > 0
    error = float(np.abs(scatter(white) / n - np.eye(k))[np.ix_(real, real)].max(initial=0))

    found = white.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("place long, white array<double>")
    square = lambda a: a.cast("decimal(19,0)") * a.cast("decimal(19,0)")
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + square(a)).cast("decimal(38,0)"))
    shares = F.lit(explained.tolist())
    joined = placed.select("place", "row", deviation.alias("deviation")).join(found, "place")
    parts = joined.select("row", "deviation", F.posexplode("white").alias("pos", "whitened")).withColumn("explained", F.get(shares, F.col("pos")))
    return parts.select(
        *[F.col("row")[c].alias(c) for c in schema.names],
        (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.when(F.col("explained") > 0, F.col("whitened")).alias("whitened"), "explained", F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every sound embedding."""
    vectors = whole_numbers(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    return whiten(vectors, "embedding").withColumn("deviation", F.expr("try_cast(deviation as long)"))
