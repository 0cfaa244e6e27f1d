"""PCA whitening of embeddings using distributed block matrices.

The variance of raw embeddings is concentrated in a few directions, which dominate all distances.
Whitening centres them, projects them onto their principal components and scales each component to
unit variance.

Vectors are packed into blocks within each partition. MLlib partitions the blocks of a product on a
square grid, so a product with a single block, or a single block column, would run on only one or a
few tasks. Both multiplications therefore arrange their blocks so that the product is a square grid.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    forall,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from geospend.frames import force_sort_merge_join
from geospend.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    to_list_array,
    slice_by_size,
)
from geospend.workspace import pickle_module_by_value, store

pickle_module_by_value(__name__)

BLOCK_BYTES = 4 << 20
# The covariance matrix (128 MB at this size) is decomposed on the driver.
MAX_DIMENSIONS = 4096

# Each matrix multiplication task holds all of its blocks in memory.
_TASK_BYTES = 32 << 20
_CELL = pa.struct({"row": pa.int64(), "column": pa.int64()})
_MATRIX = to_arrow_type(MatrixUDT())
_PACKED_SCHEMA = (
    "part int, place int, n_rows int, sums array<double>, values array<double>"
)
# Blocks are large, so keep row groups small to limit how many a reader loads at once.
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "8",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class WhiteningModel:
    """The transform ``(vector - mean) @ matrix`` and statistics of its training data.

    ``variances`` are the eigenvalues of the covariance of the ``n`` vectors (with divisor ``n``),
    in descending order. Each column of ``matrix`` is the corresponding unit eigenvector divided by
    the square root of its eigenvalue.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    total_variance: float
    matrix: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return self.sums / max(self.n, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has only finite entries."""
    return vector.isNotNull() & forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)
    )


def fit_whitening(
    vectors: DataFrame, components: int | None = None, block_bytes: int = BLOCK_BYTES
) -> WhiteningModel:
    """Fit a whitening model on the leading ``components`` of ``embedding`` (all by default).

    Vectors that are null or have a null or non-finite entry are skipped, and shorter ones are
    zero-padded. Rows are not deduplicated. Zero-variance directions cannot be whitened, so there
    may be fewer components, and none if all vectors are equal or the input is empty. Each
    component's largest-magnitude entry is positive; for tied variances, the basis of the
    eigenspace is arbitrary.
    """
    blocks = _Blocks.of(vectors.select("embedding"), block_bytes)
    n_dims = len(blocks.sums)
    if not n_dims:
        return WhiteningModel(blocks.n, blocks.sums, np.zeros(0), 0.0, np.zeros((0, 0)))
    covariance = _compute_scatter_matrix(blocks, blocks.sums / blocks.n) / blocks.n
    variances, eigenvectors = np.linalg.eigh(covariance)
    tolerance = n_dims * np.finfo(float).eps
    noise_floor = (
        tolerance * variances[-1]
        + (tolerance * np.abs(blocks.sums / blocks.n).max()) ** 2
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    variances = variances[top_indices]
    eigenvectors = eigenvectors[:, top_indices]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(top_indices))]
    )
    matrix = eigenvectors * signs / np.sqrt(variances)
    return WhiteningModel(
        blocks.n, blocks.sums, variances, float(covariance.trace()), matrix
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace the ``embedding`` column with its whitened form.

    Rows whose vector is null or has a null or non-finite entry are dropped. Vectors are zero-padded
    or truncated to the fitted dimensions. All other columns pass through unchanged, regardless of
    their names. Duplicate rows are preserved, and an empty input gives an empty result.
    """
    n_dims, components = model.matrix.shape
    if not components:
        valid_vectors = vectors.where(is_valid_vector(col("embedding")))
        return valid_vectors.withColumn("embedding", array().cast("array<double>"))

    blocks = _Blocks.of(vectors, block_bytes, n_dims)
    passthrough = force_sort_merge_join(blocks.table.select("block", "others"))
    projected = _project_blocks(blocks, model).join(passthrough, "block")
    # Block values are in column-major order.
    vector_sql = f"transform(sequence(0, {components - 1}), k -> values[k * size(others) + place])"
    unpacked = projected.selectExpr(
        f"inline(transform(others, (row, place) -> (row, {vector_sql} AS x)))"
    )
    column_indices = range(len(vectors.columns))
    output_columns = (
        "x" if vectors.columns[i] == "embedding" else f"row._{i}"
        for i in column_indices
    )
    return unpacked.select(*output_columns).toDF(*vectors.columns)


def identity_error(whitened: DataFrame, block_bytes: int = BLOCK_BYTES) -> float:
    """Return the maximum absolute deviation of the ``embedding`` covariance from the identity.

    This measures rounding error on the training vectors and drift on other data. Vectors are
    handled as in :func:`fit_whitening`; if there are none, the error is 0.
    """
    blocks = _Blocks.of(whitened.select("embedding"), block_bytes)
    if not len(blocks.sums):
        return 0.0
    covariance = _compute_scatter_matrix(blocks, blocks.sums / blocks.n) / blocks.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


@dataclass(frozen=True)
class _Blocks:
    """Materialized vector blocks, with the vector count and per-dimension sums.

    Each row of ``table`` holds at most ``height`` vectors and has a unique ``block`` ID less than
    ``numbers``.
    """

    table: DataFrame
    n: int
    sums: np.ndarray
    height: int
    numbers: int

    @classmethod
    def of(
        cls, vectors: DataFrame, block_bytes: int, n_dims: int | None = None
    ) -> "_Blocks":
        limit_arrow_batch_size(vectors.sparkSession)
        renamed = vectors.toDF(*(f"_{i}" for i in range(len(vectors.columns))))
        embedding_column = f"_{vectors.columns.index('embedding')}"
        vector = col(embedding_column).cast("array<double>")
        valid_rows = renamed.where(is_valid_vector(vector)).select(
            (F.slice(vector, 1, n_dims) if n_dims else vector).alias("vector"),
            struct(lit(True), *renamed.drop(embedding_column).columns).alias("others"),
        )
        schema = StructType.fromDDL(_PACKED_SCHEMA).add(
            "others", ArrayType(valid_rows.schema[1].dataType)
        )
        packed = valid_rows.mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes, n_dims or 1), schema
        )
        packed = store(packed, "vector-blocks", _PARQUET_OPTIONS)

        by_dimension = packed.select(
            "*", posexplode_outer("sums").alias("dimension", "total")
        )
        dimension = coalesce("dimension", lit(0)).alias("dimension")
        totals = by_dimension.groupBy(dimension).agg(
            *map(
                expr,
                ("sum(total)", "sum(n_rows)", "max(n_rows)", "max(part)", "max(place)"),
            )
        )
        stats = sorted(totals.collect()) or [(0, None, 0, 1, 0, 0)]
        n, height, max_partition_id, max_block_index = stats[0][2:]
        sums = np.array([total for _, total, *_ in stats if total is not None])
        table = packed.withColumn(
            "block", col("part") * (max_block_index + 1) + col("place")
        )
        return cls(
            table, n, sums, height, (max_partition_id + 1) * (max_block_index + 1)
        )

    @property
    def tasks(self) -> int:
        """The number of tasks for a matrix multiplication, rounded up to a perfect square."""
        cores = self.table.sparkSession.sparkContext.defaultParallelism
        min_tasks = max(
            min(cores, self.numbers), 8 * self.n * len(self.sums) / _TASK_BYTES
        )
        return math.ceil(math.sqrt(min_tasks)) ** 2

    def centred(
        self, mean: np.ndarray, assign_cell: Callable[[int], tuple[int, int]]
    ) -> DataFrame:
        """Subtract ``mean`` from each block and place it at grid cell ``assign_cell(block_id)``."""

        def subtract_mean(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, n_rows, values in zip(*batch.columns):
                    block = np.tile(-mean, (n_rows.as_py(), 1))
                    raw_block = values.values.to_numpy().reshape(
                        len(block), len(values) // len(block)
                    )
                    block[:, : raw_block.shape[1]] += raw_block
                    yield _to_matrix_batch(assign_cell(block_id.as_py()), block)

        return self.table.select("block", "n_rows", "values").mapInArrow(
            subtract_mean, _cell_schema()
        )


def _pack_blocks(batches: Batches, block_bytes: int, min_dims: int) -> Batches:
    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_dims = batch["vector"].value_lengths().to_numpy().max(initial=min_dims)
            if n_dims > MAX_DIMENSIONS:
                raise ValueError(
                    f"a vector has {n_dims} dimensions; the limit is {MAX_DIMENSIONS}"
                )
            for row_slice in slice_by_size(
                np.full(len(batch), 8 * n_dims), block_bytes
            ):
                yield batch[row_slice]

    for block_index, batch in enumerate(split_batches()):
        lengths = batch["vector"].value_lengths().to_numpy()
        block = np.zeros((len(batch), lengths.max()))
        block[np.arange(lengths.max()) < lengths[:, None]] = (
            batch["vector"].flatten().to_numpy()
        )
        scalar_fields = TaskContext.get().partitionId(), block_index, len(batch)
        list_fields = block.sum(axis=0), block.ravel(), batch["others"]
        yield pa.record_batch(
            [pa.array([value], pa.int32()) for value in scalar_fields]
            + [
                to_list_array(values, np.array([0, len(values)]))
                for values in list_fields
            ],
            names=["part", "place", "n_rows", "sums", "values", "others"],
        )


def _compute_scatter_matrix(blocks: _Blocks, mean: np.ndarray) -> np.ndarray:
    """Compute the scatter matrix ``X.T @ X`` of the centred vectors ``X``.

    Each block is hashed to a cell ``(i, j)`` of the product. It is placed in block column ``i`` of
    the left operand (before transposing) and block column ``j`` of the right operand, so each cell
    holds the partial sum for its blocks.
    """
    n_tasks = blocks.tasks
    grid_size = math.isqrt(blocks.tasks)
    n_dims = len(mean)

    def build_operand(axis: int) -> DataFrame:
        def assign_cell(block_id: int) -> tuple[int, int]:
            return (
                block_id,
                divmod(zlib.crc32(b"%d" % block_id) % n_tasks, grid_size)[axis],
            )

        return blocks.centred(mean, assign_cell)

    shapes = (blocks.height, n_dims), (blocks.numbers, grid_size)
    left = _to_block_matrix(build_operand(0), *shapes, n_tasks)
    right = _to_block_matrix(build_operand(1), *shapes)
    product = left.transpose().multiply(right)
    partial_sums = _blocks_to_df(product, grid_size).select(posexplode("values"))
    totals = (
        partial_sums.groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")
    )
    return totals["total"].to_numpy().reshape(n_dims, n_dims)


def _project_blocks(blocks: _Blocks, model: WhiteningModel) -> DataFrame:
    """Multiply a square grid of centred blocks by a block diagonal of whitening matrix copies."""
    grid_size = math.ceil(math.sqrt(blocks.numbers))
    matrix = model.matrix

    def build_diagonal(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                _to_matrix_batch((i, i), matrix) for i in batch["id"].to_pylist()
            )

    cells = blocks.centred(model.mean, lambda block_id: divmod(block_id, grid_size))
    diagonal_ids = blocks.table.sparkSession.range(grid_size, numPartitions=1)
    left = _to_block_matrix(
        cells, (blocks.height, len(matrix)), (grid_size, grid_size), blocks.tasks
    )
    right = _to_block_matrix(
        diagonal_ids.mapInArrow(build_diagonal, _cell_schema()),
        matrix.shape,
        (grid_size, grid_size),
    )
    return _blocks_to_df(left.multiply(right), grid_size)


def _cell_schema() -> StructType:
    return StructType.fromDDL("cell struct<row long, column long>").add(
        "matrix", MatrixUDT()
    )


def _to_matrix_batch(cell: tuple[int, int], block: np.ndarray) -> pa.RecordBatch:
    """Serialize a dense block to Spark SQL's representation of an MLlib matrix."""
    fields = {
        "type": 1,
        "numRows": len(block),
        "numCols": block.shape[1],
        "isTransposed": False,
    }
    columns = [
        (
            to_list_array(block.ravel("F"), np.array([0, block.size])).cast(field.type)
            if field.name == "values"
            else pa.array([fields.get(field.name)], field.type)
        )
        for field in _MATRIX
    ]
    matrix = pa.StructArray.from_arrays(columns, fields=list(_MATRIX))
    return pa.record_batch({"cell": pa.array([cell], _CELL), "matrix": matrix})


def _to_block_matrix(
    cells: DataFrame,
    block_shape: tuple[int, int],
    grid_shape: tuple[int, int],
    min_partitions: int = 0,
) -> BlockMatrix:
    """Build a ``BlockMatrix`` directly from a DataFrame to avoid pickling its values.

    The task count of a multiplication follows its operands' partition counts, so the input is
    padded with empty partitions up to ``min_partitions``.
    """
    if (n_missing := min_partitions - cells.rdd.getNumPartitions()) > 0:
        padding = cells.sparkSession.range(n_missing, numPartitions=n_missing).where(
            "id < 0"
        )
        cells = cells.union(padding.select(lit(None), lit(None)))
    matrix_shape = block_shape[0] * grid_shape[0], block_shape[1] * grid_shape[1]
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", cells, *block_shape, *matrix_shape),
        *block_shape,
    )


def _blocks_to_df(product: BlockMatrix, grid_size: int) -> DataFrame:
    """Return the ``block`` ID and ``values`` of each block in a product with a square grid."""
    cells = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model)
    block_id = col("_1._1") * grid_size + col("_1._2")
    return cells.select(
        block_id.alias("block"), unwrap_udt(col("_2"))["values"].alias("values")
    )
