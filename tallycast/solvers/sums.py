"""Additive statistics computed per block of rows and used to fit models on a full table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Limit the record size, as a task buffers up to 100 records when writing or reading a checkpoint.
RECORD_BYTES = 256 << 10


def blocks_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert each Arrow batch of doubles to a NumPy matrix."""
    return (
        np.array([column.to_numpy() for column in batch.columns]).T for batch in batches
    )


def store_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each Arrow batch of doubles into consecutive binary records."""
    for block in blocks_of_rows(batches):
        payload = block.T.tobytes()
        for start in range(0, len(payload), RECORD_BYTES):
            end = start + RECORD_BYTES
            metadata = {"n_columns": [block.shape[1]], "is_last": [end >= len(payload)]}
            yield pa.record_batch({**metadata, "values": [payload[start:end]]})


def stored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize the records produced by `store_blocks` into matrices."""
    chunks = []
    for batch in batches:
        for n_columns, is_last, payload in zip(*batch.columns):
            chunks.append(payload.as_py())
            if is_last.as_py():
                yield np.frombuffer(b"".join(chunks)).reshape(n_columns.as_py(), -1).T
                chunks = []


def partition_total(
    batches: Iterator[pa.RecordBatch],
    *,
    measure: Callable[[np.ndarray], np.ndarray],
    read: Callable = blocks_of_rows,
) -> Iterator[pa.RecordBatch]:
    """Sum `measure` over a partition's batches and emit one record per matrix element."""
    total = sum(map(measure, read(batches)))
    if np.ndim(total):
        row, column = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch({"row": row, "column": column, "amount": total.ravel()})


def products(block: np.ndarray) -> np.ndarray:
    """Return the Gram matrix: the dot product of every pair of columns."""
    return block.T @ block


def log_loss_derivatives(block: np.ndarray, *, coefficients: np.ndarray) -> np.ndarray:
    """Compute the weighted log loss and its derivatives for rows of (weight, label, features...).

    The result holds the loss at [0, 0], the gradient at [0, 1:] and the Hessian at [1:, 1:].
    """
    weights = block[:, 0]
    labels = block[:, 1]
    features = block[:, 2:]
    logits = features @ coefficients
    softplus = np.logaddexp(0, logits)
    probs = np.exp(logits - softplus)
    result = np.zeros((len(coefficients) + 1,) * 2)
    result[0, 0] = weights @ (softplus - labels * logits)
    result[0, 1:] = (weights * (probs - labels)) @ features
    result[1:, 1:] = (features.T * (weights * probs * (1 - probs))) @ features
    return result
