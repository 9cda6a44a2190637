"""Running per-text code inside Spark tasks, over UTF-8 bytes and in bounded slices.

A word, unless an operator says otherwise, is a run of characters other than
ASCII white space; ``bytes.split()`` cuts UTF-8 text exactly there.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1024 * 1024


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes (null as empty), cut into lists of about ``slice_bytes``."""
    part, size = [], 0
    for scalar in texts.cast(pa.large_binary()):
        value = scalar.as_py() or b""
        part.append(value)
        size += len(value)
        if size >= slice_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def text_function(prepare: Callable[[], Callable[[list[bytes]], pa.Array]], returns: str):
    """A column function over texts.

    ``prepare`` runs once per task and returns the function that maps a slice
    of texts to one value each, so tables it builds serve the whole task.
    The function is marked non-deterministic only to keep the optimizer from
    evaluating it twice when a later filter reads its result.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for texts in batches:
            parts = [compute(part) for part in slices(texts)]
            yield pa.concat_arrays(parts) if len(parts) != 1 else parts[0]

    return F.arrow_udf(run, returns).asNondeterministic()


def struct_array(columns: dict[str, Iterable], types: dict[str, pa.DataType]) -> pa.Array:
    arrays = [v if isinstance(v, pa.Array) else pa.array(v, types[k]) for k, v in columns.items()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
