"""Pack encoded rows into binary blocks of tens of thousands, so training passes avoid per-row conversion."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from ringlift.operators.frames import with_columns
from ringlift.session import checkpoint, core_count

# Approximate maximum number of rows per task in a pass, regardless of input file size.
TASK_ROWS = 1_000_000

_BATCHES_PER_PACK = 4
_CODEC = "lz4_raw"

Arrays = dict[str, np.ndarray]


def _maybe_compress(raw: bytes) -> bytes:
    """Return the compressed bytes if they are under half the original size, otherwise `raw`."""
    compressed = pa.compress(raw, _CODEC, asbytes=True)
    return compressed if 2 * len(compressed) < len(raw) else raw


def _maybe_decompress(buffer: pa.Buffer, size: int) -> pa.Buffer:
    return pa.decompress(buffer, size, _CODEC) if len(buffer) < size else buffer


class PackedLayout:
    """Serializes named, typed arrays as the binary columns of one row. Their last axis indexes the packed rows."""

    def __init__(self, **dtypes: DTypeLike):
        self._types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = ", ".join(["rows bigint", *(f"{name} binary" for name in dtypes)])

    def pack(self, rows: int, arrays: Arrays) -> pa.RecordBatch:
        """Serialize the arrays into a single-row record batch."""
        raw = {
            name: arrays[name].astype(dtype.base, copy=False).tobytes()
            for name, dtype in self._types.items()
        }
        return pa.record_batch(
            {"rows": [rows]}
            | {name: [_maybe_compress(values)] for name, values in raw.items()}
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
        """Yield each pack's deserialized arrays along with its other columns."""
        for batch in batches:
            for index, row in enumerate(
                batch.drop_columns(list(self._types)).to_pylist()
            ):
                for name, dtype in self._types.items():
                    raw = _maybe_decompress(
                        batch[name][index].as_buffer(), row["rows"] * dtype.itemsize
                    )
                    row[name] = np.frombuffer(raw, dtype.base).reshape(
                        *dtype.shape, row["rows"]
                    )
                yield row

    def join(self, packs: Sequence[Arrays]) -> Arrays:
        """Concatenate the arrays of several packs along the last axis."""
        return {
            name: np.concatenate([pack[name] for pack in packs], axis=-1)
            for name in self._types
        }

    def deal(
        self,
        df: DataFrame,
        encode: Callable[[pa.RecordBatch], Arrays],
        load_factor: int = 1,
    ) -> DataFrame:
        """Encode and pack all rows, assign each pack a unique `number`, and repartition the packs evenly.

        Each partition gets up to `load_factor * TASK_ROWS` rows. Use a factor above 1 when per-row work is cheap.
        """

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_PACK)):
                yield self.pack(len(batch), encode(batch))

        packs = df.mapInArrow(pack_batches, self.schema)
        packs = checkpoint(
            with_columns(
                packs,
                number="monotonically_increasing_id()",
                _source="spark_partition_id()",
            )
        )
        num_packs, num_rows, num_source_partitions = packs.selectExpr(
            "count(*)", "sum(rows)", "max(_source) + 1"
        ).first()
        if num_packs <= 1:
            return packs.drop("_source")
        num_cores = core_count(df.sparkSession)
        num_partitions = min(
            num_packs,
            num_cores * math.ceil(num_rows / num_cores / (load_factor * TASK_ROWS)),
        )
        # Distribute packs round-robin, with each source partition starting at its own offset.
        partition_expr = f"int((bigint(_source) * {num_partitions} DIV {num_source_partitions} + number - shiftleft(bigint(_source), 33)) % {num_partitions})"
        return (
            with_columns(packs, _task=partition_expr)
            .repartitionById(num_partitions, "_task")
            .drop("_source", "_task")
        )
