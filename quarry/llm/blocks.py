"""Documents packed into blocks: large runs of text compress far better on their way than single texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.repeats import by_bucket

GATHERED = "block long, docs binary"


def gathered(block_of: Callable[[pa.RecordBatch], np.ndarray]):
    """For ``mapInArrow``: one row per block and batch, holding the batch's documents of that block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"block": [], "docs": []}
            block = block_of(batch)
            for rows in by_bucket(block):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as writer:
                    writer.write_batch(batch.take(pa.array(rows)))
                out["block"].append(int(block[rows[0]]))
                out["docs"].append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema([("block", pa.int64()), ("docs", pa.binary())]))
    return run


def unpacked(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for docs in table.column("docs"):
        yield from pa.ipc.open_stream(docs.as_buffer())


def packed(table: pa.Table | pa.RecordBatch) -> bytes:
    """A table as one value, so that it travels and meets others as one row."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def opened(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def in_blocks(rows: DataFrame, n: int, name: str) -> DataFrame:
    """``rows`` packed into about ``n`` rows, however many partitions they lie in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if waiting := list(batches):
            yield pa.RecordBatch.from_arrays([pa.array([packed(pa.Table.from_batches(waiting))], pa.binary())], [name])
    return rows.coalesce(n).mapInArrow(run, f"{name} binary")
