"""Many small Parquet files on a mounted file system, one in a folder per value of some columns.

Hadoop starts a process for the permissions of every file and folder that it
makes there, which takes far longer than writing a few rows.  So tasks write
these files with Arrow, in the layout that Spark reads as a partitioned table.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

#: Characters that Spark writes as a code in the name of a partition folder.
CODED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def folder_name(column: str, value: object) -> str:
    """The name of a partition folder."""
    coded = lambda text: CODED.sub(lambda found: f"%{ord(found[0]):02X}", text)
    return f"{coded(column)}={'__HIVE_DEFAULT_PARTITION__' if value is None or value == '' else coded(str(value))}"


def runs_of(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple[list, pa.RecordBatch]]:
    """The batch cut where the values of the columns change, with these values."""
    codes = [batch[c].dictionary_encode("encode").indices.to_numpy(zero_copy_only=False) for c in columns]
    changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in codes], axis=0)) + 1
    for start, end in zip([0, *changes], [*changes, batch.num_rows]):
        yield [batch[c][start].as_py() for c in columns], batch.slice(start, end - start)


def folder_writer(folder: str, partitions: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that writes rows sorted by ``partitions`` and returns each folder's number of rows.

    A file gets its name when it is complete.  A task that runs again replaces it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, writer, started, rows = None, None, "", 0

        def finish() -> pa.RecordBatch:
            writer.close()
            os.replace(started, os.path.join(os.path.dirname(started), "part-0.parquet"))
            return pa.RecordBatch.from_pydict({"n_rows": pa.array([rows], pa.int64())})

        for batch in batches:
            if not batch.num_rows:
                continue
            for values, part in runs_of(batch, partitions):
                part = part.drop_columns(list(partitions))
                if writer is None or values != current:
                    if writer is not None:
                        yield finish()
                    place = os.path.join(folder, *map(folder_name, partitions, values))
                    os.makedirs(place, exist_ok=True)
                    current, started, rows = values, os.path.join(place, f".{uuid.uuid4().hex}"), 0
                    writer = pq.ParquetWriter(started, part.schema)
                writer.write_batch(part)
                rows += part.num_rows
        if writer is not None:
            yield finish()

    return write
