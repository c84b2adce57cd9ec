"""Join files into one, with many tasks.

The sizes of the files tell where each begins in the joined one. That one is then filled in byte ranges of equal size, each by a
task of its own, so no task grows with the file. This needs a file system that can write into the middle of a file, as local and
mounted ones can; object stores and HDFS cannot.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import SparkSession

from lakestage.sources.files import filesystem

RANGE_BYTES = 64 << 20
COPY_BYTES = 4 << 20  # held in memory at once


def can_fill(uri: str) -> bool:
    """Whether files at ``uri`` can be filled in ranges."""
    return urlparse(uri).scheme in ("", "file")


def join_files(spark: SparkSession, parts: Sequence[tuple[str, int]], target: str, range_bytes: int | None = None) -> int:
    """Write the files ``parts`` (path and length) one after another to the new file ``target``; returns how many ranges were filled."""
    step = range_bytes or RANGE_BYTES
    pieces, end = [], 0  # range, part, where to read, where to write, how much
    for path, length in parts:
        done = 0
        while done < length:
            size = min(length - done, step - end % step)
            pieces.append((end // step, path, done, end, size))
            done, end = done + size, end + size
    with open(target, "xb") as f:
        f.truncate(end)
    if not pieces:
        return 0

    def fill(batches):
        filesys, _ = filesystem(target)
        for batch in batches:
            with open(target, "r+b") as out:
                for path, start, to, size in zip(batch["path"], batch["start"], batch["to"], batch["size"]):
                    out.seek(to)
                    with filesys.open_input_file(path) as part:
                        part.seek(start)
                        while size:
                            data = part.read(min(size, COPY_BYTES))
                            if not data:
                                raise EOFError(f"{path} is shorter than it was")
                            out.write(data)
                            size -= len(data)
            yield pd.DataFrame({"n": [len(batch)]})

    ranges = pieces[-1][0] + 1
    wanted = spark.createDataFrame(pieces, "range long, path string, start long, to long, size long")
    filled = wanted.repartitionByRange(ranges, "range").mapInPandas(fill, "n long")
    if sum(r["n"] for r in filled.collect()) != len(pieces):
        raise OSError(f"{target} is incomplete")
    return ranges
