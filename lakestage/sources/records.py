"""Cut CSV files into records in parallel, also files of any size whose quoted fields hold line breaks.

A line break ends a record only outside quotes, and whether a byte is quoted depends on all quotes before it. So files are
cut into byte ranges, and a first pass counts the quotes and the possible records of every range. Running sums over these counts, a
few numbers per range, tell for each range whether it begins inside quotes and how many records come before it. A second
pass then cuts every range on its own. Records are numbered on the way, so a row index needs no shuffle.

Fields with quotes, commas or line breaks must be quoted, with quotes inside them doubled, as CSV writers do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.sources.files import BOM, filesystem, inner_path_of

RANGE_BYTES = 16 << 20
TASK_BYTES = 64 << 20

QUOTE, LINE_FEED, RETURN = b'"\n\r'


def _dealt(ranges: DataFrame, files: DataFrame) -> DataFrame:
    """``ranges`` spread over as many tasks as the bytes of ``files`` call for. A range is a short row, whatever it stands for."""
    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return ranges.repartition(int(tasks), "path", "start")


def file_ranges(files: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Byte ranges (``path``, ``start``, ``stop``, ``length`` of the file) that cover ``files`` (``path``, ``length``)."""
    step = F.lit(range_bytes or RANGE_BYTES).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, step)).alias("start")
    ranges = files.where("length > 0").select("path", "length", starts)
    return _dealt(ranges.select("path", "start", F.least(F.col("start") + step, "length").alias("stop"), "length"), files)


def _read(filesys: pafs.FileSystem, path: str, start: int, stop: int, length: int) -> np.ndarray:
    """The bytes from ``start`` to ``stop``; at the end of the file a line feed is added, which ends its last record."""
    with filesys.open_input_file(inner_path_of(path)) as f:
        data = f.read_at(min(stop, length) - start, start)
    return np.frombuffer(data + b"\n" if stop >= length else data, np.uint8)


def _line_ends(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All line feeds, and for each whether an odd number of quotes comes before it."""
    feeds = np.flatnonzero(data == LINE_FEED)
    return feeds, np.searchsorted(np.flatnonzero(data == QUOTE), feeds) % 2 == 1


def _filled(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a record, and not an empty line, begins at each of ``starts``."""
    first = data[starts]
    return (first != LINE_FEED) & ~((first == RETURN) & (data[np.minimum(starts + 1, len(data) - 1)] == LINE_FEED))


def _mark(data: np.ndarray) -> int:
    """The length of the byte-order mark that a file begins with, if any."""
    return len(BOM) if data[: len(BOM)].tobytes() == BOM else 0


def count_ranges(ranges: DataFrame, root: str) -> DataFrame:
    """``ranges`` with ``quoted``, whether each begins inside quotes, ``before``, the file's records that begin earlier, and ``records``.

    A record belongs to the range that holds the line break before it; a file's first record, its header, to the first range.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesys, _ = filesystem(root)
        for batch in batches:
            out = []
            for path, start, stop, length in zip(*(c.to_pylist() for c in batch.columns)):
                data = _read(filesys, path, start, stop + 2, length)  # two bytes more tell whether the last line is empty
                feeds, odd = _line_ends(data)
                own = np.searchsorted(feeds, stop - start)
                filled, odd = _filled(data, feeds[:own] + 1), odd[:own]
                first = int(start == 0 and _filled(data, np.array([_mark(data)]))[0])
                quotes = int(np.count_nonzero(data[: stop - start] == QUOTE))
                out.append((path, start, stop, length, quotes, first + int((filled & ~odd).sum()), int((filled & odd).sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["path", "start", "stop", "length", "quotes", "outside", "inside"])

    counted = ranges.mapInArrow(count, "path string, start long, stop long, length long, quotes long, outside long, inside long")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("quoted", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    counted = counted.withColumn("records", F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")))
    counted = counted.withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
    return counted.select("path", "start", "stop", "length", "quoted", "before", "records")


def csv_records(files: DataFrame, root: str, range_bytes: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """All records of ``files`` (``path``, ``length``) below ``root``: ``path``, ``number`` and the ``record`` as text.

    Records are numbered from 1 in file order; headers, empty lines and a byte-order mark are left out. Only files longer than ``range_bytes``
    are read twice. ``counted`` may pass the result of ``count_ranges`` if it is already there.
    """
    if counted is None:
        large = F.col("length") > (range_bytes or RANGE_BYTES)
        counted = file_ranges(files.where(~large), range_bytes).withColumns({"quoted": F.lit(False), "before": F.lit(0).cast("long")})
        if not files.where(large).isEmpty():
            cut = count_ranges(file_ranges(files.where(large), range_bytes), root).drop("records")
            counted = counted.unionByName(cut)

    def cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesys, _ = filesystem(root)
        for batch in batches:
            for path, start, stop, length, quoted, before in zip(*(c.to_pylist() for c in batch.columns)):
                more = 1 << 16
                while True:  # until the end of the last record that begins here is in sight
                    data = _read(filesys, path, start, stop + more, length)
                    feeds, odd = _line_ends(data)
                    ends = feeds[odd == quoted]
                    if start == 0:
                        ends = np.concatenate([[_mark(data) - 1], ends])
                    if stop + more >= length and (not len(ends) or ends[-1] < len(data) - 1):
                        ends = np.append(ends, len(data) - 1)  # an open quote ends with the file
                    begun = int(np.searchsorted(ends, stop - start))
                    if begun == 0 or begun < len(ends):
                        break
                    more *= 8
                if begun == 0:
                    continue
                ends = ends[: begun + 1]
                records = pa.StringArray.from_buffers(begun, pa.py_buffer((ends + 1).astype(np.int32)), pa.py_buffer(data))
                records = records.filter(pa.array(_filled(data, ends[:-1] + 1)))
                columns = [pa.array([path] * len(records), pa.string()), pa.array(before + np.arange(len(records)))]
                numbered = pa.RecordBatch.from_arrays([*columns, pc.ascii_rtrim(records, "\r\n")], ["path", "number", "record"])
                yield numbered.slice(1 if start == 0 else 0)  # less the header, number 0

    columns = ["path", "start", "stop", "length", "quoted", "before"]
    return _dealt(counted.select(*columns), files).mapInArrow(cut_records, "path string, number long, record string")
