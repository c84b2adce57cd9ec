"""Datasets whose loads can be repeated, and whose readers only ever see complete loads.

Every attempt to load writes a folder of its own. One empty file in the dataset's log then makes it count, so a load that dies on
the way leaves nothing behind for readers, and a full reload replaces the old contents at one moment. The log names each load: a
load that is repeated after a lost confirmation is found there and adds nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.sources.files import filesystem

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """A completed load: its place in the log, its id, whether it replaced all earlier ones, and its folder's name."""

    number: int
    load_id: str
    full_reload: bool
    attempt: str

    def entry(self) -> str:
        return f"{self.number:09d},{'reload' if self.full_reload else 'append'},{quote(self.load_id, safe='')},{quote(self.attempt, safe='')}"

    @staticmethod
    def of(entry: str) -> Load:
        number, kind, load_id, attempt = entry.split(",")
        return Load(int(number), unquote(load_id), kind == "reload", unquote(attempt))


class CommittedDataset:
    """A Parquet dataset in ``folder``: ``data/`` holds one folder per attempt, ``log/`` one empty file per completed load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def loads(self) -> list[Load]:
        """All completed loads in order. If two attempts at one load were completed side by side, the first counts."""
        filesys, inner = filesystem(f"{self.folder}/log")
        found = filesys.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
        first: dict[str, Load] = {}
        for load in map(Load.of, sorted(f.base_name for f in found if f.type == pafs.FileType.File)):
            first.setdefault(load.load_id, load)
        return list(first.values())

    def current(self) -> list[Load]:
        """The loads that make up the dataset: the last full reload and what followed it."""
        done = self.loads()
        last = max((i for i, load in enumerate(done) if load.full_reload), default=0)
        return done[last:]

    def load(self, rows: DataFrame, load_id: str, *, full_reload: bool = False) -> bool:
        """Add ``rows``, or with ``full_reload`` replace the contents by them. Returns False if this load was completed before.

        ``rows`` may be read from the dataset itself: nothing is deleted, old folders only stop counting.
        """
        done = self.loads()
        if any(load.load_id == str(load_id) for load in done):
            LOG.info("load %s of %s was completed before", load_id, self.folder)
            return False
        load = Load(done[-1].number + 1 if done else 0, str(load_id), full_reload, uuid.uuid4().hex)
        rows.write.parquet(f"{self.folder}/data/{load.attempt}")
        self._complete(load)
        return True

    def write_loads(self, rows: DataFrame, load_ids: Sequence[str]) -> dict[str, str]:
        """Write the rows of many loads in one job; the column ``load_id`` tells them apart. Returns each load's attempt.

        However many loads there are, the job is the same. Nothing counts before ``complete_loads``.
        """
        batch = uuid.uuid4().hex
        folder = f"{self.folder}/data/{batch}"
        numbers = {load_id: number for number, load_id in enumerate(dict.fromkeys(map(str, load_ids)))}
        numbered = self.spark.createDataFrame(list(numbers.items()), "_load string, _number long")
        dealt = rows.join(F.broadcast(numbered), F.col("load_id").cast("string") == F.col("_load")).drop("_load")
        dealt.hint("rebalance", "_number").write.partitionBy("_number").parquet(f"{folder}/rows")
        rows.limit(0).write.parquet(f"{folder}/none")
        filesys, inner = filesystem(f"{folder}/rows")
        filled = {f.base_name for f in filesys.get_file_info(pafs.FileSelector(inner))}
        return {i: f"{batch}/rows/_number={n}" if f"_number={n}" in filled else f"{batch}/none" for i, n in numbers.items()}

    def complete_loads(self, requests: Sequence[tuple[str, bool]], attempts: Mapping[str, str]) -> list[bool]:
        """Make written loads count, one after the other. ``requests`` holds load ids and whether they replace the contents.

        Returns for each whether it was added: a load that was completed before, also by an earlier request, adds nothing.
        """
        done = self.loads()
        known, number, added = {load.load_id for load in done}, done[-1].number + 1 if done else 0, []
        for load_id, full_reload in requests:
            added.append(str(load_id) not in known)
            if added[-1]:
                self._complete(Load(number, str(load_id), full_reload, attempts[str(load_id)]))
                known.add(str(load_id))
                number += 1
        return added

    def _complete(self, load: Load) -> None:
        filesys, inner = filesystem(f"{self.folder}/log")
        filesys.create_dir(inner, recursive=True)
        with filesys.open_output_stream(f"{inner}/{load.entry()}"):
            pass

    def read(self) -> DataFrame | None:
        """The contents as of now, columns by name; None before the first load. Loads completed later do not change the result."""
        folders = [f"{self.folder}/data/{load.attempt}" for load in self.current()]
        return self.spark.read.option("mergeSchema", "true").parquet(*folders) if folders else None
