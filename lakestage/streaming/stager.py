"""Stage landing files as they arrive, exactly once, surviving stops and restarts.

Spark's file stream source discovers new files and records every file it has handed out in the query
checkpoint, so no file is taken twice. Each micro-batch reads its files with the drifting-header reader,
stages the records and writes them to ``batch-<stream>-<id>/<attempt>`` in the dataset. A marker file,
``_SUCCESS``, published after the write, makes the attempt part of the dataset; readers skip folders without one.
Nothing is renamed, so this holds on object stores too. Spark re-runs a batch that stopped halfway with the same
id and the same files. If one of its attempts has the marker, the batch finished before the stop
and is not written again. A file's records therefore land in the dataset together, once.

Run it continuously, or with ``available_now=True`` as a batch job that stages only files not staged by
earlier runs.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakestage.layout import ADDRESS, FULL_NAME, KNOWN_COLUMNS
from lakestage.plans.staging import immunization_recipe, stage
from lakestage.session import CSV_WRITE_OPTIONS, work_root
from lakestage.sources.files import filesystem, list_files
from lakestage.sources.landing import data_files, file_headers, read_files_merged

LOG = logging.getLogger(__name__)

PUBLISHED = "_SUCCESS"

FILES_PER_BATCH = 10_000  # each batch has a fixed cost of some seconds, so a backlog is taken in few batches
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def arriving_files(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of new files under ``folder`` at any depth: ``path``, ``length``, ``modificationTime``.

    Names starting with ``_`` or ``.`` and zero-byte files are never emitted.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _stream_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which a file stream looks up its batch's files in a few tasks, not in one for each file."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(LOOKUP_TASKS, str(spark.sparkContext.defaultParallelism))
    return session


class LandingStager:
    """Stages the data files arriving under ``landing_folder`` into the dataset folder ``target``."""

    def __init__(self, spark: SparkSession, landing_folder: str, target: str, checkpoint: str, recipe=None):
        self.spark = spark
        self.landing_folder = landing_folder.rstrip("/")
        self.target = target.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.recipe = recipe or immunization_recipe()

    def _batch_name(self, batch_id: int) -> str:
        """Folder of one batch. It holds the stream's own id, which Spark keeps in the checkpoint, so streams can share a target."""
        filesys, inner = filesystem(f"{self.checkpoint}/metadata")
        with filesys.open_input_stream(inner) as f:
            stream = json.loads(f.read())["id"]
        return f"batch-{stream}-{batch_id:08d}"

    def _stage_batch(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.target}/{self._batch_name(batch_id)}"
        filesys, inner = filesystem(folder)
        written = filesys.get_file_info(pafs.FileSelector(inner, recursive=True, allow_not_found=True))
        if any(f.base_name == PUBLISHED for f in written):
            LOG.info("batch %d was already staged before a restart", batch_id)
            return
        work_root(self.spark)
        files = batch.where(F.col("length") > 0).select("path", "length").checkpoint()
        if files.isEmpty():
            return
        records = read_files_merged(self.spark, files, self.landing_folder, required=KNOWN_COLUMNS)
        staged = stage(records, self.recipe)
        attempt = f"{folder}/{uuid.uuid4().hex[:12]}"
        writer = staged.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(attempt)
        self._publish(attempt)

    def _publish(self, attempt: str) -> None:
        """Make a fully written attempt part of the dataset by one small file."""
        filesys, inner = filesystem(attempt)
        with filesys.open_output_stream(f"{inner}/{PUBLISHED}"):
            pass

    def start(
        self, *, available_now: bool = False, processing_time: str = "2 seconds", max_files_per_trigger: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        stream = arriving_files(_stream_session(self.spark), self.landing_folder, max_files_per_trigger=max_files_per_trigger)
        writer = (
            stream.select("path", "length")
            .writeStream.foreachBatch(self._stage_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self) -> None:
        """Stage every file not staged yet, then stop (a batch run that is safe to repeat)."""
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """The published batches of the staged dataset, each file read by its own header; derived columns last."""
    work_root(spark)
    listing = list_files(spark, target).withColumn("folder", F.regexp_replace("path", "/[^/]*$", ""))
    published = listing.where(F.col("path").endswith(f"/{PUBLISHED}")).select("folder")
    files = data_files(listing).join(published, "folder", "left_semi")
    df = read_files_merged(spark, files, target, headers=file_headers(files, target).checkpoint())
    lowered = {c.lower(): c for c in df.columns}
    derived = [lowered.get(FULL_NAME.lower()), lowered.get(ADDRESS.lower())]
    rest = [c for c in df.columns if c not in derived]
    return df.select(*rest, *[F.col(d).alias(n) for d, n in zip(derived, [FULL_NAME, ADDRESS]) if d])
