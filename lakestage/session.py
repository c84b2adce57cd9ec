"""Session settings the library relies on: a shared work folder and the CSV dialect."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, streaming state and intermediate tables under it, so it must be visible to
    every executor. On a cluster it has to be set by the deployment. Only a local session with the
    setting absent gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    root = tempfile.mkdtemp(prefix="lakestage-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root, for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Timestamps are written with microseconds and an offset so a CSV round trip is exact.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options that make a CSV round trip lossless for text with commas, quotes, line breaks and outer
# spaces. Reading with multiLine keeps quoted line breaks inside one record. The writer renders null as
# an empty field and an empty string as ``""``; the reader's null marker is a NUL character, which
# no empty field equals, so an unquoted empty field reads as null and ``""`` as an empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "nullValue": "\u0000",
}


class session_conf:
    """Set a session configuration inside a ``with`` block and restore it afterwards.

    A streaming query copies the session configuration when it starts, so settings that must be
    fixed for the life of a query's state (such as its number of state partitions) can be given to
    one query without changing the session for other work.
    """

    def __init__(self, spark: SparkSession, key: str, value: str | None):
        self.spark, self.key, self.value = spark, key, value
        self.before: str | None = None

    def __enter__(self):
        if self.value is not None:
            self.before = self.spark.conf.get(self.key, None)
            self.spark.conf.set(self.key, self.value)
        return self

    def __exit__(self, *exc):
        if self.value is not None:
            if self.before is None:
                self.spark.conf.unset(self.key)
            else:
                self.spark.conf.set(self.key, self.before)
        return False
