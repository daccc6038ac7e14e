"""Where jobs put the tables they write.

Jobs that must materialise a result (ingested tables, merged tables, exports,
streaming checkpoints) write under the session's checkpoint folder, which a
cluster points at shared storage. Each call takes a fresh sub-folder, so runs
never overwrite one another.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses ``spark.checkpoint.dir`` or the folder set with
    ``SparkContext.setCheckpointDir``. When neither is set, a session in one
    local process gets a new local folder; any other session must name one
    that all its machines share.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = tempfile.mkdtemp(prefix="reelstats-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder and read back.

    Unlike a checkpoint, the result is planned by its real size. Estimates of
    checkpoints multiply with every join, until planning a loop never ends.
    """
    path = new_output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
