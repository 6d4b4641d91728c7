"""Where jobs keep intermediate tables: the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their intermediate tables and stream progress there. When the
    session names none (a local session, as in tests), a fresh folder is made
    and registered as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="parity-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def state_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for state that later runs read back (``<checkpoint dir>/parity-state/<name>``).

    It sits under the configured ``spark.checkpoint.dir`` itself, not under
    this session's own sub-folder, so the next session finds it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/parity-state/{name}"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path.

    Any other failure is raised: a table that can't be read isn't an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read from there, so that several actions compute it once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
