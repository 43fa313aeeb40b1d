"""Session-level helpers: the shared work folder and shipping this package.

Jobs that must write (decoded tables, quarantine, bookmarks, stream sinks and
checkpoints) write below the folder the cluster names as its checkpoint
directory, so every executor sees the same files and a lost executor never
takes intermediate results with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHIPPED = False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  A local-mode session without one
    gets a fresh folder of its own; a cluster session without one raises."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own machine is the whole cluster.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="babillard-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(a folder every executor can read and write)"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/babillard/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package's Python code available to executor Python workers.

    Functions used inside ``mapInArrow`` or ``applyInPandas`` are pickled by
    value, so executors do not need the package installed."""
    global _SHIPPED
    if _SHIPPED:
        return
    from pyspark import cloudpickle

    import babillard

    cloudpickle.register_pickle_by_value(babillard)
    _SHIPPED = True


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder
    (reliable checkpoint: survives the loss of any executor)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
