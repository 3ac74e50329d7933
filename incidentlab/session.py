"""Session construction and the shared working folder.

Jobs that must cut lineage or persist intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when that is
unset, and only on a local master, a fresh temporary folder is created.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "incidentlab", driver_memory: str = "8g",
                  **conf: str) -> SparkSession:
    """A session with the settings the library is written for.

    AQE is on so that data-dependent joins switch to broadcast only after
    the runtime size of the small side is known, and skewed partitions are
    split.  Timestamps are NTZ throughout, so the session zone only pins
    the parsing of text times.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Path of a working folder below the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    When neither is set and the master is local, a temporary folder is made
    once per process and registered as the checkpoint folder; on a cluster
    an unset checkpoint folder is an error, because executors cannot share
    a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        base = _LOCAL_FALLBACK.get("base")
        if base is None:
            base = tempfile.mkdtemp(prefix="incidentlab-")
            _LOCAL_FALLBACK["base"] = base
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return os.path.join(base, "incidentlab", *parts)


def input_tag(path: str) -> str:
    """A short stable tag for an input folder, used to key derived outputs.

    Paths with a scheme stand for themselves; local ones count from the root.
    """
    whole = path if re.match(r"[A-Za-z][\w+.-]*:/", path) else os.path.abspath(path)
    return hashlib.sha1(whole.encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder."""
    work_dir(spark)
