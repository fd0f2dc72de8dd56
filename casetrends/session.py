"""Session settings and shared storage locations.

Jobs that write tables or streaming checkpoints need a folder every executor
can reach.  The cluster names it in ``spark.checkpoint.dir``; that setting is
read from the session and only filled in for local sessions where it is unset
(tests, single-machine runs).
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day arithmetic and adaptive execution,
# which coalesces small shuffles and re-plans joins from runtime sizes.  Python workers get a few
# megabytes at a time: one feed page is 20 KB of text, so Spark's default of 64 MB holds thousands.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "casetrends", driver_memory: str | None = None
                  ) -> SparkSession:
    """A session with the settings the jobs expect; the web UI stays off.

    ``driver_memory`` only applies when this call starts the JVM; in local
    mode it is also the executors' heap.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    The pandas UDFs are pickled by reference to their module, so executors
    need the package; it is zipped and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    import casetrends

    root = os.path.dirname(os.path.abspath(casetrends.__file__))
    fd, path = tempfile.mkstemp(prefix="casetrends-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    ship_package(spark)
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session has it.  A local session
    without it gets a fresh temporary folder, which is then also registered as
    the checkpoint folder; a cluster session without it is an error, because a
    machine-local folder is invisible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="casetrends-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


# Version of the table and checkpoint layout under the shared folder; tables
# written with another layout are never read or overwritten.
LAYOUT_VERSION = 3


def warehouse_dir(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> str:
    """Folder for the tables derived from one input folder.

    Tables from different inputs never share a folder: the input path is
    hashed into the name, under the current layout version.
    """
    if warehouse:
        return warehouse.rstrip("/")
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/casetrends/layout-{LAYOUT_VERSION}/{tag}"
