"""Where jobs put tables they write and lineage cuts.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; jobs read that setting from the session.  Only a
local session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job tables and saved models.

    This is the folder named by ``spark.checkpoint.dir`` (Spark itself puts
    each application's RDD checkpoints in a subfolder of it).  Without the
    setting, the parent of a checkpoint folder set on the context is used.  A
    local session with neither gets a new folder; a cluster session with
    neither is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    fresh = tempfile.mkdtemp(prefix="exitwatch-")
    sc.setCheckpointDir(fresh)
    return fresh


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = file_system(spark, path)
    return bool(fs.exists(found))


def table_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one written table."""
    return f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder (reliable, not local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Python code that runs inside tasks (``mapInPandas`` kernels) imports the
    package there.  Once per application the package is zipped in memory,
    written to the shared folder and added with ``addPyFile``.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    package_dir = os.path.dirname(root)
    base = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    target = f"{shared_dir(spark)}/code-{uuid.uuid4().hex[:12]}/{os.path.basename(package_dir)}.zip"
    fs, path = file_system(spark, target)
    out = fs.create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
