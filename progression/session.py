"""Session helpers for running the jobs outside a managed cluster.

On a cluster, submit with ``--py-files`` (or install the package on the
executors) and configure ``spark.checkpoint.dir`` to a shared folder.  For a
local run, :func:`local_session` builds a session and :func:`ship_package`
makes the package importable by Python workers.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("progression")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        # Small inputs still spread over every core: a file is split by row
        # groups once its size passes the per-core share, instead of being
        # read by one task because it is smaller than the 4 MB open cost.
        .config("spark.sql.files.openCostInBytes", str(512 * 1024))
        .config("spark.driver.memory", memory)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Zip this package and add it to the session's Python path (once per session).

    Operators that run Python on executors (``mapInPandas``,
    ``applyInPandas``) call this so their code can be unpickled there even
    when the package is not installed on the executors.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="progression-pkg-")
    archive = shutil.make_archive(
        os.path.join(folder, "progression"), "zip", root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg)
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
