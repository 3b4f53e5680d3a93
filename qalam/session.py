"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate tables, models or stream checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
that every executor sees the same files and a lost executor can re-read
them.  Each run takes a fresh, uniquely named sub-folder; nothing that a run
did not create itself is ever removed.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "qalam", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time, so the shuffle width need not be tuned per table.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Python UDFs are pickled by reference to their module, so workers must be
    able to import ``qalam``.  Where it is not installed on the workers, a zip
    of the package is added to the application's Python files, as
    ``--py-files`` would do.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(fresh_local_dir(spark, "pyfiles"), "qalam.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)


def fresh_local_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder on the driver's file system, for files Spark itself distributes."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), "qalam-driver")
    path = os.path.join(root, "qalam", purpose, uuid.uuid4().hex)
    os.makedirs(path, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting one only when none is set.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that value
    always wins.  ``fallback`` (or a folder under the system temp dir) is used
    only for local sessions, such as tests, where nothing is configured.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not fallback and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = fallback or os.path.join(os.environ.get("TMPDIR", "/tmp"), "qalam-checkpoints")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it.  Every call returns a path
    that no earlier run used, so overwriting it can never remove foreign data.
    """
    root = ensure_checkpoint_dir(spark)
    return f"{root}/qalam/{purpose}/{uuid.uuid4().hex}"
