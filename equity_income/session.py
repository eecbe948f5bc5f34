"""Session helpers: a configured local session and the shared work folder.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.  A
session without that setting only gets a folder of its own when it runs in
local mode, as in tests; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

WORK_CONF = "spark.equity_income.work_dir"
# Where a local session without ``spark.checkpoint.dir`` keeps its own folder
# (the core setting itself cannot change once the session runs).
LOCAL_ROOT_CONF = "spark.equity_income.local_root"


def build_session(app_name: str = "equity-income", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC time, ANSI SQL and adaptive execution turned on.

    The master and the number of shuffle partitions stay as submitted unless
    they are given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a fresh folder is
    made and registered as the checkpoint directory.  On a cluster an absent
    setting is an error, since a machine-local folder would not survive the
    loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="equity-income-")
    spark.conf.set(LOCAL_ROOT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory to write to."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables this library writes, below the shared root.

    ``spark.equity_income.work_dir`` overrides the root; otherwise it is
    ``<spark.checkpoint.dir>/equity_income``.
    """
    base = spark.conf.get(WORK_CONF, None) or f"{checkpoint_root(spark)}/equity_income"
    return "/".join([base.rstrip("/"), *parts])


def input_tag(path: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never collide."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


# Independent writes of one run are submitted from this many threads, as
# separate Spark jobs that share the cluster.
WRITE_THREADS = 4


def run_together(tasks, threads: int = WRITE_THREADS) -> list:
    """Run independent Spark actions from a few driver threads and return their results in order.

    Spark schedules jobs from several threads side by side, so small
    independent writes overlap instead of queueing.  The first failure is
    raised once every task has finished.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]
