"""Session helpers: the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by spark.checkpoint.dir.

    On a cluster this must be set to a folder every executor can reach.
    Only a local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="aquastat-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "aquastat", job, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (once per application).

    Jobs that run Python on executors (pandas UDFs, mapInPandas) call this,
    so they work whether or not the package is installed on the cluster.
    """
    import shutil

    import aquastat

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(aquastat.__file__)))
    base = shared_dir(spark)
    local = base[len("file:"):] if base.startswith("file:") else tempfile.mkdtemp(prefix="aquastat-py-")
    folder = os.path.join(local, "aquastat-py", uuid.uuid4().hex)
    os.makedirs(folder, exist_ok=True)
    archive = shutil.make_archive(os.path.join(folder, "aquastat"), "zip", root_dir=root, base_dir="aquastat")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def side_by_side(spark: SparkSession, jobs: list[Callable[[], T]], limit: int = 8) -> list[T]:
    """Runs jobs that don't depend on each other at the same time, so that small ones share the cluster.

    Returns their results in order; the first error is raised once all have ended.
    """
    with ThreadPoolExecutor(max_workers=limit) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]
