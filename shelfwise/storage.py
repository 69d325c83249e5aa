"""Where jobs put the tables they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``,
so that every executor (and a restarted driver) sees the same files. A session
without that setting gets a local folder only when it runs in local mode; on a
cluster the job stops and asks for the setting rather than writing to one
machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, else from the checkpoint folder the
    SparkContext was given. In local mode with neither, a fresh temporary
    folder becomes the context's checkpoint folder; on a cluster the job
    stops and asks for the setting.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_KEY} to a folder every executor can reach; "
            "jobs write their tables and checkpoints there."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the shared folder; return that folder."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return join(shared_root(spark), "shelfwise", f"{job}-{uuid.uuid4().hex[:12]}")


def join(*parts: str) -> str:
    """Join path parts; works for local paths and URIs alike."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path (any scheme), and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    files, hpath = _file_system(spark, path)
    return files.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    files, hpath = _file_system(spark, path)
    return files.exists(hpath) and files.getFileStatus(hpath).isDirectory()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    files, hpath = _file_system(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(hpath)] if files.exists(hpath) else []


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears whole or not at all; an existing file is an error."""
    folder, _, name = path.rpartition("/")
    files, target = _file_system(spark, path)
    _, aside = _file_system(spark, join(folder, f".{name}.{uuid.uuid4().hex}"))
    stream = files.create(aside)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if files.exists(target) or not files.rename(aside, target):
        raise FileExistsError(f"{path} exists: another job wrote it")


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made itself."""
    files, hpath = _file_system(spark, path)
    files.delete(hpath, True)


__all__ = [
    "CHECKPOINT_KEY",
    "delete_path",
    "ensure_checkpoint_dir",
    "file_names",
    "is_folder",
    "join",
    "local_path",
    "new_output_dir",
    "path_exists",
    "shared_root",
    "write_new_text",
]
