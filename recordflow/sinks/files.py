"""File-system steps for publishing outputs atomically.

Spark writes a folder of part files.  Reports are published by writing into a
fresh staging folder next to the target and then renaming the finished files
into place, so a stopped run never leaves a partial file at the target and a
rerun replaces the earlier output in one rename.  Only staging folders made in
the same run are ever removed.  All calls go through Hadoop's ``FileSystem`` /
``FileContext`` API, so the same code works on a local disk, HDFS or an
object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """A thin handle on the Hadoop file-system API of a Spark session."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._gateway = sc._gateway
        self._conf = sc._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path  # finding the class takes several calls, so it is done once

    def path(self, p: str):
        return self._path(p)

    def fs(self, p: str):
        return self.path(p).getFileSystem(self._conf)

    def qualify(self, p: str) -> str:
        jp = self.path(p)
        return jp.getFileSystem(self._conf).makeQualified(jp).toString()

    def exists(self, p: str) -> bool:
        return bool(self.fs(p).exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs(p).mkdirs(self.path(p))

    def list_files(self, folder: str, recursive: bool = True) -> list[str]:
        """Data files under ``folder``, skipping names that start with ``_`` or ``.``."""
        # listStatus, since listFiles also asks for each file's owner, which starts a process on a local disk
        fs, out, folders = self.fs(folder), [], [self.path(folder)]
        while folders:
            for status in fs.listStatus(folders.pop()):
                path = status.getPath()
                if status.isDirectory():
                    folders += [path] if recursive else []
                elif not path.getName().startswith(("_", ".")):
                    out.append(path.toString())
        return sorted(out)

    def glob(self, pattern: str) -> list[str]:
        """The paths that match ``pattern``, listed in one call however many folders they are in."""
        return [status.getPath().toString() for status in self.fs(pattern).globStatus(self.path(pattern)) or []]

    def size(self, p: str) -> int:
        return self.fs(p).getFileStatus(self.path(p)).getLen()

    def create(self, p: str, text: str = "") -> None:
        """Write a small file holding ``text``."""
        out = self.fs(p).create(self.path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def replace(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst`` in one step, replacing a file already at ``dst``."""
        jvm = self._jvm
        dst_path = self.path(dst)
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), self._conf)
        options = self._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        parent = dst_path.getParent()
        if parent is not None:
            self.fs(dst).mkdirs(parent)
        fc.rename(self.path(src), dst_path, options)

    def is_mounted(self, p: str) -> bool:
        """Whether ``p`` is on a disk of this machine or one mounted like it, where any place in a file can be written."""
        return self.path(self.qualify(p)).toUri().getScheme() == "file"

    def mounted_path(self, p: str) -> str:
        return self.path(p).toUri().getPath()

    def can_concat(self, p: str) -> bool:
        """Whether the file system of ``p`` can join files without copying them, as HDFS can."""
        return bool(self.fs(p).hasPathCapability(self.path(p), "fs.capability.paths.concat"))

    def concat(self, first: str, others: list[str]) -> None:
        """Append the files ``others``, in this order, to ``first``; they are then gone."""
        sources = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Path, len(others))
        for k, other in enumerate(others):
            sources[k] = self.path(other)
        self.fs(first).concat(self.path(first), sources)

    def rename(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, which must not exist; fails when the file system reports that it did not."""
        if not self.fs(dst).rename(self.path(src), self.path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def remove_own(self, p: str) -> None:
        """Remove a staging folder this run created (never a caller's path)."""
        self.fs(p).delete(self.path(p), True)


def staging_folder(files: HadoopFiles, target: str) -> str:
    """A new, unique, hidden staging folder beside ``target``."""
    parent = files.path(target).getParent()
    base = parent.toString() if parent is not None else "."
    return f"{base}/._staging-{uuid.uuid4().hex}"
