"""Small files and listings on any store that the cluster's Hadoop libraries reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """The file system that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def names(self, p: str) -> list[str]:
        """Names of what lies directly in the folder ``p``, sorted; none if there is no such folder."""
        return sorted(f.getPath().getName() for f in self._fs.listStatus(self._path(p))) if self.exists(p) else []

    def files(self, p: str) -> list[str]:
        """Path, size and modification time of each file under ``p``, sorted."""
        listing, found = self._fs.listFiles(self._path(p), True), []
        while listing.hasNext():
            f = listing.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        return sorted(found)

    def size(self, p: str) -> int:
        """Bytes of all files under ``p``."""
        return self._fs.getContentSummary(self._path(p)).getLength()

    def write_text(self, p: str, text: str) -> None:
        """Write a file that appears whole or not at all."""
        tmp = f"{p}.tmp-{uuid.uuid4().hex}"
        out = self._fs.create(self._path(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(self._path(tmp), self._path(p)):
            raise OSError(f"could not write {p}")

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)
