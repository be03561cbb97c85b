"""Small file-system helpers on Hadoop's FileSystem API, so paths may be on any
storage Spark can reach (local, HDFS, object stores), not only the driver's disk.

Only metadata goes through the driver here: listing folders, markers, renames
and small JSON documents such as stored schemas.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Files and folders this process has made, the only ones it removes.
_made: set[str] = set()


class Storage:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._path(path)
        fs.mkdirs(p)

    def publish(self, src: str, dst: str) -> bool:
        """Move a folder this process wrote into place, in one step on HDFS and local
        file systems. Returns False, and moves nothing, when ``dst`` exists already."""
        fs, s = self._path(src)
        _, d = self._path(dst)
        fs.mkdirs(d.getParent())
        hadoop = self._jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        try:
            files.rename(s, d, self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.toString():
                return False
            raise
        _made.discard(src)
        _made.add(dst)
        return True

    def made(self, path: str) -> None:
        """Note that this process makes ``path``, so that it may remove it later."""
        _made.add(path)

    def is_own(self, path: str) -> bool:
        return path in _made

    def remove(self, path: str) -> None:
        """Remove a file or folder that this process has made; anything else is an error."""
        if path not in _made:
            raise ValueError(f"{path} was not made by this process")
        fs, p = self._path(path)
        fs.delete(p, True)
        _made.discard(path)

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def list_files(self, path: str, recursive: bool = True) -> list[tuple[str, int]]:
        """(path, size) of data files under ``path``, skipping hidden names."""
        fs, p = self._path(path)
        out: list[tuple[str, int]] = []
        if not fs.exists(p):
            return out
        base = fs.makeQualified(p).toString()
        it = fs.listFiles(p, recursive)
        while it.hasNext():
            st = it.next()
            rel = st.getPath().toString()[len(base):]
            if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
                continue
            out.append((st.getPath().toString(), int(st.getLen())))
        return out

    def write_text(self, path: str, text: str) -> None:
        """Write a small document under a new name (never over another file)."""
        fs, p = self._path(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def set_mtime(self, path: str, millis: int) -> None:
        fs, p = self._path(path)
        fs.setTimes(p, int(millis), -1)

    def read_text(self, path: str) -> str | None:
        fs, p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_json(self, path: str, obj) -> None:
        self.write_text(path, json.dumps(obj, sort_keys=True))

    def read_json(self, path: str, default=None):
        text = self.read_text(path)
        return default if text is None else json.loads(text)
