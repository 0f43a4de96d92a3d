"""A numbered log of committed runs beside a table.

Every entry is a small JSON file that appears at once, complete.  Entries lie in
folders of at most 1,000 each, and each run has a marker naming its entry, so
finding the last entry or a run takes the same few file system calls however
many entries there are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """``path`` for the JVM, and the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` exists)."""
    hpath, fs = file_system(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``."""
    hpath, fs = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


class CommitLog:
    """Entries of committed runs in order; each is a dict with its ``run_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str) -> dict | None:
        hpath, fs = file_system(self.spark, f"{self.path}/{name}")
        if not fs.exists(hpath):
            return None
        source = fs.open(hpath)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()
        return json.loads(text)

    def _write(self, name: str, entry: dict) -> None:
        """Write a new file under another name first, so that no reader sees half of it."""
        draft, fs = file_system(self.spark, f"{self.path}/drafts/{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(entry), "utf-8"))
        out.close()
        target, _ = file_system(self.spark, f"{self.path}/{name}")
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(draft, target):
            raise FileExistsError(f"{target} was written by another job")

    @staticmethod
    def _name(number: int) -> str:
        return f"entries/{number // 10**6:06d}/{number // 1000 % 1000:03d}/{number % 1000:03d}"

    def _last_number(self) -> int:
        """Number of the last entry, -1 for an empty log."""
        number, folder = 0, "entries"
        for _ in range(3):
            hpath, fs = file_system(self.spark, f"{self.path}/{folder}")
            names = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []
            names = [name for name in names if name.isdigit()]
            if not names:
                return -1
            folder += "/" + max(names)
            number = number * 1000 + int(max(names))
        return number

    def last(self) -> dict | None:
        """The last entry."""
        number = self._last_number()
        return None if number < 0 else self._read(self._name(number))

    def find(self, run_id: str) -> dict | None:
        """The entry of a run, or None if it is not committed."""
        marker = self._read(f"runs/{run_id}")
        if marker is not None:
            return self._read(self._name(marker["number"]))
        last = self.last()  # only the last entry may still lack its marker
        return last if last is not None and last["run_id"] == run_id else None

    def entries(self) -> Iterator[dict]:
        """All entries from the first on."""
        for number in range(self._last_number() + 1):
            yield self._read(self._name(number))

    def add(self, run_id: str, **facts) -> None:
        """Commit a run."""
        number = self._last_number()
        if number >= 0:
            self._mark(self._read(self._name(number))["run_id"], number)
        self._write(self._name(number + 1), {"run_id": run_id, **facts})
        self._mark(run_id, number + 1)

    def _mark(self, run_id: str, number: int) -> None:
        if self._read(f"runs/{run_id}") is None:
            self._write(f"runs/{run_id}", {"number": number})
