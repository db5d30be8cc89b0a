"""Warehouse tables that are replaced whole and atomically.

A table lives in ``<root>/<name>/``. Each write goes to a fresh snapshot folder
``<root>/<name>/_snapshots/<token>.<attempt>`` through Spark's Parquet writer; only after
the write job has committed is the small pointer file ``<root>/<name>/_CURRENT``
swapped to name the new snapshot, by an atomic rename through the Hadoop file
system API. Readers resolve the pointer first, so they see either the previous
complete content or the new complete content, never a half-written table. A job
killed mid-write leaves an unreferenced snapshot folder and the old pointer.

Writing with the token of a snapshot that is already current is a no-op, which
makes a restarted run with the same token skip the tables it already finished.
Old snapshots are kept; they are not referenced after the pointer moves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def new_token() -> str:
    """A fresh snapshot token."""
    return uuid.uuid4().hex


class Warehouse:
    """A folder of atomically replaced Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def _read_text(self, p: str) -> str | None:
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
            return None if line is None else line.strip()
        finally:
            stream.close()

    def _write_text_atomic(self, p: str, text: str) -> None:
        tmp = f"{p}.tmp-{new_token()}"
        fs = self._fs(tmp)
        out = fs.create(self._path(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        ctx = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(p).toUri(), self._conf)
        overwrite = self._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(self._path(tmp), self._path(p), _rename_opts(self._jvm, overwrite))

    # -- table API ------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshot_dir(self, name: str, snapshot: str) -> str:
        return f"{self.table_dir(name)}/_snapshots/{snapshot}"

    def current_snapshot(self, name: str) -> str | None:
        """Folder name of the committed snapshot of ``name``, or None if the table does not exist."""
        return self._read_text(f"{self.table_dir(name)}/{POINTER}")

    def current_token(self, name: str) -> str | None:
        """Token of the run that wrote the committed snapshot of ``name``."""
        snap = self.current_snapshot(name)
        return None if snap is None else snap.split(".", 1)[0]

    def exists(self, name: str) -> bool:
        return self.current_token(name) is not None

    def write(self, name: str, df: DataFrame, token: str | None = None) -> int:
        """Replace table ``name`` by ``df``; returns the rows written.

        The row count comes from the written files. With a token that is already
        current nothing is written and the stored row count is returned.
        """
        return int(self.write_measured(name, df, token)["n"])

    def write_measured(self, name: str, df: DataFrame, token: str | None = None, metrics: dict[str, Column] | None = None) -> dict:
        """Like :meth:`write`, also returning aggregate ``metrics`` observed while writing.

        ``n`` (rows written) is always included. The metrics are read back from
        the written snapshot before it becomes current: a columnar scan of the
        stored files, not a second evaluation of ``df``. When the token is
        already current they come from the stored table.
        """
        token = token or new_token()
        exprs = [F.count(F.lit(1)).alias("n")] + [e.alias(k) for k, e in (metrics or {}).items()]
        if self.current_token(name) == token:
            return self.read(name).agg(*exprs).first().asDict()
        # Every attempt writes its own folder, so a retry never touches the
        # leftovers of an interrupted attempt.
        snapshot = f"{token}.{new_token()[:12]}"
        path = self.snapshot_dir(name, snapshot)
        df.write.mode("errorifexists").parquet(path)
        observed = self.spark.read.parquet(path).agg(*exprs).first().asDict()
        self._write_text_atomic(f"{self.table_dir(name)}/{POINTER}", snapshot)
        return observed

    def read(self, name: str) -> DataFrame:
        """The committed content of table ``name``."""
        snapshot = self.current_snapshot(name)
        if snapshot is None:
            raise FileNotFoundError(f"warehouse table {name} does not exist under {self.root}")
        return self.spark.read.parquet(self.snapshot_dir(name, snapshot))


def _rename_opts(jvm, option):
    """A Java ``Options.Rename[]`` holding one option, for the varargs rename call."""
    arr = jvm.java.lang.reflect.Array.newInstance(jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 1)
    arr[0] = option
    return arr
