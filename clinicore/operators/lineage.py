"""Cutting lineage with reliable checkpoints in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from clinicore.session import work_root


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Point the context at ``spark.checkpoint.dir`` when no checkpoint folder is set yet."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Later actions read the checkpointed files instead of recomputing the plan,
    and a lost executor does not force a recomputation from the sources.
    """
    ensure_checkpoint_dir(df)
    return df.checkpoint(eager=True)


def checkpoint_small(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate that several later steps read (a histogram, a count table)."""
    return checkpoint(df)


def store(df: DataFrame) -> DataFrame:
    """Cut lineage like ``checkpoint``, through a compressed table in the shared folder.

    Much smaller than a checkpoint for tables with many rows; the files stay until the
    folder's owner clears it.
    """
    path = f"{work_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
