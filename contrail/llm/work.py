"""Shared helpers: staged tables, free column names and files on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.session import new_work_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's shared work folder and read it back.

    Cuts the lineage at a table that outlives any executor, so an expensive
    scan runs once and a lost executor never repeats it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken: list[str], base: str) -> str:
    """``base``, with underscores in front until no column in ``taken`` has that name."""
    lowered = {name.lower() for name in taken}
    while base.lower() in lowered:
        base = f"_{base}"
    return base


def open_filesystem(uri: str):
    """The pyarrow file system of a Spark path, and the path inside it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "file:///" + uri[len("file:"):].lstrip("/")
    elif uri.startswith(("s3a:", "s3n:")):
        uri = "s3" + uri[3:]
    elif uri.startswith("/"):
        uri = f"file://{uri}"
    return fs.FileSystem.from_uri(uri)


def create_folder(uri: str) -> None:
    """Make a folder; object stores, which have none, take this as a no-op."""
    filesystem, path = open_filesystem(uri)
    filesystem.create_dir(path, recursive=True)
