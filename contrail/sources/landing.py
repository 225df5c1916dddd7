"""The landing tree: replaced files and header changes.

Spark's file stream source remembers each path it has read and ignores the
path afterwards, even when its content is replaced. Replaced files are found
by comparing the current listing with the modification times Bronze has
stored for each file; they are then loaded again as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ_BYTES = 1 << 16


def detect_overwrites(listing: DataFrame, ingested: DataFrame,
                      path_col: str = "source_file", time_col: str = "file_modified") -> DataFrame:
    """Listed files modified after the newest version Bronze holds of them.

    ``listing`` has ``path`` and ``modification_time``; ``ingested`` has the
    source path and modification time of each ingested row. Paths never
    ingested are new files, not overwrites, and are left out. The per-file
    aggregate is taken before the join, so only one row per file is shuffled.
    """
    last_read = (ingested.groupBy(F.col(path_col).alias("path"))
                 .agg(F.max(time_col).alias("last_read_time")))
    return (listing.select("path", F.col("modification_time").alias("listed_time"))
            .join(last_read, "path", "inner")
            .where(F.col("listed_time") > F.col("last_read_time"))
            .select("path", "listed_time", "last_read_time"))


def header_names(header: Column) -> Column:
    """Column names of a CSV header line; quotes and outer spaces do not count."""
    return F.transform(F.split(header, ","), lambda name: F.btrim(F.btrim(name), F.lit('"')))


def header_changes(stored: list[str], header: Column) -> Column:
    """Differences between the stored column names and a CSV header line; empty when identical.

    Reports removed and added columns, and a reorder of the same set; where both
    happen, each column that stands elsewhere among the common ones is named. A
    NULL header is unreadable.
    """
    expected = F.array(*[F.lit(c) for c in stored])
    current = header_names(header)
    removed, added = F.array_except(expected, current), F.array_except(current, expected)
    same_set = (F.size(removed) == 0) & (F.size(added) == 0)
    reordered = same_set & (current != expected)
    common, now = F.array_intersect(expected, current), F.array_intersect(current, expected)
    moved = F.filter(common, lambda name: F.array_position(common, name) != F.array_position(now, name))
    return F.when(header.isNull(), F.array(F.lit("unreadable header"))).otherwise(F.concat(
        F.transform(removed, lambda name: F.concat(F.lit("removed column "), name)),
        F.transform(added, lambda name: F.concat(F.lit("added column "), name)),
        F.when(~same_set, F.transform(moved, lambda name: F.concat(F.lit("moved column "), name)))
        .when(reordered, F.array(F.lit("columns reordered"))).otherwise(F.array().cast("array<string>"))))


def _as_uri(path: str) -> str:
    """A URI pyarrow accepts for a Spark path (``file:/x`` becomes ``file:///x``)."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path if "://" in path else f"file://{path}"


def _first_lines(batches):
    """mapInPandas body: the first line of each file, read without the rest."""
    import pandas as pd
    from pyarrow import fs as pafs

    for batch in batches:
        headers = []
        for path in batch["path"]:
            try:
                filesystem, inner = pafs.FileSystem.from_uri(_as_uri(path))
                head = b""
                with filesystem.open_input_stream(inner) as stream:
                    while b"\n" not in head and (more := stream.read(READ_BYTES)):
                        head += more
                line = head.split(b"\n", 1)[0]
                headers.append(line.decode("utf-8", errors="replace").rstrip("\r"))
            except (OSError, ValueError):
                headers.append(None)
        yield pd.DataFrame({"path": batch["path"], "header": headers})


def read_header_lines(paths: DataFrame) -> DataFrame:
    """First line of each listed file (``path`` column), read on the executors.

    A file is read up to its first line end; an unreadable file gives NULL.
    """
    return paths.select("path").distinct().mapInPandas(_first_lines, "path string, header string")
