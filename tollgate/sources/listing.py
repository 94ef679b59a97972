"""Listing files under a table of root folders, on the executors.

Spark's ``binaryFile`` source skips names starting with ``_`` or ``.`` and empty files, so
markers such as ``_SUCCESS`` would be missed. Roots are listed by tasks with the cluster's
file system through ``pyarrow.fs``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers run the lister without the package installed: ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVEL_SCHEMA = "root STRING, path STRING, is_dir BOOLEAN, size BIGINT, modified_at TIMESTAMP"


def _children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Files and folders directly in each folder, with their paths relative to the root."""
    import pyarrow.fs as pafs

    for pdf in batches:
        rows = []
        for root, folder in zip(pdf["root"], pdf["path"], strict=True):
            fs, base = pafs.FileSystem.from_uri(root)
            base = base.rstrip("/")
            for info in fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=False, allow_not_found=True)):
                is_dir = info.type == pafs.FileType.Directory
                if is_dir or info.type == pafs.FileType.File:
                    rows.append((root, info.path[len(base) + 1:], is_dir, None if is_dir else info.size, info.mtime))
        if rows:
            out = pd.DataFrame(rows, columns=["root", "path", "is_dir", "size", "modified_at"])
            out["modified_at"] = pd.to_datetime(out["modified_at"], utc=True)
            yield out


def list_objects(roots: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every file beneath each ``root``: path relative to the root with ``/`` separators, size
    in bytes and modification time. Empty, hidden and marker files are included; folders are
    not rows.

    Folders are listed level by level: each level's folders are dealt out over the tasks, and what
    they hold is checkpointed to the shared checkpoint folder. So a deep tree is spread out however
    its folders are nested, and a lost executor repeats one level at most.
    """
    n = num_partitions or int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folders, levels = roots.select("root", F.lit("").alias("path")), []
    while True:
        level = folders.repartition(n, "root", "path").mapInPandas(_children, LEVEL_SCHEMA).checkpoint()
        levels.append(level.filter(~F.col("is_dir")).drop("is_dir"))
        folders = level.filter("is_dir").select("root", "path")
        if folders.isEmpty():
            return reduce(DataFrame.unionByName, levels)
