"""Tables and binary files on the storage that the driver and all executors share.

Everything goes under the folder named by ``spark.checkpoint.dir``.  Binary files
are written by tasks through ``pyarrow.fs``: under a name of the attempt's own
first, then moved to the final name, so a repeated task replaces its file with
an equal one and readers never see half a file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from cairn.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and return the written table.

    Later steps read the files, so losing an executor costs no recomputation.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a Hadoop-style path such as ``file:/data/x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+|^/", "file:///", path))


@contextmanager
def new_file(path: str) -> Iterator:
    """Write a binary file that appears under ``path`` only when it is complete."""
    store, name = locate(path)
    folder, _, last = name.rpartition("/")
    store.create_dir(folder, recursive=True)
    attempt = f"{folder}/.{last}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        yield out
    store.move(attempt, name)


def open_file(path: str):
    """Read a binary file from its start."""
    store, name = locate(path)
    return store.open_input_stream(name, compression=None)
