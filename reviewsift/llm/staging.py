"""Tables and files that a job keeps in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame

from reviewsift.session import shared_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Work done so far survives a lost executor, and later steps read the table
    instead of repeating it.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SharedFile:
    """A binary file under a shared folder, written by one task attempt.

    The name is unique to the attempt, so a repeated task never touches an
    earlier file; readers take the names from the table that the tasks return.
    """

    def __init__(self, folder: str, suffix: str) -> None:
        from pyarrow import fs

        self.uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
        store, path = fs.FileSystem.from_uri(self.uri)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self._out = store.open_output_stream(path, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def close(self) -> None:
        self._out.close()


def open_shared(uri: str):
    """A seekable input for a file written by :class:`SharedFile`."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def chunks(uri: str, size: int = 1 << 20) -> Iterator[bytes]:
    """The file's bytes in order, ``size`` at a time."""
    with open_shared(uri) as source:
        while data := source.read(size):
            yield data
