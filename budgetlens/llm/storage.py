"""Tables and files kept in the folder that all executors share."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame

from budgetlens.session import run_folder


def stored(df: DataFrame, job: str, rows_at_once: int | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back, so that a lost executor loses none of it.

    Spark holds a group of rows in memory as it writes and reads them; ``rows_at_once`` bounds that group where rows are large.
    """
    path = run_folder(df.sparkSession, job)
    (df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(uri: str):
    from pyarrow.fs import FileSystem
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return FileSystem.from_uri(uri)


@contextmanager
def committed_file(uri: str, attempt: int):
    """Open a new file for writing; it gets its name only when all of it is written.

    A task that is tried again writes the same bytes under another temporary name and then
    replaces the file, so readers see a whole file or none.
    """
    fs, path = _located(uri)
    folder, _, name = path.rpartition("/")
    fs.create_dir(folder, recursive=True)
    temporary = f"{folder}/_{attempt}-{name}.part"
    with fs.open_output_stream(temporary, compression=None) as out:
        yield out
    fs.move(temporary, path)


def opened_file(uri: str):
    """A seekable binary stream of a file in the shared folder."""
    fs, path = _located(uri)
    return fs.open_input_file(path)
