"""File utilities for any file system supported by the Hadoop FileSystem API.

This module never deletes data. Outputs are written to a staging path and then renamed into place.
A replaced output is archived in a sibling ``_superseded`` folder.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.sources.tables import create_small_dataframe

_COPY_BUFFER_BYTES = 1 << 20


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_fingerprint(spark: SparkSession, path: str) -> list:
    """Return the qualified path, size and modification time, which together identify an input."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return [qualify_path(spark, path), size(spark, path), modified_at]


def numbered_path(folder: str, number: int) -> str:
    """Return the path of an entry in a folder of JSON files numbered consecutively from 1."""
    return f"{folder}/{number:012d}.json"


def find_last_entry_number(spark: SparkSession, folder: str) -> int:
    """Return the last entry's number, or 0 if there are no entries.

    Uses exponential search to avoid listing a potentially large folder.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, numbered_path(folder, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if ``target`` exists."""
    fs, destination = _get_filesystem_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a staged output to ``target``, archiving any existing output in ``_superseded``."""
    if exists(spark, target):
        folder, name = posixpath.split(target.rstrip("/"))
        move(
            spark,
            target,
            posixpath.join(folder, "_superseded", f"{name}-{uuid.uuid4().hex}"),
        )
    move(spark, staged, target)


def staging_path(target: str) -> str:
    """Return a unique staging path next to ``target``, hidden from readers of the parent folder."""
    return posixpath.join(
        posixpath.dirname(target.rstrip("/")), f"_staging-{uuid.uuid4().hex}"
    )


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that is published to ``target`` only if the block succeeds."""
    staged = staging_path(target)
    yield staged
    publish(spark, staged, target)


@contextmanager
def creating(spark: SparkSession, target: str) -> Iterator[str]:
    """Like ``replacing``, but raise ``FileExistsError`` if ``target`` exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    staged = staging_path(target)
    yield staged
    move(spark, staged, target)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as plain Parquet, replacing any existing output, and read the result back."""
    spark = rows.sparkSession
    with replacing(spark, path) as staged:
        rows.write.partitionBy(*partition_by).parquet(staged)
    return read_parquet(spark, rows.schema, path)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet from zero or more paths, with the columns in schema order."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths).select(schema.names)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small single-line JSON file."""
    with creating(spark, path) as staged:
        fs, hadoop_path = _get_filesystem_and_path(spark, staged)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(f"{json.dumps(content, default=str)}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a file written by ``write_json``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def record_or_verify_settings(
    spark: SparkSession, folder: str, **settings: Any
) -> None:
    """Record the settings a folder's contents depend on, or raise if they have since changed."""
    path = f"{folder}/settings.json"
    current = json.loads(json.dumps(settings, default=str))
    if not exists(spark, path):
        write_json(spark, path, current)
    elif (stored := read_json(spark, path)) != current:
        changed = {
            name: stored.get(name)
            for name in current
            if stored.get(name) != current[name]
        }
        raise ValueError(f"{folder} was started with other settings: {changed}")


def concatenate(
    spark: SparkSession, pieces: Sequence[str], target: str, lead: bytes = b""
) -> None:
    """Concatenate the ``pieces`` into a new file prefixed with ``lead``, using constant memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    copy_bytes = _get_hadoop_class(spark, "io.IOUtils").copyBytes
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(lead)
        for part in pieces:
            part_fs, part_path = _get_filesystem_and_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
