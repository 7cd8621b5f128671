"""Hadoop file system operations that Spark's readers and writers do not provide."""

import contextlib
import os
import re
import shutil
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKED_BYTES = 4_096


class Location:
    """A path on any file system that the Spark session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._hadoop("Path")(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def absolute(self) -> str:
        return self._storage.makeQualified(self._path).toString()

    def time_and_size(self) -> tuple[int, int]:
        """Return the file's modification time in epoch microseconds and its size in bytes."""
        status = self._storage.getFileStatus(self._path)
        return status.getModificationTime() * 1_000, status.getLen()

    def make_folder(self) -> str:
        """Create this folder if it does not exist, and return its absolute path."""
        self._storage.mkdirs(self._path)
        return self.absolute()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches sorted by name."""
        return [status.getPath().toString() for status in self._matching()]

    def last_match(self) -> str | None:
        """Return the last glob match, if any, without fetching the others from the JVM."""
        statuses = self._matching()
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_bytes(self) -> bytes:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create(self, content: str | bytes) -> None:
        """Atomically create a small file. Raise if it already exists."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists() or not self._storage.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has created {self._path.toString()}")

    def put_at(self, path: str) -> None:
        """Atomically move this staged file to `path`, overwriting any existing file."""
        target = self._hadoop("Path")(path)
        self._storage.mkdirs(target.getParent())
        if self._storage.exists(target):
            rename_options = self._hadoop("Options$Rename")
            overwrite = self._spark.sparkContext._gateway.new_array(rename_options, 1)
            overwrite[0] = rename_options.OVERWRITE
            file_context = self._hadoop("FileContext").getFileContext(
                self._storage.getUri(), self._storage.getConf()
            )
            file_context.rename(self._path, target, overwrite)
        elif not self._storage.rename(self._path, target):
            raise OSError(f"Could not write {path}")

    def _matching(self):
        return self._storage.globStatus(self._path) or []

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def literal_path(path: str) -> str:
    """Escape glob metacharacters in `path`, for readers that treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scan_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Scan `folder` recursively as binary files. Spark skips names starting with `_` or `.`."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(literal_path(folder))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths from `scan_folder`, or an empty list if `folder` does not exist."""
    if not Location(spark, folder).exists():
        return []
    return sorted(unquote(path) for path in scan_folder(spark, folder).inputFiles())


@contextlib.contextmanager
def staging_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a new hidden staging folder under `target`, and delete only that folder on exit."""
    staging = Location(spark, f"{target}/_staging-{uuid.uuid4().hex}")
    try:
        yield staging.make_folder()
    finally:
        staging._storage.delete(staging._path, True)


def copy_files(path_pairs: DataFrame) -> None:
    """Copy files on the executors, streaming from each row's first path to its second."""

    def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(
            quote(re.sub(r"\As3a:", "s3:", path), safe="/:@")
        )

    def write_checksums(path: str) -> None:
        """Write the `.crc` sidecar. Hadoop verifies local files against it, so it must be current."""
        folder, name = os.path.split(path)
        with open(path, "rb") as data_file, open(
            f"{folder}/.{name}.crc", "wb"
        ) as crc_file:
            crc_file.write(b"crc\0" + _CHECKED_BYTES.to_bytes(4))
            while block := data_file.read(_CHECKED_BYTES):
                crc_file.write(zlib.crc32(block).to_bytes(4))

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                (source_fs, source), (target_fs, target) = map(
                    resolve_filesystem, pair.values()
                )
                with source_fs.open_input_stream(
                    source, compression=None
                ) as input_stream:
                    with target_fs.open_output_stream(
                        target, compression=None
                    ) as output_stream:
                        shutil.copyfileobj(input_stream, output_stream, 1 << 23)
                if target_fs.type_name == "local":
                    write_checksums(target)
            yield batch

    df = path_pairs.toDF("source", "target")
    df = df.repartition(
        path_pairs.sparkSession.sparkContext.defaultParallelism, "source"
    )
    df.mapInArrow(copy_partition, df.schema).count()


def place_files(files: DataFrame, target: str) -> None:
    """Copy each `path` to its `file_name` under `target`, publishing each file atomically."""
    spark = files.sparkSession
    with staging_folder(spark, target) as staging:
        staged_path_col = F.concat(F.lit(f"{staging}/"), F.sha2("file_name", 256))
        copy_files(files.select("path", staged_path_col))
        for staged_path, name in files.select(
            staged_path_col, "file_name"
        ).toLocalIterator():
            Location(spark, staged_path).put_at(f"{target}/{name}")
