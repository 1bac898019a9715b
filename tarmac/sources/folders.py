"""Folder operations and atomic publishing on any Hadoop file system.

Publishing requires atomic directory renames, as on HDFS and POSIX file systems, and a single writer
per folder at a time. This module never overwrites or deletes output from an earlier run.
"""

import copy
import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SCHEMA_FILE = "_schema.json"


class Folder:
    """A path accessed through a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> "Folder":
        other = copy.copy(self)
        other.path = self._entry(name).toString()
        return other

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def exists(self) -> bool:
        return self._files.exists(self._entry())

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._entry()).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of data files and subfolders, excluding markers and checksums."""
        if not self.exists():
            return []
        all_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry())
        )
        return sorted(name for name in all_names if not name.startswith(("_", ".")))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        matches = self._files.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def patterns(self, names: list[str]) -> list[str]:
        """Return the paths of the named entries, glob-escaped for Spark readers."""
        return [f"{self.path}/{escape_glob(name)}" for name in names]

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._entry())

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file."""
        staging_name = _make_staging_name()
        with closing(self._files.create(self._entry(staging_name), False)) as stream:
            stream.write(text.encode())
        self.rename(staging_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename an entry in this folder, raising if the target already exists."""
        if self._files.exists(self._entry(target)):
            raise FileExistsError(f"{self.path}/{target} already exists")
        if not self._files.rename(self._entry(source), self._entry(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    @contextmanager
    def workspace(self) -> Iterator["Folder"]:
        """Yield a hidden temporary subfolder that is deleted recursively on exit."""
        workspace = self / _make_staging_name()
        workspace.create()
        try:
            yield workspace
        finally:
            workspace._discard()

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a staging path that is atomically renamed to this folder on success."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        parent = self / ".."
        with parent.workspace() as workspace:
            yield f"{workspace.path}/draft"
            parent.rename(f"{workspace.name}/draft", self.name)

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def _discard(self) -> None:
        """Delete this folder recursively. Only for folders this module created in this run."""
        self._files.delete(self._entry(), True)


class VersionedFolder:
    """Immutable versions stored as numbered subfolders, each published atomically.

    If `keep` is set, only that many of the versions published by this instance are retained. This
    suits long-running streams in which each version supersedes the previous one.
    """

    def __init__(self, folder: Folder, keep: int | None = None):
        self.folder = folder
        self._keep = keep
        self._published: dict[int, Folder] = {}

    def numbers(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self.folder.names() if re.fullmatch(r"v\d+", name)
        )

    def has(self, version: int) -> bool:
        return (self.folder / _format_version_name(version)).exists()

    def path(self, version: int) -> str:
        return f"{self.folder.path}/{_format_version_name(version)}"

    def paths(self) -> list[str]:
        """Return the paths of all versions, oldest first."""
        return [self.path(version) for version in self.numbers()]

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a staging path for `version`, which defaults to the next version number."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        version_folder = self.folder / _format_version_name(version)
        with version_folder.publishing() as staging_path:
            yield staging_path
        self._published[version] = version_folder
        if self._keep is not None and len(self._published) > self._keep:
            self.retire(next(iter(self._published)))

    def retire(self, version: int) -> None:
        """Delete a superseded version, but only if this instance published it."""
        if version in self._published:
            self._published.pop(version)._discard()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_executor_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.path` to a PyArrow file system and path, for use without a SparkSession."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders, returning an empty DataFrame if `paths` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Atomically write `rows` to a new Parquet folder and return a DataFrame that reads it."""
    with Folder(rows.sparkSession, path).publishing() as staging_path:
        rows.write.parquet(staging_path, partitionBy=partition_by)
    return read_parquet(rows.sparkSession, [path], rows.schema)


def write_schema(folder: Folder, schema: StructType) -> None:
    """Write the schema to a sidecar file, since an empty partitioned table has no data files."""
    folder.write_note(_SCHEMA_FILE, schema.json())


def read_schema(folder: Folder) -> StructType:
    return StructType.fromJson(json.loads(folder.read_note(_SCHEMA_FILE)))


def _format_version_name(version: int) -> str:
    return f"v{version:08d}"


def _make_staging_name() -> str:
    return f"_draft-{uuid.uuid4().hex}"
