"""Hadoop file system operations that DataFrame readers and writers don't provide."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "abfs", "abfss")


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        file_system, path = self._resolve()
        return bool(file_system.globStatus(path))

    def read_lines(self) -> list[str]:
        """Return the lines of a small text file, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def write_lines(self, lines: Iterable[str]) -> None:
        """Atomically overwrite a small text file, so readers never see a partial write."""
        file_system, path = self._resolve()
        scheme = file_system.getUri().getScheme()
        if scheme == "file":
            # Bypass local checksum files, which can't be replaced atomically with the data file.
            file_system = file_system.getRawFileSystem()
        # Object stores overwrite atomically; file systems need a temporary file and a rename.
        write_path = (
            path.suffix(f".{uuid.uuid4().hex}.draft")
            if scheme in _ATOMIC_RENAME_SCHEMES
            else path
        )
        with closing(file_system.create(write_path, True)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())
        if write_path is not path and not file_system.rename(write_path, path):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(
                file_system.getUri(), file_system.getConf()
            ).rename(write_path, path, options)

    def move_to(self, target: "Location") -> None:
        """Move this folder to ``target``, which must not already exist."""
        (file_system, path), (_, new_path) = self._resolve(), target._resolve()
        file_system.mkdirs(new_path.getParent())
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder, which is created on first write."""
        return OwnFolder(self, prefix)


class OwnFolder(Location):
    """A folder with a unique random name. These are the only paths that the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
