"""Directory operations on the Hadoop file system that Spark resolves for a path."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File moves are I/O-bound.
MAX_PARALLEL_MOVES = 8

NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._path).toString()

    def is_mounted(self) -> bool:
        """Return whether the directory is on a local disk or network mount (`file:` scheme)."""
        return self.uri().startswith("file:")

    def parquet_options(self) -> dict[str, str]:
        """Return options to skip Hadoop's per-file checksum and subprocess on mounts. Parquet has its own checksums."""
        return NO_CHECKSUM_OPTIONS if self.is_mounted() else {}

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern relative to this directory."""
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern relative to this directory."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each path matched by `glob`."""
        return [path.rpartition("/")[2] for path in self.glob(pattern)]

    def set_modified(self, mtime_ms: int) -> None:
        self._fs.setTimes(self._path, mtime_ms, -1)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: str) -> None:
        """Move the directory to `target`, which must not already exist."""
        destination = self._path_class(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path, destination):
            raise OSError(f"could not rename {self.uri()} to {target}")

    def rename_once(self, target: str) -> None:
        """Rename idempotently, ignoring errors if an earlier or concurrent caller already created `target`."""
        try:
            self.rename(target)
        except (OSError, Py4JJavaError):
            if not self._fs.exists(self._path_class(target)):
                raise

    def merge_into(self, target: str) -> None:
        """Move each subdirectory's Parquet files to the subdirectory of the same name in `target`.

        Files are moved individually: if two callers moved directories to the same path, the second would be nested.
        """
        if self.is_mounted():
            # Bypass Hadoop, which would spawn a subprocess for every new directory.
            src_dir, dest_dir = (
                Path(path.toUri().getPath())
                for path in (self._path, self._path_class(target))
            )
            for file in src_dir.glob("[!_.]*/*.parquet"):
                (dest_dir / file.parent.name).mkdir(exist_ok=True)
                file.rename(dest_dir / file.relative_to(src_dir))
            return

        def move_files(subdir: str) -> None:
            destination = self._path_class(target, subdir)
            self._fs.mkdirs(destination)
            for file in (
                status.getPath() for status in self._matches(f"{subdir}/*.parquet")
            ):
                if not self._fs.rename(
                    file, self._path_class(destination, file.getName())
                ):
                    raise OSError(
                        f"could not move {file.toString()} to {target}/{subdir}"
                    )

        with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
            list(pool.map(move_files, self.names("[^_.]*")))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path_class(self._path, pattern)) or ()


class OwnedFolder(Folder):
    """A deletable directory. The path must not exist at construction, so pre-existing data is never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
