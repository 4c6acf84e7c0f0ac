"""Directory and metadata operations on any file system that Spark can access."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory resolved with the session's Hadoop configuration, the same way Spark's readers resolve paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._is_temporary = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._fs.exists(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory, or the file size if the path is a file."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        self._fs.deleteOnExit(self._path)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Immediately delete the directory that this instance created with `create_temporary`."""
        if not self._is_temporary:
            raise PermissionError(f"{self.uri} is not a temporary folder of this run.")
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file, which must not already exist."""
        target = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def add_files_once(
        self, key: str, write: Callable[[str], None], rename: Callable[[str], str] = str
    ) -> bool:
        """Commit the files produced by `write` exactly once per idempotency `key`.

        `write` receives a new staging directory. When it finishes, a commit marker is written and each file is moved
        to `rename(relative_path)`. Readers therefore never see partial files, and retrying after a failure at any
        point neither loses nor duplicates files. Returns whether `write` was called.
        """
        commit_marker = f"_added/{key}"
        new_staging_dir = None
        if not self.has(commit_marker):
            new_staging_dir = f"_drafts/{uuid.uuid4().hex}"
            write(f"{self.uri}/{new_staging_dir}")
            self.add_text(commit_marker, new_staging_dir)
        staging_path = self._new_path(
            self._path, new_staging_dir or self.read_text(commit_marker)
        )
        if self._fs.exists(staging_path):
            self._move_in(staging_path, "", rename)
        if new_staging_dir:
            self._fs.delete(staging_path, True)
        return new_staging_dir is not None

    def _move_in(self, source_dir, prefix: str, rename: Callable[[str], str]) -> None:
        for entry in self._fs.listStatus(source_dir):
            source = entry.getPath()
            if (name := source.getName()).startswith((".", "_")):
                continue
            if entry.isDirectory():
                self._move_in(source, f"{prefix}{name}/", rename)
                continue
            target = self._new_path(self._path, rename(prefix + name))
            if not (
                self._fs.mkdirs(target.getParent()) and self._fs.rename(source, target)
            ):
                raise OSError(
                    f"Could not move {source.toString()} to {target.toString()}."
                )
