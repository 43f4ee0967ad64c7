"""Small-file and directory operations using the Hadoop FileSystem API (HDFS, object store or local)."""

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._location.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._system.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )

    def lists_quickly(self) -> bool:
        """Return whether the file system has fast directory listing, which object stores do not."""
        return self._system.getUri().getScheme() in ("file", "hdfs", "viewfs")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_unless_taken(self, name: str, new_name: str) -> bool:
        """Rename a file or directory, returning False if the destination already exists."""
        self._system.mkdirs(self._at(new_name).getParent())
        return not self.has(new_name) and self._system.rename(
            self._at(name), self._at(new_name)
        )

    def discard(self, name: str) -> None:
        """Recursively delete a path. Use only for uniquely named paths the caller has just created."""
        self._system.delete(self._at(name), True)

    def discard_at_exit(self, name: str) -> None:
        """Like ``discard``, but defer deletion until the application exits."""
        self._system.deleteOnExit(self._at(name))
