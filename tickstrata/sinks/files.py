"""Read and write small control files on any file system that Spark can write to."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder in a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file, creating parent folders as needed."""
        file_system, path = self.resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
