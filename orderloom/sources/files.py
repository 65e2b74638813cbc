"""File and directory operations that Spark's readers and writers lack, for any Hadoop file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._path.toString()}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file. Only its name carries information, so it cannot be partially written."""
        self._fs.create(self._path).close()

    def write_text(self, text: str) -> None:
        """Write a small text file. A crash can leave it partially written, so confirm it with a marker file."""
        with closing(self._fs.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, target: "Location") -> None:
        """Rename the file within the same file system."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.absolute()} to {target.absolute()}")

    def remove(self) -> None:
        """Delete the path recursively."""
        self._fs.delete(self._path, True)
