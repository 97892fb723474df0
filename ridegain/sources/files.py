"""Hadoop FileSystem operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create an empty file at this path, which must not already exist."""
        self._fs.create(self._path, False).close()

    def rename(self, name: str) -> None:
        """Rename this file within its directory. The target must not already exist."""
        target = Location(self._spark, self._path.getParent().toString()) / name
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {name}")

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
