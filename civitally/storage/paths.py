"""Paths on the session's configured file system, such as HDFS, ABFS or local disk."""

from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A path with the file operations that tables need, backed by the session's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rsplit("/", 1)[-1]

    @cached_property
    def hadoop(self):
        """The Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, for use by other applications."""
        fs, path = self.hadoop
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.hadoop
        return fs.exists(path)

    def child_names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self.hadoop
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def rename_to(self, target: "SharedPath") -> None:
        """Atomically rename this directory to ``target``; fail if the target exists."""
        fs, source = self.hadoop
        _, destination = target.hadoop
        if fs.exists(destination):
            raise FileExistsError(
                f"{target} exists; is another job writing to this table?"
            )
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self} to {target}")

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; fail if it exists."""
        fs, path = self.hadoop
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        fs, path = self.hadoop
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
