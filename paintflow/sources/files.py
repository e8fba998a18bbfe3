"""Small-file I/O and folder listings through Spark's configured Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. ``path`` is absolute, names are relative."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        input_path = self._hadoop_path(path)
        self._fs = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(input_path).toString()

    def _resolve(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._resolve(f".{uuid4().hex}.draft")
        target_path = self._resolve(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            error_type = FileExistsError if self._fs.exists(target_path) else OSError
            raise error_type(f"could not create {self.path}/{name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"
