"""Directory listings and marker files on any Hadoop file system available to the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Directories written and published by this run. Output from other runs is never deleted.
_published_paths: set[str] = set()


class Location:
    """A path on HDFS, an object store or a local disk, resolved the same way as in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which is unambiguous outside the Spark session."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def count_matches(self) -> int:
        """Count the paths matching this glob pattern. Much faster than fetching their names."""
        return len(self._fs.globStatus(self._path))

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def count_files(self) -> int:
        return self._fs.getContentSummary(self._path).getFileCount()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def publish_as(self, target: Location) -> None:
        """Atomically publish a directory written by this run by renaming it to ``target``."""
        _published_paths.add(self.uri())
        self.move_to(target)

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        if self.uri() in _published_paths:
            _published_paths.symmetric_difference_update({self.uri(), target.uri()})

    def discard_if_own(self) -> bool:
        """Delete this directory if this run published it, and return whether it was deleted."""
        is_owned = self.uri() in _published_paths
        if is_owned:
            self._fs.delete(self._path, True)
            _published_paths.discard(self.uri())
        return is_owned

    def update_from(self, source: Location) -> None:
        """Atomically overwrite this file by renaming ``source`` to its path."""
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._fs.getUri(), self.spark._jsc.hadoopConfiguration()
        )
        file_context.rename(source._path, self._path, options)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(data)
        finally:
            stream.close()


class ScratchFolder(Location):
    """A temporary directory that this object creates and owns, so it can be safely deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
