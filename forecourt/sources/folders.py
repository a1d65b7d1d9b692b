"""Small-file I/O and folder listings on the cluster's file system.

All access uses the Hadoop FileSystem API, so a path can be local, HDFS or an object store.
"""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a Parquet file's footer without starting a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    location = path_cls(spark._jvm.java.net.URI(uri))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = parquet.util.HadoopInputFile.fromPath(location, hadoop_conf)
    options = spark._jvm.org.apache.parquet.HadoopReadOptions.builder(
        hadoop_conf
    ).build()
    with closing(parquet.ParquetFileReader.open(input_file, options)) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


class Folder:
    """A reference to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._entry(name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the subfolders."""
        return sorted(
            entry.getPath().getName()
            for entry in self._find("*")
            if entry.isDirectory()
        )

    def subfolders_with(self, name: str) -> list[str]:
        """Return the sorted names of the subfolders that contain a file called ``name``."""
        return sorted(
            entry.getPath().getParent().getName() for entry in self._find(f"*/{name}")
        )

    def files(self, pattern: str) -> list[str]:
        """Return the sorted paths of the files in this folder that match a glob pattern."""
        return sorted(
            entry.getPath().toString()
            for entry in self._find(pattern)
            if entry.isFile()
        )

    def copy_in(self, path: str, name: str) -> None:
        """Copy the file at ``path`` into this folder as ``name``, overwriting any existing file."""
        source = Folder(self.spark, path)
        with closing(source._files.open(source._location)) as input_stream:
            with closing(self._files.create(self._entry(name), True)) as output_stream:
                input_stream.transferTo(output_stream)

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        self.write_bytes(name, text.encode("utf-8"))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if the file already exists."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(bytearray(content))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self, prefix)

    def next_subfolder(self, after: Sequence[str]) -> "OwnFolder":
        """Create the next numbered subfolder. Names in ``after`` must come from this method."""
        next_number = int(max(after).partition("-")[0]) + 1 if after else 1
        return self.new_subfolder(f"{next_number:010d}")

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)

    def _find(self, pattern: str):
        matches = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches or []


class OwnFolder(Folder):
    """A folder created by this run. The library never deletes any other folder."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex[:12]}"
        )
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._location, True)
