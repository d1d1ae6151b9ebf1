"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystemClient:
    """Wrapper around the Hadoop FileSystem at `location` for managing paths and small JSON files."""

    def __init__(self, spark: SparkSession, location: str):
        self._io = spark._jvm.org.apache.commons.io.IOUtils
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)
        self._scratch: list[str] = []

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def new_scratch_folder(self, parent: str) -> str:
        """Create a uniquely named scratch directory under `parent` and return its path."""
        self._scratch.append(f"{parent}/{uuid.uuid4().hex}")
        self.make_folder(self._scratch[-1])
        return self._scratch[-1]

    def remove_scratch_folders(self) -> None:
        """Delete only the scratch directories created by this instance."""
        while self._scratch:
            self._system.delete(self._path(self._scratch.pop()), True)

    def read_note(self, path: str) -> Any:
        with closing(self._system.open(self._path(path))) as stream:
            return json.loads(self._io.toString(stream, "UTF-8"))

    def write_note(self, path: str, content: Any) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        directory, _, name = path.rpartition("/")
        temp_path = self._path(f"{directory}/.{name}.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        self._rename(temp_path, self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. `target` must not exist, but its parent directory must."""
        self._rename(self._path(source), self._path(target))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(status.getPath().getName() for status in entries)

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if self._system.exists(target):
            raise FileExistsError(target.toString())
        if not self._system.rename(source, target):
            raise OSError(f"Could not move {source.toString()} to {target.toString()}")
