"""Small JSON records on any file system that Spark can write to."""

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SUFFIX = ".json"


class JsonRecordStore:
    """A folder of named JSON records. Each is immutable and written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path_of(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def listing(self) -> list[str]:
        """Return the sorted names of all entries in the folder, including non-records."""
        if not self._files.exists(self._folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        )

    def names(self) -> list[str]:
        """Return the sorted names of all records."""
        return [
            name.removesuffix(_SUFFIX)
            for name in self.listing()
            if name.endswith(_SUFFIX)
        ]

    def has(self, name: str) -> bool:
        """Return whether the named record exists."""
        return self._files.exists(self._location(name))

    def read(self, name: str) -> dict | None:
        """Return the named record, or None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._files.open(self._location(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, record: dict) -> None:
        """Write a new record; raise ``FileExistsError`` if the name is already in use."""
        temp_path = self._path_of(self._folder, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._location(name)):
            raise FileExistsError(f"{self.path}/{name}{_SUFFIX}")

    def _location(self, name: str) -> JavaObject:
        return self._path_of(self._folder, name + _SUFFIX)
