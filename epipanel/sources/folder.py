"""Directory listing and small JSON document I/O on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    spark: SparkSession
    path: str

    def locate(self, name: str = "") -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this directory, or for its entry ``name``."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's non-hidden entries."""
        fs, hadoop_path = self.locate()
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        fs, hadoop_path = self.locate(name)
        return fs.exists(hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        fs, hadoop_path = self.locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def read(self, name: str) -> Any:
        """Read and parse the JSON document ``name``."""
        fs, hadoop_path = self.locate(name)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, name: str, document: Any) -> None:
        """Atomically create the JSON document ``name``. Raise ``FileExistsError`` if it already exists."""
        fs, target_path = self.locate(name)
        _, temp_path = self.locate(f"_{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def newest_version(self) -> tuple[int, Any]:
        """Return the latest version number and its document, or ``(0, None)`` if the directory is empty."""
        names = self.names()
        return (
            (int(names[-1].removesuffix(".json")), self.read(names[-1]))
            if names
            else (0, None)
        )

    def publish_version(self, version: int, document: Any) -> None:
        """Write a versioned document. If two runs write the same version, the second fails."""
        self.publish(f"{version:012d}.json", document)
