"""Write and move text files directly from Spark tasks, with explicit file names.

Spark's writers generate their own file names, so the driver would have to rename every file. Tasks access storage
through Arrow, which supports local and mounted filesystems, HDFS, S3, GCS and Azure. Writes are atomic and idempotent:
a retried task writes the same bytes under the same names.
"""

import sys
from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle by value so that this module does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TaskFolder:
    """A folder at a fully qualified Hadoop URI, as returned by ``files.qualify_path``. Instantiate inside the task."""

    def __init__(self, uri: str):
        scheme, _, path = uri.partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            self._path = path
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                f"s3:{path}" if scheme == "s3a" else uri
            )

    def write(self, name: str, batches: Iterable[pa.Array]) -> int:
        """Concatenate the strings in ``batches`` into one UTF-8 file, and return the number of strings written."""
        temp_path = f"{self._parent_of(name)}/.{uuid4().hex}"
        count = 0
        with self._system.open_output_stream(temp_path) as stream:
            for batch in batches:
                list_array = pa.ListArray.from_arrays([0, len(batch)], batch)
                stream.write(
                    pc.binary_join(list_array, pa.scalar("", batch.type))[0].as_buffer()
                )
                count += len(batch)
        self._system.move(temp_path, f"{self._path}/{name}")
        return count

    def move(self, name: str, new_name: str) -> None:
        """Move a file within the folder. Does nothing if the file has already been moved."""
        self._parent_of(new_name)
        try:
            self._system.move(f"{self._path}/{name}", f"{self._path}/{new_name}")
        except OSError:
            if not self._system.get_file_info(f"{self._path}/{new_name}").is_file:
                raise

    def _parent_of(self, name: str) -> str:
        parent = f"{self._path}/{name}".rpartition("/")[0]
        self._system.create_dir(parent)
        return parent
