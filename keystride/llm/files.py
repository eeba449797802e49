"""Task-side I/O for custom file formats on any filesystem that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def atomic_write(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``name`` on success.

    A task that fails mid-write leaves a hidden file that readers ignore, and its retry writes the final file.
    """
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
