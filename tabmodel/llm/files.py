"""Binary files in the shared folder, opened through the file system that holds it."""

from __future__ import annotations

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


def write_bytes(path: str, data: bytes) -> None:
    system, inner = file_system(path)
    with system.open_output_stream(inner) as out:
        out.write(data)


def read_bytes(path: str) -> bytes:
    system, inner = file_system(path)
    with system.open_input_stream(inner) as source:
        return source.read()


def make_folder(path: str) -> str:
    system, inner = file_system(path)
    system.create_dir(inner, recursive=True)
    return path
