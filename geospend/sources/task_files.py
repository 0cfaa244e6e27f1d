"""Arrow-based file access for Python tasks, which cannot call into the JVM."""

from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs

from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)


class FileEntry(NamedTuple):
    """File or folder metadata. ``modified_at`` is in microseconds since the Unix epoch."""

    uri: str
    is_folder: bool
    bytes: int
    modified_at: int


def resolve_arrow_path(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return pa.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return pa.fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def is_accessible(uri: str) -> bool:
    """Return whether Arrow supports an existing path's file system and has access to the path."""
    try:
        file_system, path = resolve_arrow_path(uri)
        return file_system.get_file_info(path).type != pa.fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def list_entries(uri: str) -> list[FileEntry]:
    """List a folder's entries, including hidden ones.

    Return a single entry for a file, and an empty list if the path is neither a file nor a folder.
    """
    file_system, path = resolve_arrow_path(uri)
    if (path_info := file_system.get_file_info(path)).is_file:
        return [FileEntry(uri, False, path_info.size, path_info.mtime_ns // 1000)]
    children = file_system.get_file_info(pa.fs.FileSelector(path, allow_not_found=True))
    return [
        (
            FileEntry(
                f"{uri}/{info.base_name}", False, info.size, info.mtime_ns // 1000
            )
            if info.is_file
            else FileEntry(f"{uri}/{info.base_name}", True, 0, 0)
        )
        for info in children
        if info.is_file or info.type == pa.fs.FileType.Directory
    ]


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_arrow_path(uri)
    return file_system.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    file_system, path = resolve_arrow_path(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)
