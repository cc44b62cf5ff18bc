"""Byte-level I/O that Spark does not provide: extracting ZIP archives and splitting CSV at record boundaries.

These functions run inside ``mapInArrow`` tasks on the rows described in ``sources.uploads``. Files are
streamed, so memory usage does not grow with their uncompressed size.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import lzma
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from blotter.session import register_pickle_by_value

register_pickle_by_value(__name__)

COPY_BYTES = 1 << 20
OUTPUT_BATCH_BYTES = 4 << 20

# A longer record indicates an unclosed quote, which would otherwise consume the rest of the file.
MAX_RECORD_BYTES = 16 << 20

# Matches CSV text that does not end inside a quoted field. Quoting can only begin at the start of a field.
_QUOTES_CLOSED = re.compile(
    rb'(?:[^"]++|(?<![^,\r\n])(?:"[^"]*+")++(?!")|(?<=[^,\r\n])")*+'
)

# Exceptions the standard library raises for corrupt or encrypted archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnusableArchiveError(Exception):
    """A dataset cannot be extracted from its archive. The argument is ``no_member`` or ``damaged``."""


class StorageError(Exception):
    """A storage read failed. This does not imply corrupt data, so the task fails and Spark retries it."""


class RecordTooLargeError(Exception):
    """A record exceeds ``MAX_RECORD_BYTES``. The job fails because continuing would lose records."""


def for_each_row(
    step: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to every row, merge each result with its input row, and yield batches of bounded size.

    A result's large ``columns`` value must be a single-row Arrow array.
    """

    def to_record_batch(results: list[dict]) -> pa.RecordBatch:
        values = {
            name: [result.get(name) for result in results] for name in schema.names
        }
        if "columns" in values:
            values["columns"] = pa.concat_arrays(values["columns"])
        return pa.RecordBatch.from_pydict(values, schema)

    for batch in batches:
        results, buffered_bytes = [], 0
        for upload in batch.to_pylist():
            for result in step(upload):
                results.append(upload | result)
                buffered_bytes += len(result.get("text", b""))
                if buffered_bytes >= OUTPUT_BATCH_BYTES:
                    yield to_record_batch(results)
                    results, buffered_bytes = [], 0
        if results:
            yield to_record_batch(results)


def list_entries(entry: dict, recursive: bool) -> Iterator[dict]:
    """Yield the entries under ``path`` in an upload ``folder``. Subdirectories have null ``stored_bytes``."""
    file_system, root = _resolve_path(entry["folder"], "")
    for info in file_system.get_file_info(
        fs.FileSelector(root + entry["path"], recursive=recursive)
    ):
        if info.type != fs.FileType.NotFound:
            yield {
                "path": info.path.removeprefix(root),
                "stored_bytes": info.size if info.is_file else None,
            }


def inspect(upload: dict, copy_to: BinaryIO | None = None) -> Iterator[dict]:
    """Read a dataset in full and yield its outcome, plus its size and digest if it is usable."""

    def consume_stream(stream: BinaryIO) -> Iterable[dict]:
        while chunk := stream.read(COPY_BYTES):
            if copy_to is not None:
                copy_to.write(chunk)
        return ()

    return _read_with_outcome(upload, consume_stream)


def extract(upload: dict, target: str) -> Iterator[dict]:
    """Like ``inspect``, but also extract an archive's CSV to the ``target`` directory if not already present."""
    file_system, path = _resolve_path(target, _sanitize_dataset_name(upload["dataset"]))
    if upload["source"] == "plain" or _exists(file_system, path):
        yield from inspect(upload)
        return

    # Write to a temporary file and rename it, so a lost executor cannot leave a partial file at the final path.
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.extracting-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(
            temp_path, compression=None
        ) as output_stream:
            (result,) = inspect(upload, output_stream)
        if result["outcome"] == "extracted" and not _exists(file_system, path):
            file_system.move(temp_path, path)
    finally:
        if _exists(file_system, temp_path):
            file_system.delete_file(temp_path)
    yield result


def cut_into_blocks(upload: dict, block_bytes: int) -> Iterator[dict]:
    """Yield a dataset as record-aligned blocks, each with the header, followed by the ``inspect`` result.

    An archive's checksum is verified at the end, so the blocks are valid only if the final row has a digest.
    """

    def split_stream(stream: BinaryIO) -> Iterator[dict]:
        header, index = _read_header(stream), 0
        while (text := stream.read(block_bytes) + _read_line(stream)) or index == 0:
            rest = (
                _read_rest_of_record(stream)
                if (in_quotes := ends_in_quotes(text))
                else b""
            )
            unclosed_quote = in_quotes and ends_in_quotes(b'"' + rest)
            yield {
                "block_number": index,
                "header": header,
                "text": text + rest,
                "unclosed_quote": unclosed_quote,
            }
            index += 1

    return _read_with_outcome(upload, split_stream)


def probe_range(upload: dict, block_bytes: int) -> Iterator[dict]:
    """Check whether a plain file's byte range ends inside a quoted field, for both initial quote states."""
    with _open_csv(upload) as stream:
        _, text = _read_range(stream, upload["block_number"], block_bytes)
    yield {
        "open_from_outside": ends_in_quotes(text),
        "open_from_inside": ends_in_quotes(b'"' + text),
    }


def read_range_as_block(upload: dict, block_bytes: int) -> Iterator[dict]:
    """Yield a block with the header and the records that start in a plain file's byte range."""
    with _open_csv(upload) as stream:
        header, text = _read_range(stream, upload["block_number"], block_bytes)
        if upload["begins_in_quotes"]:
            text = text.removeprefix(_read_rest_of_record(io.BytesIO(text)))
        if ends_in_quotes(text):
            text += _read_rest_of_record(stream)
    yield {"header": header, "text": text}


def ends_in_quotes(text: bytes) -> bool:
    """Return whether CSV text starting at a record boundary ends inside a quoted field."""
    return _QUOTES_CLOSED.fullmatch(text) is None


def _read_with_outcome(
    upload: dict, read_fn: Callable[[BinaryIO], Iterable[dict]]
) -> Iterator[dict]:
    try:
        with _open_csv(upload) as stream:
            hashing_reader = _HashingReader(stream)
            yield from read_fn(io.BufferedReader(hashing_reader))
    except UnusableArchiveError as error:
        yield {"outcome": str(error)}
    else:
        outcome = "plain" if upload["source"] == "plain" else "extracted"
        yield {
            "outcome": outcome,
            "size_bytes": hashing_reader.size,
            "sha256": hashing_reader.digest.hexdigest(),
        }


@contextmanager
def _open_csv(upload: dict) -> Iterator[BinaryIO]:
    try:
        with _open_bytes(upload) as stream:
            yield stream
    except RecordTooLargeError:
        raise RecordTooLargeError(
            f"{upload['dataset']} has a record without an end; is a quote not closed?"
        ) from None


@contextmanager
def _open_bytes(upload: dict) -> Iterator[BinaryIO]:
    if "content" in upload:
        stream = io.BytesIO(upload["content"])
    else:
        file_system, path = _resolve_path(upload["folder"], upload["path"])
        stream = _StorageReader(file_system.open_input_file(path), COPY_BYTES)
    with stream:
        if upload["source"] == "plain":
            yield stream
            return
        try:
            with zipfile.ZipFile(stream) as archive:
                if upload["dataset"] not in archive.namelist():
                    raise UnusableArchiveError("no_member")
                with archive.open(upload["dataset"]) as member:
                    yield member
        except _ARCHIVE_ERRORS as error:
            raise UnusableArchiveError("damaged") from error


class _StorageReader(io.BufferedReader):
    """Wraps read failures in ``StorageError`` so they are not mistaken for archive corruption."""

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


class _HashingReader(io.RawIOBase):
    """Tracks the byte count and SHA-256 digest of the data read."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.size = 0
        self.digest = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self.stream.readinto(buffer)
        self.size += bytes_read
        self.digest.update(buffer[:bytes_read])
        return bytes_read


def _read_header(stream: BinaryIO) -> bytes:
    line = _read_line(stream).removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = _read_line(stream)
    return line + _read_rest_of_record(stream) if ends_in_quotes(line) else line


def _read_line(stream: BinaryIO, bytes_read: int = 0) -> bytes:
    line = stream.readline(MAX_RECORD_BYTES + 1)
    if bytes_read + len(line) > MAX_RECORD_BYTES:
        raise RecordTooLargeError
    return line


def _read_range(
    stream: BinaryIO, block_number: int, block_bytes: int
) -> tuple[bytes, bytes]:
    """Return the header and the complete lines starting in a byte range, measured from the end of the header."""
    header = _read_header(stream)
    end = stream.tell() + (block_number + 1) * block_bytes
    if block_number:
        stream.seek(min(end - block_bytes - 1, stream.seek(0, io.SEEK_END)))
        _read_line(stream)
    remaining = end - stream.tell()
    return header, (
        stream.read(remaining - 1) + _read_line(stream) if remaining > 0 else b""
    )


def _read_rest_of_record(stream: BinaryIO) -> bytes:
    """Read to the end of the record. The stream must be at the start of a line inside a quoted field."""
    rest = bytearray()
    while line := _read_line(stream, len(rest)):
        rest += line
        if not ends_in_quotes(b'"' + line):
            break
    return bytes(rest)


def _sanitize_dataset_name(dataset: str) -> str:
    """Percent-encode the dataset name if needed to prevent path traversal out of the target directory."""
    return (
        quote(dataset, safe="")
        if {"", ".", ".."} & set(dataset.split("/"))
        else dataset
    )


def _resolve_path(base_uri: str, relative_path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    file_system, root = fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", base_uri))
    return file_system, posixpath.join(root, relative_path)


def _exists(file_system: fs.FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type != fs.FileType.NotFound
