"""Object stores: where filing bodies are read from and written to.

A **source** gives the bytes behind each manifest row:

* :class:`TableObjectSource` -- bodies held in a lake table keyed by object name; bodies join
  the manifest on the key, so only the requested ones move.
* :class:`FileSystemObjectSource` -- bodies under a folder or bucket URI (``file://``,
  ``s3://``, ``gs://``, ...); each copy task opens its own objects with ``pyarrow.fs``.

A **destination** is a folder or bucket URI, opened once per task with ``pyarrow.fs``.
Streams are opened with ``compression=None`` so bytes are copied exactly whatever the key's
extension.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.ranges import near_keys

#: Column names the copy workers read.
BODY, SOURCE_TYPE, SOURCE_URI, FOUND = "__body", "__source_type", "__source_uri", "__found"


#: Objects are written in parts of so many bytes.
PART_BYTES = 4 << 20

#: Largest manifest (in rows, about 150 bytes each) broadcast to the object scan.
BROADCAST_MANIFEST_ROWS = 500_000


class TableObjectSource:
    """Objects held in a table of ``(key, body, content_type)`` rows, one row per key.

    ``catalog`` may hold ``object_key``, ``size_bytes``, ``content_type`` and ``md5`` of the same objects,
    noted when they landed; then no body is read to describe them.
    """

    def __init__(self, objects: DataFrame, key_col: str = "object_key", body_col: str = "body", type_col: str = "content_type",
                 broadcast_rows: int = BROADCAST_MANIFEST_ROWS, catalog: DataFrame | None = None):
        self.objects, self.catalog = objects, catalog
        self.key_col, self.body_col, self.type_col = key_col, body_col, type_col
        self.broadcast_rows = broadcast_rows

    def attach(self, manifest: DataFrame, key_col: str = "object_key") -> DataFrame:
        """The manifest with each row's body, stored type and whether the object exists.

        The manifest is first checkpointed to the shared checkpoint folder, so it is computed
        once, counted cheaply, and fixed before any copy starts. When it has at most
        ``broadcast_rows`` rows (counted first), it is broadcast to the object scan: of a table
        sorted by key, only the ranges of its keys are read, and only matching bodies go on, with no
        shuffle of bodies at all; missing keys come from a key-only anti join. Larger manifests use a
        sort-merge join on the key. If the objects come from a table bucketed
        by key (see :func:`publish_object_store`), that join shuffles only the manifest.
        """
        from filinglake.session import checkpoint_root

        checkpoint_root(manifest.sparkSession)
        manifest = manifest.checkpoint(eager=True)
        small = manifest.limit(self.broadcast_rows + 1).count() <= self.broadcast_rows
        objects = near_keys(self.objects, self.key_col, manifest.select(key_col)) if small else self.objects
        src = objects.select(
            F.col(self.key_col).alias("__source_key"),
            F.col(self.body_col).alias(BODY),
            F.col(self.type_col).alias(SOURCE_TYPE),
        )
        if small:
            wanted = F.broadcast(manifest)
            found = src.join(wanted, src["__source_key"] == wanted[key_col], "inner").drop("__source_key").withColumn(FOUND, F.lit(True))
            keys = objects.select(F.col(self.key_col).alias(key_col)).join(F.broadcast(manifest.select(key_col)), key_col, "left_semi")
            missing = manifest.join(keys, key_col, "left_anti").select(
                *manifest.columns, F.lit(None).cast("binary").alias(BODY), F.lit(None).cast("string").alias(SOURCE_TYPE), F.lit(False).alias(FOUND)
            )
            return found.select(*missing.columns).unionByName(missing)
        joined = manifest.join(src, manifest[key_col] == src["__source_key"], "left")
        return joined.withColumn(FOUND, F.col("__source_key").isNotNull()).drop("__source_key")

    def describe(self, manifest: DataFrame, key_col: str = "object_key") -> DataFrame:
        """The manifest with ``found``, ``size_bytes``, ``content_type`` and ``md5`` of each row's object, null when missing."""
        if self.catalog is None:
            found = self.attach(manifest, key_col).withColumns({
                "found": F.col(FOUND), "size_bytes": F.octet_length(BODY).cast("bigint"), "content_type": F.col(SOURCE_TYPE), "md5": F.md5(BODY),
            })
            return found.drop(BODY, SOURCE_TYPE, FOUND)
        known = self.catalog.select(F.col("object_key").alias(key_col), F.lit(True).alias("found"), "size_bytes", "content_type", "md5")
        return manifest.join(known, key_col, "left").withColumn("found", F.coalesce("found", F.lit(False)))


def publish_object_store(objects: DataFrame, table_name: str, path: str, buckets: int, key_col: str = "object_key") -> DataFrame:
    """Write a table of object bodies bucketed and sorted by key at ``path`` (which must not
    exist) and register it as ``table_name``. Joining a manifest with it on the key then moves only the manifest rows:
    each bucket of bodies is read by the task that joins it."""
    from filinglake.plans.index import replace_table_entry

    replace_table_entry(objects.sparkSession, table_name)
    (
        objects.write.bucketBy(buckets, key_col).sortBy(key_col)
        .option("path", path).saveAsTable(table_name)
    )
    return objects.sparkSession.table(table_name)


class FileSystemObjectSource:
    """Objects stored under ``base_uri``, one file or blob per key."""

    def __init__(self, base_uri: str):
        self.base_uri = base_uri.rstrip("/")

    def attach(self, manifest: DataFrame, key_col: str = "object_key") -> DataFrame:
        """The manifest with the URI each copy task reads its object from."""
        return manifest.withColumn(SOURCE_URI, F.concat(F.lit(self.base_uri + "/"), F.col(key_col)))


class Bucket(NamedTuple):
    """An S3 bucket or a folder in it with its storage keys; jobs take it wherever they take a destination.

    Without keys, those of the machine are used. The keys are never shown.
    """

    uri: str
    access_key: str | None = None
    secret_key: str | None = None
    region: str | None = None
    endpoint: str | None = None

    def __repr__(self) -> str:
        return f"Bucket({self.uri!r}, region={self.region!r})"

    __str__ = __repr__

    def open(self):
        """``(filesystem, base path)``."""
        import pyarrow.fs as pafs

        given = {"access_key": self.access_key, "secret_key": self.secret_key, "region": self.region, "endpoint_override": self.endpoint}
        return pafs.S3FileSystem(**{k: v for k, v in given.items() if v}), self.uri.split("://", 1)[-1].rstrip("/")


def open_store(uri: str | Bucket):
    """``(filesystem, base path)`` for a folder or bucket URI; a plain path is local.

    Spark's spellings ``s3a://`` and ``file:/`` are accepted too, and a :class:`Bucket` for storage keys.
    """
    import pyarrow.fs as pafs

    if isinstance(uri, Bucket):
        return uri.open()

    if uri.startswith(("s3a://", "s3n://")):
        uri = "s3" + uri[3:]
    elif uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + unquote(uri[5:]).strip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs, path.rstrip("/")


class UnsafeKey(ValueError):
    """A destination key that would leave the destination folder."""


def check_key(key: str) -> str:
    """``key`` when it stays inside its destination; raises :class:`UnsafeKey` otherwise."""
    if not key or ".." in key.split("/"):
        raise UnsafeKey(f"refused key outside the destination: {key!r}")
    return key


def object_path(base: str, key: str) -> str:
    """Where an object with this key lies under ``base``.

    Storage paths have no empty parts, so those of a key (it begins with ``/`` or holds ``//``)
    become the folder ``%2F``: the keys ``/x`` and ``x`` are two objects.
    """
    return "/".join([base, *(part or "%2F" for part in check_key(key).split("/"))])


class ObjectWriter:
    """Writes one object part by part; it appears under its key only once it is whole.

    In a ``with`` block it is finished at the end, or discarded if the block fails. A retried task
    overwrites the object. ``size`` and ``md5`` describe the bytes written.
    """

    def __init__(self, fs, base: str, key: str, content_type: str, metadata: dict[str, str]):
        import pyarrow.fs as pafs

        self.fs, self.final = fs, object_path(base, key)
        self.unfinished = f"{self.final}.tmp-{uuid.uuid4().hex}"
        self.about = {"Content-Type": content_type, **metadata}
        self.local = isinstance(fs, pafs.LocalFileSystem)
        self.size, self._digest = 0, hashlib.md5()
        fs.create_dir(self.final.rsplit("/", 1)[0], recursive=True)
        self._out = fs.open_output_stream(self.unfinished, compression=None, metadata=None if self.local else self.about)

    def write(self, data) -> None:
        self._out.write(data)
        self._digest.update(data)
        self.size += len(data)

    @property
    def md5(self) -> str:
        return self._digest.hexdigest()

    def finish(self) -> None:
        """Put the object under its key."""
        try:
            self._out.close()
            if self.local:
                _set_local_metadata(self.unfinished, self.about)
            self.fs.move(self.unfinished, self.final)
        except Exception:
            self.discard()
            raise

    def discard(self) -> None:
        """Remove what was written so far."""
        with contextlib.suppress(Exception):
            self._out.close()
        discard_partial(self.fs, self.unfinished)

    def __enter__(self) -> ObjectWriter:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None:
            self.finish()
        else:
            self.discard()


def put_object(fs, base: str, key: str, data: bytes, content_type: str, metadata: dict[str, str]) -> int:
    """Write one object that is already in memory and return the bytes written."""
    with ObjectWriter(fs, base, key, content_type, metadata) as out:
        for start in range(0, len(data), PART_BYTES):
            out.write(memoryview(data)[start : start + PART_BYTES])
    return out.size


def discard_partial(fs, path: str) -> None:
    """Remove a temporary file this task just wrote and could not finish."""
    import pyarrow.fs as pafs

    try:
        if fs.get_file_info(path).type == pafs.FileType.File:
            fs.delete_file(path)
    except OSError:
        pass


def _set_local_metadata(path: str, meta: dict[str, str]) -> None:
    """Keep object metadata on a local file as ``user.*`` extended attributes when the file
    system supports them."""
    if not hasattr(os, "setxattr"):
        return
    try:
        for k, v in meta.items():
            os.setxattr(path, f"user.{k.lower()}", v.encode("utf-8"))
    except OSError:
        pass


def read_local_metadata(path: str) -> dict[str, str]:
    """Metadata kept on a local file by :func:`put_object` (empty when none)."""
    out = {}
    if not hasattr(os, "listxattr"):
        return out
    try:
        for name in os.listxattr(path):
            if name.startswith("user."):
                out[name[5:]] = os.getxattr(path, name).decode("utf-8")
    except OSError:
        pass
    return out
