"""File exports: CSV reports, JSON-lines files, zipped JSON exports, and binary
payloads written as files.

Text formats are read by Spark's own readers.  Archives and binary bodies
need Python, which runs on the executors one file or one row at a time;
nothing passes through the driver.
"""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import blank_to_null
from tidemark.functions.names import header_name, snake_case_columns


def read_csv_export(spark: SparkSession, paths, casts: dict | None = None) -> DataFrame:
    """Vendor CSV exports: a byte-order mark is dropped, title-case headers
    become snake case, empty text becomes null and ``casts`` maps columns to
    column functions that type them (for example ``to_double``).

    Every column is read as text first, so a bad value never fails the scan.
    """
    raw = (spark.read.option("header", True).option("encoding", "UTF-8")
           .option("inferSchema", False).option("mode", "PERMISSIVE").csv(paths))
    df = snake_case_columns(raw, header_name)
    df = df.select(*[blank_to_null(c).alias(c) for c in df.columns])
    for name, fn in (casts or {}).items():
        df = df.withColumn(name, fn(F.col(name)))
    return df.withColumn("source_file", F.input_file_name())


ZIP_SCHEMA = "source_file string, element_index int, record string"


def read_zip_exports(spark: SparkSession, paths: str, array_key: str | None = None) -> DataFrame:
    """One row per element of the JSON array in the first ``.json`` member of
    each zip archive (under ``array_key`` when the document is an object).

    Returns (source_file, element_index, record) with the record as JSON
    text; ``from_json`` or ``parse_json`` types it.  A broken archive gives
    one row with a null record.
    """
    files = spark.read.format("binaryFile").load(paths).select(
        F.col("path").alias("source_file"), "content")

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["source_file"], batch["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                        member = next(n for n in zf.namelist() if n.lower().endswith(".json"))
                        doc = json.loads(zf.read(member).decode("utf-8-sig"))
                except (zipfile.BadZipFile, StopIteration, ValueError):
                    rows.append((path, None, None))
                    continue
                items = doc.get(array_key, []) if isinstance(doc, dict) and array_key else doc
                for i, item in enumerate(items if isinstance(items, list) else []):
                    rows.append((path, i, json.dumps(item)))
            yield pd.DataFrame(rows, columns=["source_file", "element_index", "record"])

    return files.mapInPandas(unzip, ZIP_SCHEMA)


def first_part(body: bytes, content_type: str | None) -> bytes | None:
    """The first part of a multipart body, with one trailing CRLF removed;
    the body itself when it is not multipart."""
    if body is None:
        return None
    boundary = None
    if content_type and "boundary=" in content_type:
        boundary = content_type.split("boundary=", 1)[1].split(";")[0].strip().strip('"')
    if boundary is None:
        return body
    delim = b"--" + boundary.encode()
    parts = body.split(delim)
    if len(parts) < 2:
        return body
    part = parts[1]
    head, sep, payload = part.partition(b"\r\n\r\n")
    if not sep:
        return None
    return payload[:-2] if payload.endswith(b"\r\n") else payload


BLOB_SCHEMA = "path string, bytes_written long"


def write_blobs(df: DataFrame, root: str, folders: list[str], name: str, body: str = "body",
                content_type: str = "content_type", extension: str = "dcm") -> DataFrame:
    """Write each row's payload as ``root/<folder values>/<name>.<extension>``.

    The first multipart part is unwrapped; a null payload (a failed fetch)
    writes nothing and returns a null path.  File names come from the keys,
    so a retried task rewrites the same files.  ``root`` is a local path or the
    URI of a store that all executors reach.  Returns the key columns with
    ``path`` and ``bytes_written``.
    """
    keys = [*folders, name]
    cols = df.select(*keys, body, content_type)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = FileSystem.from_uri(root)
        for batch in batches:
            paths, sizes = [], []
            for row in batch.itertuples(index=False):
                rec = row._asdict()
                data = first_part(rec[body], rec[content_type])
                if data is None:
                    paths.append(None)
                    sizes.append(None)
                    continue
                place = [*(str(rec[f]) for f in folders), f"{rec[name]}.{extension}"]
                store.create_dir("/".join([base, *place[:-1]]))
                with store.open_output_stream("/".join([base, *place])) as out:
                    out.write(bytes(data))
                paths.append("/".join([root.rstrip("/"), *place]))
                sizes.append(len(data))
            out = batch[keys].copy()
            out["path"] = paths
            out["bytes_written"] = sizes
            yield out

    schema = ", ".join(f"{k} string" for k in keys) + ", " + BLOB_SCHEMA
    return cols.select(*[F.col(k).cast("string") for k in keys], body, content_type).mapInPandas(write, schema)


LINES_SCHEMA = "file_name string, line_number long, line string"


def read_jsonl_export(spark: SparkSession, paths) -> DataFrame:
    """JSON-lines files as (file_name, line_number, line), numbered from 1.

    Blank and malformed lines are kept so they can be counted; parsing is
    left to the caller (see the product-event jobs).  Each file is split by
    one task, so export files should be daily or smaller parts.
    """
    files = spark.read.format("binaryFile").load(paths).select(F.col("path").alias("file_name"), "content")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content in zip(batch["file_name"], batch["content"]):
                text = bytes(content).decode("utf-8-sig", errors="replace")
                lines = text.split("\n")  # other separators may stand inside JSON texts
                if not lines[-1]:
                    lines.pop()
                for i, line in enumerate(lines, start=1):
                    rows.append((name, i, line.removesuffix("\r")))
            yield pd.DataFrame(rows, columns=["file_name", "line_number", "line"])

    return files.mapInPandas(split, LINES_SCHEMA)
