"""PNG rendering of coloured pixels, and writing image bytes to files.

Pixels arrive as rows (image key, row, col, rgba). ``render_png`` groups
them by image and encodes each group in one task with NumPy and zlib
(``applyInPandas``): an image is bounded by its grid's size, and many images
render in parallel. ``write_files`` is a Python data source whose writer
runs on the executors and writes one file per image or list.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from gridcube.sources.files import open_folder

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _chunk(kind: bytes, data: bytes) -> bytes:
    body = kind + data
    return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)


def encode_png(rgba: np.ndarray) -> bytes:
    """PNG bytes of an (height, width) array of packed 0xRRGGBBAA pixels."""
    h, w = rgba.shape
    channels = rgba.astype(">u4").view(np.uint8).reshape(h, w * 4)
    raw = np.hstack([np.zeros((h, 1), dtype=np.uint8), channels]).tobytes()
    header = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    return (
        PNG_SIGNATURE
        + _chunk(b"IHDR", header)
        + _chunk(b"IDAT", zlib.compress(raw, 6))
        + _chunk(b"IEND", b"")
    )


def decode_png(data: bytes) -> np.ndarray:
    """Packed 0xRRGGBBAA pixels of a PNG written by ``encode_png``."""
    if data[:8] != PNG_SIGNATURE:
        raise ValueError("not a PNG")
    pos, idat, w, h = 8, b"", 0, 0
    while pos < len(data):
        (n,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + n]
        if kind == b"IHDR":
            w, h = struct.unpack(">II", body[:8])
        elif kind == b"IDAT":
            idat += body
        pos += 12 + n
    rows = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(h, 1 + 4 * w)
    if np.any(rows[:, 0] != 0):
        raise ValueError("only unfiltered rows are supported")
    return rows[:, 1:].copy().view(">u4").reshape(h, w).astype(np.int64)


def render_png(
    pixels: DataFrame,
    keys: list[str],
    width: str | None = None,
    height: str | None = None,
) -> DataFrame:
    """One PNG per image key from (keys..., row, col, rgba) rows.

    Image size is taken from the ``width``/``height`` columns when given,
    else from the largest row and column present. Pixels without a row are
    transparent.
    """
    cols = [*keys, "row", "col", "rgba"]
    if width:
        cols.append(width)
    if height:
        cols.append(height)
    src = pixels.select(*cols)
    key_fields = [src.schema[k] for k in keys]
    schema = StructType(
        key_fields
        + [
            StructField("width", IntegerType()),
            StructField("height", IntegerType()),
            StructField("png", BinaryType()),
        ]
    )

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf["row"].to_numpy(dtype=np.int64)
        c = pdf["col"].to_numpy(dtype=np.int64)
        w = int(pdf[width].iloc[0]) if width else int(c.max()) + 1
        h = int(pdf[height].iloc[0]) if height else int(r.max()) + 1
        img = np.zeros((h, w), dtype=np.int64)
        img[r, c] = pdf["rgba"].fillna(0).to_numpy(dtype=np.int64)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update({"width": [w], "height": [h], "png": [encode_png(img)]})
        return pd.DataFrame(out)

    return src.groupBy(*keys).applyInPandas(draw, schema)


@F.pandas_udf(BinaryType())
def png_of(pixels: pd.Series, width: pd.Series) -> pd.Series:
    """PNG of each row-major array of packed pixels."""
    return pd.Series([encode_png(np.asarray(p, dtype=np.int64).reshape(-1, w)) for p, w in zip(pixels, width)])


class _WriteDone(WriterCommitMessage):
    def __init__(self, count: int):
        self.count = count


class _FileWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator):
        filesystem, root = open_folder(self.folder)
        made = None
        n = 0
        for row in iterator:
            target = f"{root}/{row['name']}"
            parent = target.rpartition("/")[0]
            if parent != made:
                filesystem.create_dir(parent, recursive=True)
                made = parent
            with filesystem.open_output_stream(target) as out:
                out.write(bytes(row["content"]))
            n += 1
        return _WriteDone(n)


class NamedFiles(DataSource):
    """Writes rows (name string, content binary) to ``<path>/<name>``, overwriting."""

    @classmethod
    def name(cls) -> str:
        return "gridcube_files"

    def schema(self) -> str:
        return "name string, content binary"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _FileWriter(self.options["path"])


def write_files(spark: SparkSession, files: DataFrame, folder: str) -> None:
    """Write each (name, content) row to ``folder/name`` from the executors; names may have subfolders."""
    spark.dataSource.register(NamedFiles)
    files.select("name", "content").write.format(NamedFiles.name()).mode("append").option(
        "path", folder
    ).save()


def write_images(spark: SparkSession, images: DataFrame, folder: str) -> None:
    """Write each (name, png) row to ``folder/name`` from the executors."""
    write_files(spark, images.select("name", F.col("png").alias("content")), folder)


def image_names(images: DataFrame, parts: list[str], suffix: str = ".png") -> DataFrame:
    """Add a file name built from key columns, joined with underscores.

    Characters that a file name cannot hold, and underscores within a part,
    are percent-encoded, so that different keys have different names.
    """
    encoded = [F.replace(F.url_encode(F.col(p).cast("string")), F.lit("_"), F.lit("%5F")) for p in parts]
    return images.withColumn("name", F.concat(F.concat_ws("_", *encoded), F.lit(suffix)))
