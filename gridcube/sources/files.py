"""Plain files in folders that all of a cluster's machines can reach."""

from __future__ import annotations

from pyarrow import fs

# Names that clusters give their object stores and mounts, as Arrow knows them.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``location`` and the folder's path on it."""
    known = next((scheme for scheme in SCHEMES if location.startswith(scheme)), "")
    return fs.FileSystem.from_uri((SCHEMES.get(known, "") + location[len(known) :]).rstrip("/"))
