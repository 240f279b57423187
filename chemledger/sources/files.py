"""Path handling between catalog paths and the file system Spark reads."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")
_SCHEME_AND_AUTHORITY = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def qualify_root(root: str) -> str:
    """A root URI without a trailing '/'; local paths are made absolute."""
    root = root.rstrip("/") or "/"
    if _SCHEME.match(root):
        return root
    return os.path.abspath(root)


def absolute_path(root: str, rel: str) -> str:
    """The readable location of a catalog path under the mirror root."""
    return qualify_root(root) + "/" + rel.lstrip("/")


def _path_part(root: str) -> str:
    """The path component of a root URI (scheme and authority removed)."""
    q = qualify_root(root)
    return re.sub(_SCHEME_AND_AUTHORITY, "", q)


def relative_path(file_uri: Column, root: str) -> Column:
    """Catalog path of a file Spark read, given its ``_metadata.file_path``.

    Spark reports the file as a percent-encoded URI; '+' is literal there, so
    it is protected before decoding. Scheme and authority are dropped and the
    root's own path is cut off; a file elsewhere gives NULL. Scans evaluate this
    for every line, so it decodes only where it must and matches once.
    """
    encoded = F.contains(file_uri, F.lit("%"))
    decoded = F.when(encoded, F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))).otherwise(file_uri)
    prefix = re.escape(_path_part(root).rstrip("/") + "/")
    below = F.regexp_extract(decoded, f"(?s)^(?:{_SCHEME_AND_AUTHORITY[1:]})?{prefix}(?<below>.*)$", 2)
    return F.nullif(below, F.lit(""))
