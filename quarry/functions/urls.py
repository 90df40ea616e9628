"""URL parts as native column expressions.

``host`` is lower-cased with user info and port dropped; ``path`` excludes
query and fragment and is ``/`` when empty.  A url without ``scheme://`` is
relative: it has no host and its path is the part before ``?`` or ``#``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)"
_ABS_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"
_REL_PATH = r"^([^?#]*)"


def is_absolute(url: Column) -> Column:
    return url.rlike(_ABSOLUTE)


def host(url: Column) -> Column:
    h = F.lower(F.regexp_extract(url, _HOST, 1))
    return F.when(is_absolute(url) & (h != ""), h)


def path(url: Column) -> Column:
    p = F.when(is_absolute(url), F.regexp_extract(url, _ABS_PATH, 1)).otherwise(F.regexp_extract(url, _REL_PATH, 1))
    return F.when(url.isNotNull(), F.when(p == "", F.lit("/")).otherwise(p))


def resolve(link: Column, page_host: Column) -> tuple[Column, Column]:
    """(host, path) of a link found on a page: ``/x`` links resolve against the page's host.

    Links of other kinds than these and ``http(s)://`` lead nowhere: their path is null.
    """
    rel = link.startswith("/") & ~link.startswith("//")
    return (F.when(rel, page_host).otherwise(host(link)),
            F.when(rel | link.rlike("(?i)^https?://"), path(link)))


def node_path(p: Column) -> Column:
    """Path as a crawl-graph node: trailing slashes removed."""
    return F.regexp_replace(p, r"/+\z", "")
