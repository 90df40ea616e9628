"""Reducing raw HTML to plain text.

Comments, ``<script>`` and ``<style>`` elements are removed and tags become
spaces with native regular expressions.  Entity decoding (the full HTML5
named set and numeric references) has no Spark built-in, so it runs in a
vectorised pandas UDF over Arrow batches, together with the Unicode
whitespace squeeze that must follow it.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One pattern, so that whichever begins first counts: "<!--" inside a script opens no comment.
_ACTIVE = r"(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
_TAG = r"<[^>]*>"


def _element(name: str) -> str:
    return rf"(?is)<{name}\b[^>]*>(.*?)</{name}\s*>"


def strip_active(doc: Column) -> Column:
    """HTML without comments, scripts and styles."""
    return F.regexp_replace(doc, _ACTIVE, "")


def first_element(doc: Column, name: str) -> Column:
    """Inner HTML of the first ``name`` element (any case), or null when there is none."""
    pattern = _element(name)
    return F.when(doc.rlike(pattern), F.regexp_extract(doc, pattern, 1))


@F.pandas_udf(T.StringType())
def decode_and_squeeze(s: pd.Series) -> pd.Series:
    """Decode entities, turn each run of whitespace into one space, trim."""
    return s.map(lambda x: None if x is None else " ".join(html.unescape(x).split()))


def html_text(fragment: Column) -> Column:
    """Plain text of an HTML fragment: tags become spaces, entities decoded, spaces squeezed."""
    return decode_and_squeeze(F.regexp_replace(fragment, _TAG, " "))
