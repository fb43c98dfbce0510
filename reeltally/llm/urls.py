"""Column expressions that extract URL components and tolerate malformed input."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def host_of(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only ASCII letters.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def query_of(url: Column) -> Column:
    """Extract the query string, excluding the leading ``?`` and any ``#`` fragment."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
