"""Extract hosts and path sections from URLs or bare host names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?"  # optional scheme and userinfo
    r"(\[[^\]]*\]|[^/?#:]*)[^/?#]*"  # host and port
    r"(?:/([^/?#]*)/)?"  # first path directory
)


def extract_host(url: Column | str) -> Column:
    """Return the lower-case host, or an empty string if the URL is null or has no host."""
    return F.coalesce(
        F.lower(F.trim(F.regexp_extract(url, _URL_PATTERN, 1))), F.lit("")
    )


def extract_section(url: Column | str) -> Column:
    """Return the first path directory (``blog`` in ``example.org/blog/1``), or an empty string."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))
