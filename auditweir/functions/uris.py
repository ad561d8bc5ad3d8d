"""Query parameter parsing for request URIs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_url_decode,
    when,
)


def query_values(uri: Column, name: str) -> Column:
    """Return all decoded values of the query parameter `name` in order, or an empty array if there are none.

    Spark's `parse_url` returns only the first value, and `url_decode` rejects a whole value for one unescaped
    percent sign. Here blank values are kept, a `%` without two hex digits is preserved, and invalid UTF-8
    bytes become U+FFFD. `name` must be an ASCII word, and also matches when its letters are percent-encoded.
    """
    name_pattern = "".join(
        f"(?:{re.escape(char)}|(?i:%{ord(char):02x}))" for char in name
    )
    query = regexp_extract(
        regexp_replace(uri, r"[\t\r\n]", ""), r"\A[^?#]*+\?([^#]*+)", 1
    )
    values = regexp_extract_all(
        query, lit(rf"(?:\A|&){name_pattern}(?:=([^&]*+))?(?=&|\z)"), 1
    )
    return when(uri.contains("?"), transform(values, _percent_decode)).otherwise(
        array()
    )


def _percent_decode(value: Column) -> Column:
    escaped_value = regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java decodes an encoded surrogate to a single U+FFFD, whereas the Unicode standard gives one per byte.
    return try_url_decode(regexp_replace(escaped_value, "(?i)%ED(?=%[AB])", "%FF"))
