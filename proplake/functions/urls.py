"""URL column functions: the listing key and fields read from the URL path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proplake.functions.values import strict_int


def canonical_url(url: Column) -> Column:
    """Every '/fr/', then every '/nl/', becomes '/en/'; nothing else changes."""
    return F.replace(F.replace(url, F.lit("/fr/"), F.lit("/en/")), F.lit("/nl/"), F.lit("/en/"))


def segments(url: Column) -> Column:
    """The URL split on '/' (trailing empty segments kept)."""
    return F.split(url, "/", -1)


def segment(url: Column, i: int) -> Column:
    """0-based segment ``i`` of the URL, NULL when there are fewer."""
    return F.get(segments(url), i)


def path_fields(url: Column) -> Column:
    """struct(property_subtype, postal_code, city, bad_url) from a site-A URL:
    segments 5, 7 (strict int) and 8; bad_url when the URL has fewer than nine
    segments or segment 7 is not a strict integer."""
    n = F.size(segments(url))
    postal = strict_int(segment(url, 7))
    bad = (n < 9) | postal.isNull()
    return F.struct(
        F.when(~bad, segment(url, 5)).alias("property_subtype"),
        F.when(~bad, postal).alias("postal_code"),
        F.when(~bad, segment(url, 8)).alias("city"),
        bad.alias("bad_url"),
    )


def ends_source(file: Column, suffix_a: str) -> Column:
    """'a' when the log file name ends with ``suffix_a``, else 'b'."""
    return F.when(file.endswith(suffix_a), F.lit("a")).otherwise(F.lit("b"))


def clean_logged_url(url: Column) -> Column:
    """A completed-log line without trailing carriage returns and surrounding
    white space; empty results become NULL."""
    cleaned = F.regexp_replace(F.regexp_replace(url, r"\r+$", ""), r"(?U)^\s+|\s+$", "")
    return F.nullif(cleaned, F.lit(""))


# The same results stated as DuckDB SQL over detail_fetches, for tests.
URL_PATH_FIELDS_SQL = """
WITH u AS (SELECT DISTINCT url, string_split(url, '/') AS s FROM detail_fetches WHERE source = 'a'),
f AS (
  SELECT url, s,
         CASE WHEN len(s) >= 8 AND regexp_full_match(s[8], '\\s*[+-]?[0-9]+\\s*')
              THEN TRY_CAST(trim(s[8]) AS INTEGER) END AS pc
  FROM u
)
SELECT url,
       CASE WHEN len(s) >= 9 AND pc IS NOT NULL THEN s[6] END AS property_subtype,
       CASE WHEN len(s) >= 9 AND pc IS NOT NULL THEN pc END AS postal_code,
       CASE WHEN len(s) >= 9 AND pc IS NOT NULL THEN s[9] END AS city,
       NOT (len(s) >= 9 AND pc IS NOT NULL) AS bad_url
FROM f
"""

LOCALE_VARIANTS_SQL = """
WITH u AS (SELECT DISTINCT url FROM detail_fetches WHERE source = 'a')
SELECT replace(replace(url, '/fr/', '/en/'), '/nl/', '/en/') AS property_id,
       CAST(count(*) AS INTEGER) AS n_variants, list_sort(list(url)) AS urls
FROM u GROUP BY 1 HAVING count(*) >= 2
"""
