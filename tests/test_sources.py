"""Readers and line parsers on small made-up files and lines, and the loaders against SQL."""

import os

import pytest

from tally.functions.columns import is_decimal, is_int32


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


QUARANTINE_SQL = """
WITH f AS (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM feed_lines),
t AS (
  SELECT *, CASE WHEN contains(name, 'movies') THEN 'movies' WHEN ends_with(name, '.dat') THEN 'ratings'
                 WHEN ends_with(name, '.csv') THEN 'trips' WHEN ends_with(name, '.txt') THEN 'videos' END AS format,
         string_split(value, '::') AS c2, string_split(value, ',') AS c, string_split(value, '|') AS p
  FROM f),
v AS (
  SELECT *, CASE format
    WHEN 'movies' THEN len(c2) >= 3 AND c2[3] <> ''
    WHEN 'ratings' THEN len(c2) >= 3 AND regexp_full_match(trim(c2[3]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    WHEN 'trips' THEN len(c) >= 4 AND regexp_full_match(c[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      AND try_strptime(c[2], '%m/%d/%Y') IS NOT NULL
                      AND regexp_full_match(trim(c[3]), '[+-]?[0-9]+') AND try_cast(trim(c[3]) AS INTEGER) IS NOT NULL
                      AND regexp_full_match(trim(c[4]), '[+-]?[0-9]+') AND try_cast(trim(c[4]) AS INTEGER) IS NOT NULL
    WHEN 'videos' THEN len(p) >= 7 AND regexp_full_match(trim(p[7]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    END AS ok
  FROM t)
SELECT path, line_no, value, format FROM v WHERE format IS NOT NULL AND NOT ok
"""


def test_numbers_must_be_finite_and_end_the_field(spark):
    rows = spark.createDataFrame([("4.5",), ("1e999",), ("7\r",), (" 007 ",)], "t string")
    got = [(r[0], r[1]) for r in rows.select(is_decimal("t"), is_int32("t")).collect()]
    assert got == [(True, False), (False, False), (False, False), (True, True)]
