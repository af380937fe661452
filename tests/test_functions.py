"""Id rules, kickoff parsing, season labels, stat text and rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchframe.functions.ids import loose_id, strict_id
from matchframe.functions.kickoff import parse_kickoff, season_key, season_of
from matchframe.functions.rounding import mean2, round2_ratio
from matchframe.functions.stats import stat_text
from matchframe.sources import landed
from matchframe.sources.schemas import STAT


def test_strict_id_accepts_only_whole_digits(spark):
    rows = [(" 47 ",), ("47",), ("47.0",), ("3.7",), ("x",), (None,), ("-3",), ("",)]
    df = spark.createDataFrame(rows, "t string").select(strict_id(F.col("t")).alias("v"))
    assert [r.v for r in df.collect()] == [47, 47, None, None, None, None, None, None]


def test_loose_id_truncates_numbers_and_trims_text(spark):
    bodies = ['{"v": 47}', '{"v": " 47 "}', '{"v": 47.9}', '{"v": "3.7"}', '{"v": "x"}', '{"v": null}', '{}', '{"v": true}']
    df = spark.createDataFrame([(b,) for b in bodies], "b string").select(
        loose_id(F.from_json("b", "struct<v: variant>")["v"]).alias("v"))
    assert [r.v for r in df.collect()] == [47, 47, 47, None, None, None, None, None]


def test_kickoff_forms(spark):
    texts = [
        "2024-09-01T15:30:00.123Z", "2024-09-01T15:30:00Z", "2024-09-01T15:30:00", "2024-09-01",
        "2024-09-01T15:30:00+01:00", "2024-02-30T10:00:00", "01.09.2024 15:30", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_kickoff(F.col("t")).alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[:4] == [
        dt.datetime(2024, 9, 1, 15, 30, 0, 123000), dt.datetime(2024, 9, 1, 15, 30),
        dt.datetime(2024, 9, 1, 15, 30), dt.datetime(2024, 9, 1),
    ]
    assert got[4:] == [None, None, None, None]


def test_season_of_august_rule_and_as_of(spark):
    rows = [(dt.datetime(2024, 8, 1),), (dt.datetime(2024, 7, 31, 23, 59),), (None,)]
    as_of = F.lit(dt.datetime(2025, 3, 1)).cast("timestamp")
    df = spark.createDataFrame(rows, "ts timestamp").select(season_of(F.col("ts"), as_of).alias("s"))
    assert [r.s for r in df.collect()] == ["2024-2025", "2023-2024", "2024-2025"]


def test_season_key_empty_when_a_part_is_missing(spark):
    df = spark.createDataFrame([(47, "2024-2025"), (None, "2024"), (47, None)], "l bigint, s string")
    assert [r.k for r in df.select(season_key(F.col("l"), F.col("s")).alias("k")).collect()] == ["47_2024-2025", "", ""]


def test_stat_text(spark):
    stats = [
        '{"type": "fractionWithPercentage", "value": 45, "total": 52}',
        '{"type": "fractionWithPercentage", "value": 45, "total": 0}',
        '{"type": "distanceWithPercentage", "value": null, "total": 3}',
        '{"type": "boolean", "value": "false"}',
        '{"type": "boolean", "value": 0}',
        '{"type": "boolean", "value": null}',
        '{"type": "double", "value": 7.25}',
        '{"type": "integer", "value": "12"}',
    ]
    df = spark.createDataFrame([(s,) for s in stats], "s string").select(stat_text(F.from_json("s", STAT)).alias("t"))
    assert [r.t for r in df.collect()] == ["45/52 (86.5%)", "45/N/A", None, "true", "false", "false", "7.25", "12"]


def test_stat_numbers_keep_their_text(spark):
    stats = {
        '{"type": "double", "value": 48.10}': "48.10",
        '{"value" : 1e2 , "type": "double"}': "1e2",
        '{"type": "double", "value": 8.0}': "8.0",
        '{"type": "double", "value": -2.50E-1}': "-2.50E-1",
        '{"type": "double", "value": 7.25}': "7.25",
        '{"type": "integer", "value": 12345678901234567890}': "12345678901234567890",
        '{"type": "double", "value": "48.10"}': "48.10",
        '{"type": "fractionWithPercentage", "value": 4.50, "total": 9.0}': "4.50/9.0 (50.0%)",
        '{"type": "boolean", "value": 0.0}': "false",
        # A text that looks like a stat stays as it is.
        '{"type": "text", "value": "\\"value\\": 1.0, "}': '"value": 1.0, ',
    }
    parsed = stat_text(F.from_json(landed.with_number_texts(F.col("s")), STAT))
    df = spark.createDataFrame([(s,) for s in stats], "s string").select(parsed.alias("t"))
    assert [r.t for r in df.collect()] == list(stats.values())


def test_quoted_numbers_leave_texts_alone(spark):
    rows = {
        '{"id": 48.10, "n": [1e2, -3,4], "t": "a 1, \\" 2", "b": true}': '{"id": "48.10", "n": ["1e2", "-3","4"], "t": "a 1, \\" 2", "b": true}',
        '{"id": "7"}': '{"id": "7"}',
        "": "",
        '{"long": "' + "x 1 " * 50_000 + '", "id": 5}': '{"long": "' + "x 1 " * 50_000 + '", "id": "5"}',
        "[" + "null, " * 50_000 + "5]": "[" + "null, " * 50_000 + '"5"]',
    }
    df = spark.createDataFrame([(s,) for s in rows], "s string").select(landed.quote_numbers(F.col("s")).alias("t"))
    assert [r.t for r in df.collect()] == list(rows.values())


def test_mean2_is_half_even_on_the_exact_value(spark):
    # 6.125 and 6.135 are exact ties at the third decimal; half-even keeps the even digit.
    df = spark.createDataFrame([(1, 6.125), (2, 6.135), (3, None)], "g int, r double")
    got = {r.g: r.m for r in df.groupBy("g").agg(mean2(F.col("r")).alias("m")).collect()}
    assert got == {1: 6.12, 2: 6.14, 3: None}


def test_round2_ratio_per_90(spark):
    df = spark.createDataFrame([(1, 0), (3, 270), (1, 200)], "g bigint, m bigint")
    got = [r.v for r in df.select(round2_ratio(F.col("g"), F.greatest("m", F.lit(1)), 90).alias("v")).collect()]
    assert got == [90.0, 1.0, 0.45]
