import datetime as dt
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, struct

from opsflow.functions import hl7, numbers, pairs, text, times, urls
from tests.support import evaluate, collect_sorted_rows, table, utc, naive_datetime


def check(spark, function, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases), data_type))) == cases


def test_parse_date_requires_exact_format_and_valid_date(spark):
    invalid = [
        "2023-02-29",
        "2023-9-01",
        "2023-09-01\n",
        " 2023-09-01",
        "0000-01-01",
        "",
        None,
    ]
    cases = {"2024-02-29": dt.date(2024, 2, 29), **dict.fromkeys(invalid)}
    check(spark, times.parse_date, cases)


def test_parse_clock_time_uses_utc_with_optional_seconds(spark):
    invalid = [
        "2023-09-01",
        "2023-09-01 24:00",
        "2023-09-31 10:00",
        "2023-09-01 10:00:60",
    ]
    cases = {
        "2023-09-01 05:54": naive_datetime("2023-09-01 05:54"),
        "2023-09-01 05:54:56": naive_datetime("2023-09-01 05:54:56"),
        **dict.fromkeys(invalid),
    }
    check(spark, times.parse_clock_time, cases)


def test_parse_compact_time(spark):
    cases = {
        "202309010554": naive_datetime("2023-09-01 05:54"),
        "20230901055456": naive_datetime("2023-09-01 05:54:56"),
        **dict.fromkeys(["2023090105545", "202313010554", "20230901"]),
    }
    check(spark, times.parse_compact_time, cases)


def test_iso_to_epoch_ms_drops_fraction_and_ignores_offset_by_default(spark):
    local_midnight = "2018-04-11T00:00:00.987-05:00"
    cases = {
        local_midnight: 1523404800000,
        "2018-04-11": 1523404800000,
        "1969-12-31T23:59:59Z": -1000,
        **dict.fromkeys(["2018-04-11T00:00-05:00", "2018-04-11Z", "2018-02-30", ""]),
    }
    check(spark, times.iso_to_epoch_ms, cases)
    offset_cases = {local_midnight: 1523422800000, "2018-04-11": 1523404800000}
    check(spark, partial(times.iso_to_epoch_ms, honor_offset=True), offset_cases)


def test_local_time_handles_dst_and_out_of_range_years(spark):
    def to_pacific_time(seconds):
        return times.to_local_time(
            times.from_epoch_seconds(seconds), "America/Los_Angeles"
        )

    cases = {
        1605549600: naive_datetime("2020-11-16 10:00"),
        1600000000: naive_datetime("2020-09-13 05:26:40"),
        **dict.fromkeys([times.LAST_SECOND + 1, 2**63 - 1]),
    }
    check(spark, to_pacific_time, cases, "bigint")


def test_elapsed_rounds_down(spark):
    since_noon = partial(times.elapsed, lit(utc("2023-01-01 12:00")))
    cases = {utc("2023-01-01 12:00:01.9"): 1, utc("2023-01-01 11:59:59.9"): -1}
    check(spark, since_noon, cases, "timestamp")


@pytest.mark.parametrize("day", ["2023-9-1", "20230901", "2023-02-30", "soon"])
def test_rejects_malformed_date_arguments(day):
    with pytest.raises(ValueError):
        times.parse_date_argument(day)


def test_parse_money(spark):
    cases = {
        " -1.5 ": Decimal("-1.5"),
        "+.5": Decimal("0.5"),
        "1.3E-9": Decimal("0.0000000013"),
        "0.00000000125": Decimal("0.0000000013"),
        "-0.00000000005": Decimal("-0.0000000001"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        "999999999999999999.9": Decimal("999999999999999999.9"),
        **dict.fromkeys(
            ["1e18", "1e999999999", "n/a", "", "NaN", "1d", "\t1", "1,5", None]
        ),
    }
    check(spark, numbers.parse_money, cases)


def test_ratios_and_means_round_half_away_from_zero(spark):
    df = table(spark, "a bigint, b bigint", [(23, 40), (-1, 8), (1, 0)])
    rounded_df = df.select(numbers.rounded_ratio(col("a"), col("b"), 2))
    assert collect_sorted_rows(rounded_df) == [
        (None,),
        (Decimal("-0.13"),),
        (Decimal("0.58"),),
    ]
    below_half_df = spark.range(100_001).selectExpr("int(id < 50000) AS value")
    assert collect_sorted_rows(
        below_half_df.agg(numbers.rounded_mean(col("value"), 0))
    ) == [(0,)]


def test_split_person_name(spark):
    cases = {
        "O'Neil-Day Jr., Mary-Jo K": ("MaryJoONeilDayJr", "Mary-Jo", "ONeilDayJr"),
        "\tLee,\u00a0Ana\n, PhD": ("AnaLee", "Ana", "Lee"),
        "Lee,": ("Lee", "", "Lee"),
        "No Comma": (None, None, None),
    }

    def to_name_struct(name):
        return struct(
            *(part.alias(key) for key, part in text.split_person_name(name).items())
        )

    check(spark, to_name_struct, cases)


def test_truncates_long_names_at_character_boundaries(spark):
    cases = {"a" * 63: "a" * 63, "a" * 64: "a" * 62, "a" * 61 + "éé": "a" * 61}
    check(spark, text.fit_name, cases)


def test_url_root(spark):
    cases = {
        "HTTPS://User@Host.example:80/a?b": "https://User@Host.example:80",
        "file:///etc": "file://",
        "a+b://x y#z": "a+b://x y",
        **dict.fromkeys([" http://a", "1http://a", "mailto:a@b.example", None]),
    }
    check(spark, urls.url_root, cases)


def test_query_parameter(spark):
    cases = {
        "x?secret=&secret=A%3D&secret=B": "A=",
        "x?a=1?secret=A&secret=B": "B",
        **dict.fromkeys(["x#?secret=A", "x?my_secret=A", "x?secret=%zz", "x&secret=A"]),
    }
    check(spark, lambda url: urls.query_parameter(url, "secret"), cases)


def test_key_value_lookups_handle_duplicate_keys(spark):
    keys = lit(["a", None, "a", "b"])
    values = lit(["1", "2", "3", None])
    lookups = (
        pairs.first_value(keys, values, "a"),
        pairs.last_value(keys, values, "a"),
    )
    missing = pairs.first_value(keys, values, "z")
    actual = (
        spark.range(1).select(*lookups, missing, pairs.to_map(keys, values)).first()
    )
    assert tuple(actual) == ("1", "3", None, {"a": "3", "b": None})


def test_hl7_components_use_last_non_empty_repetition(spark):
    cases = {
        "PID|A^^CITY^OR~B^^^NV": ("CITY", "NV"),
        'PID|^^""^ a&b\\T\\': ('""', " a&b\\T\\"),
        "PID|^^X\nY~~|^^no^no": ("X\nY", None),
        "PID|": (None, None),
        "pid|^^CITY^OR": (None, None),
        "PID": (None, None),
    }
    segments_df = table(spark, "pid string", [(segment,) for segment in cases])
    actual = collect_sorted_rows(
        segments_df.select("pid", *hl7.values(city="PID-1.3", state="PID-1.4"))
    )
    assert {row[0]: row[1:] for row in actual} == cases
