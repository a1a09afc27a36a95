"""Test column functions on hand-picked inputs."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelftalk.collection.runs import read_cutoff
from shelftalk.functions.cells import given, whole_number
from shelftalk.functions.dates import (
    age_on,
    day_first_date,
    iso_date,
    extract_leading_year,
    turkish_date,
    to_utc_date,
)
from shelftalk.functions.payloads import parse_json_object
from shelftalk.functions.text import digest, bigrams, word_set, words
from shelftalk.sites import ALL_SITES, az, resolve_sites, ty

AZ = ALL_SITES["az"]
N11 = ALL_SITES["n11"]
HB = ALL_SITES["hb"]
SENTINEL_DATE = date(1900, 1, 1)

CASES = {
    "turkish date": (
        turkish_date,
        {
            "5 Aralık 2022 tarihinde": date(2022, 12, 5),
            "Türkiye'de 17 Şubat 2021 tarihinde": date(2021, 2, 17),
            "\n 05\u00a0Mart\u00a02020": date(2020, 3, 5),
            **dict.fromkeys(
                [
                    "5 December 2022",
                    "5 aralık 2022",
                    "30 Şubat 2020",
                    "1 5 Mart 2020",
                    "5 Mart 20201",
                ]
            ),
            **dict.fromkeys(
                ["iki söz 5 Mart 2020", "005 Mart 2020", "5 Mart 0000", "NE", "", None]
            ),
        },
    ),
    "day first date": (
        day_first_date,
        {
            **dict.fromkeys(
                ["03.11.2022", "03/11/2022 14:05", "\n 03-11x2022y"], date(2022, 11, 3)
            ),
            **dict.fromkeys(
                ["31.02.2022", "3.11.2022", "03 11 2022", "dün 03.11.2022", "", None]
            ),
        },
    ),
    "iso date": (
        iso_date,
        {
            **dict.fromkeys(
                ["2022-12-22", "2022-12-22T01:30:00+03:00"], date(2022, 12, 22)
            ),
            **dict.fromkeys(
                ["2023-02-29", "2022-1-5", " 2022-12-22", "2022", "0000-01-01", None]
            ),
        },
    ),
    "cutoff": (
        read_cutoff,
        {
            "2022-12-21": date(2022, 12, 21),
            **dict.fromkeys(
                ["", None, "2022-12-21\n", "2022-02-30", "2022-1-001"], SENTINEL_DATE
            ),
        },
    ),
    "whole number": (
        whole_number,
        {
            "0": 0,
            "007": 7,
            **dict.fromkeys(["1234567890", "-1", "1\n", " 1", "٣", "", None]),
        },
    ),
    "given": (
        given,
        {" ": " ", "ne": "ne", "N/A": "N/A", **dict.fromkeys(["", "NE", "n/a", None])},
    ),
    "az stars": (
        AZ.stars,
        {
            "5 üzerinden 4,0 yıldız": 4,
            **dict.fromkeys(["5 üzerinden 4,5 yıldız", "4", None]),
        },
    ),
    "n11 stars": (
        N11.stars,
        {
            "rating r100": 5,
            "rating r20": 1,
            "rating r0": None,
            "rating r90": None,
            "rating": None,
        },
    ),
    "az likes": (
        AZ.likes,
        {
            "Bir kişi faydalı buldu": 1,
            "12 kişi faydalı buldu": 12,
            "1.204 kişi faydalı buldu": 1204,
            **dict.fromkeys(["1.20 kişi faydalı buldu", "12", "NE"]),
        },
    ),
    "az site rating": (
        AZ.site_rating,
        {"5 üzerinden 4,3": Decimal("4.30"), "4.3": None},
    ),
    "hb site rating": (
        HB.site_rating,
        {"4.3": Decimal("4.30"), **dict.fromkeys(["4", "4.35", "4,3"])},
    ),
    "variant label": (
        az.strip_label,
        {"Renk: Beyaz": "Beyaz", "Boyut: 9 kg": " 9 kg", "Renk": "", None: None},
    ),
    "buyer age": (
        lambda birth_date: age_on(
            F.lit(date(2022, 1, 1)), extract_leading_year(birth_date)
        ),
        {"1990-12-31": 32, "1990": 32, **dict.fromkeys(["199", "31.12.1990", None])},
    ),
    "url keys": (
        lambda url: F.array(*ty.extract_url_ids(url)),
        {
            "/a-1-p-12?boutiqueId=61&merchantId=968": ["12", "968"],
            **dict.fromkeys(
                ["/a-p-123", "/a-p-1?boutiqueId=6&merchantId=9&x=1", None], [None, None]
            ),
        },
    ),
    "words": (
        words,
        {"IŞIK, ışık_İyi 2L!": ["işik", "işik", "iyi", "2l"], "😡": [], None: None},
    ),
    "word set": (word_set, {"Ütü B2 - ÜTÜ (a)": "a b2 ütü", "+": ""}),
    "word pairs": (
        lambda text: bigrams(words(text)),
        {"a, b. c": ["a b", "b c"], "a": [], "": []},
    ),
    "json object": (
        lambda text: parse_json_object(text, "a int").isNotNull(),
        {
            **dict.fromkeys(
                [
                    '{"a": 1}',
                    ' {"other": [1]}\n',
                    "{}",
                    '{"a": "one"}',
                    '{"a": [1, {}]}',
                ],
                True,
            ),
            # Synthetic malformed responses.
            **dict.fromkeys(
                [
                    '{"a": 1',
                    '{"a": 1} x',
                    "{}{}",
                    "{},{}",
                    "[{}]",
                    "{'a': 1}",
                    '{"b": NaN}',
                ],
                False,
            ),
            **dict.fromkeys(
                [
                    '{}],"closed":true} junk',
                    '{"a": "one"} x',
                    "{}]}",
                    "null",
                    "1",
                    "",
                    None,
                ],
                False,
            ),
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function(spark, name):
    function, expected = CASES[name]
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == expected


def test_digest_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("a:1", "b"),
        ("-1", None),
        (None, "-1"),
    ]
    digests_df = spark.createDataFrame(pairs, "a string, b string").select(
        digest(F.col("a"), F.col("b"))
    )
    assert digests_df.distinct().count() == len(pairs)


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp")
    assert [row[0] for row in df.select(to_utc_date(F.col("at"))).collect()] == [
        ts.date() for ts in timestamps
    ]


@pytest.mark.parametrize("codes", [["hb", "unknown"], [], "hb"])
def test_resolve_sites_rejects_invalid_codes(codes):
    with pytest.raises(ValueError, match="choose sites"):
        resolve_sites(codes)
