"""Test cases for parsing individual field values. The malformed values are synthetic."""

import random
import re

import pytest

from orderhouse.operators import staging
from tests.support import INGESTION_TIMESTAMP, create_raw_df, collect_values

NUMBER_CASES = {
    None: None,
    "": None,
    " \t\N{EM SPACE}\n": None,
    "1,234.50": "1234.50",
    "1,23,456": "123456",
    "-20": "-20",
    "1e3": "1000",
    "1E-2": "0.01",
    "5.": "5",
    ".5": "0.5",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "0.004999999999999999999999999999999999999999999": "0",
    "0" * 60 + "7": "7",
    "0e999999999": "0",
    "1e-999999999": "0",
    "\N{NO-BREAK SPACE}7\n": "7",
    ", 7": "7",
    "9999999999.994": "9999999999.99",
    "9999999999.995": "overflow",
    "10000000000": "overflow",
    "9" * 400: "overflow",
    "1e2147483647": "overflow",
    "1e99999999999": "overflow",
    **dict.fromkeys(
        [",", ".", "-", "$5", "NaN", "inf", "1_000", "1 0", "1e", "1d"], "unparsable"
    ),
    **dict.fromkeys(
        ["\N{ARABIC-INDIC DIGIT THREE}", "\x017", "0x1", "1.2.3"], "unparsable"
    ),
}
DISTANCE_CASES = {
    "  ": None,
    "3km": "3",
    "2.5 KM": "2.5",
    "7": "7",
    "-1km": "-1",
    "km4": "4",
    "<1km": "0.5",
    " <5km": "0.5",
    "km<": "0.5",
    "99999999.995km": "overflow",
    **dict.fromkeys(
        [">5km", "1,200km", "km", "km <1", "3 miles", "3kkmm"], "unparsable"
    ),
}
TIMESTAMP_CASES = {
    "\t": None,
    "11:38 PM, September 10 2024": "2024-09-10 23:38",
    "12:00 AM, September 11 2024": "2024-09-11 00:00",
    "12:00 PM, February 29 2024": "2024-02-29 12:00",
    "3:5 pm, march 1 2024": "2024-03-01 15:05",
    " 3:05\tPM,\N{NO-BREAK SPACE} MAY  01 2024\n": "2024-05-01 15:05",
    "02:30 AM, March 10 2024": "2024-03-10 02:30",
    "1:00 AM, October 10 1582": "1582-10-10 01:00",
    "11:38 PM, Sep 10 2024": "unparsable",
    "11:38 PM, February 29 2023": "unparsable",
    "11:38 PM, May 0 2024": "unparsable",
    "0:38 PM, May 1 2024": "unparsable",
    "13:38 PM, May 1 2024": "unparsable",
    "1:60 PM, May 1 2024": "unparsable",
    "1:00 PM May 1 2024": "unparsable",
    "1:00 PM, May 1 24": "unparsable",
    "1:00 PM, May 1 0000": "unparsable",
    "2024-09-10 23:38:00": "unparsable",
}


def test_add_audit_time_accepts_fixed_timestamp(spark):
    result_df = staging.add_audit_time(
        create_raw_df(spark, {}), "loaded_at", at=INGESTION_TIMESTAMP
    )
    assert collect_values(result_df, "loaded_at") == [INGESTION_TIMESTAMP]
