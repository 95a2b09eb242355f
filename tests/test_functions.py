from datetime import date

import pytest
from pyspark.sql.functions import expr

from daywatch.functions import clock, numeric, risk, text
from daywatch.functions.sql import literal

NAN = "double('nan')"
INFINITY = "double('inf')"
NO_NUMBER = "double(NULL)"
NO_TEXT = "string(NULL)"

EXAMPLES = {
    numeric.finite: {
        "1.5D": 1.5,
        "-1D": -1.0,
        NAN: None,
        INFINITY: None,
        f"-{INFINITY}": None,
        NO_NUMBER: None,
    },
    numeric.safe_ratio: {("1", "2"): 0.5, ("0", "0"): 0.0},
    numeric.percentage: {("1", "4"): 25.0, ("0", "0"): None},
    numeric.zscore: {
        ("5D", "5D", "0D"): 0.0,
        ("5D", "5D", NO_NUMBER): None,
        ("7D", "5D", "1.99999D"): 1.0,
    },
    numeric.clip: {
        ("-3D", 0, 100): 0.0,
        ("130D", 0, 100): 100.0,
        (NAN, 0, 100): None,
        (NO_NUMBER, 0, 100): None,
    },
    clock.hour_of: {
        "'00:00:00'": 0,
        "'23:59:59'": 23,
        **dict.fromkeys(
            [
                "'24:00:00'",
                "'9:05:00'",
                "'09:05'",
                "' 09:05:00'",
                r"'09:05:00\n'",
                "''",
                NO_TEXT,
            ]
        ),
    },
    clock.second_of_day: {"'01:02:03'": 3723, "'01:60:00'": None},
    clock.circular_hour_diff: {
        ("23", "1"): 2,
        ("0", "12"): 12,
        ("0.5D", "23.5D"): 1,
        (NO_NUMBER, "3"): None,
    },
    clock.strict_date: {
        "'2024-02-29'": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "'2025-02-29'",
                "'2025-2-3'",
                "'2025-02-03 '",
                "'2025-02-03T00'",
                "'0000-01-01'",
            ]
        ),
    },
    clock.is_weekend: {
        "DATE '2026-04-03'": 0,
        "DATE '2026-04-04'": 1,
        "DATE '2026-04-05'": 1,
        "date(NULL)": None,
    },
    clock.week_start: {
        "DATE '2026-04-05'": date(2026, 3, 30),
        "DATE '2026-04-06'": date(2026, 4, 6),
    },
    clock.utc_date: {
        "TIMESTAMP '2026-04-05 23:30:00-02:00'": date(2026, 4, 6),
        "TIMESTAMP '1969-12-31 23:59:59.5Z'": date(1969, 12, 31),
    },
    risk.risk_level: {
        "39.999": "Low",
        **dict.fromkeys(["40", "70"], "Medium"),
        **dict.fromkeys(["70.001", NO_NUMBER, NAN], "High"),
    },
    risk.report_level: {
        "39.99": "LOW",
        "40": "MEDIUM",
        "70": "MEDIUM",
        "70.01": "HIGH",
    },
    text.has_file: {
        "'a.txt'": True,
        "'none'": True,
        "'None'": False,
        "''": False,
        NO_TEXT: False,
    },
    text.file_extension: {"'a.tar.GZ'": "GZ", "'README'": "README", "'a.'": ""},
    text.initials: {
        "'Ada Quill'": "AQ",
        "'  émile  😀x '": "é😀",
        "' '": "",
        NO_TEXT: None,
    },
    text.shorten: {
        "repeat('😀', 23)": "😀" * 23,
        "repeat('😀', 24)": "😀" * 21 + "..",
        NO_TEXT: None,
    },
    text.title_of: {"'odd_hour_usb'": "Odd Hour Usb"},
    text.contains_any_case: {
        ("'Zoé'", "'É'"): True,
        **dict.fromkeys([("'Zoe'", "'É'"), ("'ab'", "'%'"), (NO_TEXT, "''")], False),
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, configure, function):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    examples = EXAMPLES[function]
    columns = [
        function(*args) if isinstance(args, tuple) else function(args)
        for args in examples
    ]
    assert dict(zip(examples, spark.range(1).select(*columns).first())) == examples


def test_literals_round_trip_exactly(spark):
    values = [0.1 + 0.2, -1e-300, 5e-324, -(2**62), "it's \\ ${spark.app.name}\n", None]
    assert (
        list(spark.range(1).select(*(expr(literal(value)) for value in values)).first())
        == values
    )
