from math import inf

import pytest
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_decimal, to_integer
from tests.support import create_df, collect_rows, session_settings

INTEGER_CASES = {
    **dict.fromkeys(["7", " 7 ", "\t7\n", "007", "+7", "7.", "7.9", "0" * 30 + "7"], 7),
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "-",
            "seven",
            "1e3",
            "7 7",
            "7d",
            "0x7",
            "3,5",
            "7.5.1",
            str(2**63),
        ]
    ),
    "-4.7": -4,
    ".5": 0,
    "10000009789.99999999": 10_000_009_789,
    str(2**63 - 1): 2**63 - 1,
    str(-(2**63)): -(2**63),
}

DECIMAL_CASES = {
    **dict.fromkeys(["3.5", " 3.5 ", "+03.50", "35e-1", "3.5d", "3.5F", ".35E1"], 3.5),
    **dict.fromkeys([None, "", "NaN", "nan", "3,5", "4 stars", "0x1p2", "e1"]),
    "4.": 4.0,
    "-1": -1.0,
    "Infinity": inf,
    "-Infinity": -inf,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("convert", "cases"), [(to_integer, INTEGER_CASES), (to_decimal, DECIMAL_CASES)]
)
def test_strings_are_cast_to_number_or_null(spark, convert, cases, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, "text string", zip(cases)).repartition(1)
        assert dict(collect_rows(df.select("text", convert(F.col("text"))))) == cases
