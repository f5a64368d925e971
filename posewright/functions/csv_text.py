"""SQL expressions for parsing CSV files whose schema is not known in advance.

Spark's CSV reader requires one schema for all files and repairs malformed input. These expressions operate
on a string column, so each file can have its own header and malformed files can be detected.

Fields are comma-delimited and records are separated by LF or CRLF. A field that starts with a quote may
contain commas, line breaks and doubled quotes; anywhere else a quote is a literal character.
"""

from __future__ import annotations

import weakref

from pyspark.sql import SparkSession

from posewright.functions.sql import text
from posewright.runtime.shipping import ship_java
from posewright.skeleton import IDENTITY_COLUMNS

FUNCTION_NAME = "posewright_csv_records"
PARSED_RECORD_TYPE = f"struct<{', '.join(f'{name}: string' for name in IDENTITY_COLUMNS)}, features: array<double>>"
PARSED_CSV_SCHEMA = (
    f"header array<string>, records array<{PARSED_RECORD_TYPE}>, well_formed boolean"
)

# Field values that are parsed as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All repetition is possessive, so matching takes linear time and cannot overflow the stack on long input.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf'([^"\r\n]*+|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)'
# Scanning quote to quote is much cheaper than matching each field. A quote that opens a field must be closed.
_BALANCED_QUOTES_PATTERN = rf'\A(?:[^"]++|(?<=[^,\n])"|"{_QUOTED_CONTENT_PATTERN}")*+\z'

_registered = weakref.WeakSet()


def strip_byte_order_mark(content: str) -> str:
    return f"if(startswith({content}, '\\uFEFF'), substr({content}, 2), {content})"


def records(content: str) -> str:
    """Split CSV text into raw records, skipping empty lines. An unclosed quote consumes the rest of the input."""
    return f"array_remove(regexp_extract_all({content}, {text(_RECORD_PATTERN)}), '')"


def first_record(content: str) -> str:
    """Return the first non-empty record, or null if there is none, without scanning the remaining records."""
    return f"nullif(regexp_extract({content}, {text(rf'\A(?:\r?\n)*+{_RECORD_PATTERN}')}), '')"


def first_record_length(content: str) -> str:
    """Return the length of the first record in characters, including its line terminator."""
    return f"length(regexp_extract({content}, {text(_RECORD_PATTERN)}, 0))"


def has_unclosed_quote(content: str) -> str:
    return f"""(contains({content}, '"') AND NOT {content} RLIKE {text(_BALANCED_QUOTES_PATTERN)})"""


def parse_records(spark: SparkSession, raw_records: str) -> str:
    """Parse the output of ``records`` into a ``PARSED_CSV_SCHEMA`` struct, using the first record as the header.

    All non-identity columns go into ``features``. Missing-value markers and omitted trailing fields become null.
    If a record has too many fields or a non-decimal feature value, the input is malformed and yields no records.
    """
    if spark not in _registered:
        parser = ship_java(spark, __package__, "CsvRecords").newInstance()
        parser.configure(",".join(IDENTITY_COLUMNS), ",".join(MISSING_MARKERS))
        result_type = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(
            PARSED_CSV_SCHEMA
        )
        spark._jsparkSession.udf().register(FUNCTION_NAME, parser, result_type)
        _registered.add(spark)
    return f"{FUNCTION_NAME}({raw_records})"
