"""Example-based and property-based tests for column expressions. All secrets are dummy values."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakeseal.functions.descriptors import canonical_descriptor, family, target_label
from lakeseal.functions.key_material import derive_arn_key
from lakeseal.functions.names import folder, is_valid_path
from lakeseal.operators.keys import with_descriptor
from lakeseal.sources.keyrings import decode_keys
from tests.support import model
from tests.support.rows import ARN, tuples

TEXTS = st.lists(st.text('ab_/-."\\ \n\x00\x1f\x7fé 😀', max_size=24), min_size=150)


@pytest.fixture(scope="module")
def table_of(spark):
    def create_df(**columns):
        arrays = {
            name: pa.array(list(values), pa.string())
            for name, values in columns.items()
        }
        return spark.createDataFrame(pa.table(arrays))

    return create_df


def test_target_label_keeps_last_non_empty_token(table_of):
    cases = {
        "kek_en": "next_en",
        "a_b_c": "next_c",
        "x": "next_x",
        "a_b_": "next_b",
        "__": "next_",
    }
    labels_df = table_of(old=cases).select("old", target_label(lit("next"), "old"))
    assert dict(tuples(labels_df)) == cases


def test_descriptor_requires_complete_label_and_version_pair(table_of):
    upper = '"dpKeKLabel":"A","dpKeKVersion":"1"'
    lower = '"dpKekLabel":"a","dpKekVersion":"2"'
    cases = {
        f"{{{upper}}}": ("A", "1"),
        f"{{{lower}}}": ("a", "2"),
        f"{{{lower},{upper}}}": ("A", "1"),
        f'{{{lower},"dpKeKVersion":"1"}}': ("a", "2"),
        ' { "dpKeKVersion" : "", "other": [1], "dpKeKLabel": "\\u00fc" } ': ("ü", ""),
        f'{{{lower},"dpKeKLabel":"A"}}': (None, None),
        f'{{{lower},"dpKeKLabel":null}}': (None, None),
        f"[{{{upper}}}]": (None, None),
        f"{{{upper}": (None, None),
        None: (None, None),
    }
    parsed = tuples(with_descriptor(table_of(key_descriptor=cases)))
    assert {row[0]: row[1:] for row in parsed} == cases


def test_decode_keys_accepts_base64_variants_and_flags_invalid_secrets(table_of):
    key = bytes([0xFB, 0xFF]) + bytes(14)
    cases = {
        "+/8AAAAAAAAAAAAAAAAAAA==": ("OK", key),
        " -_8AAAAAAAAA\r\n\tAAAAAAAAAA": ("OK", key),
        "A" * 32: ("OK", bytes(24)),
        "A" * 43 + "=": ("OK", bytes(32)),
        "A" * 44: ("BAD_LENGTH", None),
        "": ("BAD_LENGTH", None),
        "=" + "A" * 21: ("BAD_BASE64", None),
        "A" * 22 + "\f": ("BAD_BASE64", None),
        None: ("NO_SECRET", None),
    }
    decoded = tuples(decode_keys(table_of(text=cases, secret=cases)))
    assert {row[0]: row[1:] for row in decoded} == cases


def test_arn_key_is_derived_from_last_segment(table_of):
    key = b"00000000111122223333444444444444"
    cases = {
        ARN: key,
        f"{ARN}//": key,
        "é" * 8: "é".encode() * 8,
        "a/short": None,
        None: None,
    }
    assert (
        dict(tuples(table_of(arn=cases).select("arn", derive_arn_key("arn")))) == cases
    )


def test_path_length_limits_are_in_bytes(table_of):
    cases = {
        "é" * 127 + "a": True,
        "é" * 128: False,
        "a/" * 511 + "bc": True,
        "a/" * 512 + "b": False,
        ".../..a/a..": True,
        "a/..": False,
        "a\x7f\x85": True,
        "a\x1f": False,
    }
    paths_df = table_of(object_key=cases).withColumn("bucket", lit("lake"))
    assert dict(tuples(paths_df.select("object_key", is_valid_path()))) == cases


@settings(max_examples=5)
@given(TEXTS)
def test_string_functions_match_python_reference(table_of, texts):
    result_df = table_of(text=texts).select(
        "text",
        family("text"),
        folder("text"),
        folder("text", 2),
        derive_arn_key("text"),
        canonical_descriptor("text", "text"),
    )
    for text, *results in tuples(result_df):
        assert results == [
            model.family(text),
            text[: text.rfind("/") + 1],
            re.match("([^/]*/){0,2}", text).group(),
            model.arn_key(text),
            model.canonical((text, text)),
        ]
