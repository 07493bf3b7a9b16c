"""Column expressions against plain Python. The malformed texts are made up for the tests."""

import hashlib
import re
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql.functions import unix_seconds

from tallyport.functions import text, time
from tallyport.functions.records import fingerprint, payload_digest
from tallyport.operators.words import count_words, look_up_words, tokenize
from tallyport.sources.memory import from_lines, from_rows
from tests.rows import bag, make_bag


def apply_to_values(spark, values, column_fn) -> dict:
    return dict(from_lines(spark, values).select("line", column_fn("line")).collect())


def test_word_splitting_matches_python_split(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code <= 0xDFFF]
    line = "x".join([*characters, "\U0001d433"])
    assert apply_to_values(spark, [line], text.words)[line] == line.split()


def test_lines_split_on_lf_or_crlf_only(spark):
    expected = {
        None: None,
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r": ["a\r"],
        "a\rb\r\n\nc\r\r\n": ["a\rb", "", "c\r"],
    }
    assert apply_to_values(spark, expected, text.lines) == expected


def test_parse_timestamp_accepts_only_export_format(spark):
    valid = [
        "2024-12-31T22:05:09-0300",
        "2024-02-29T23:59:59+1800",
        "0001-01-02T00:00:00-0000",
    ]
    invalid = [
        *[
            "",
            "2024-12-31T22:05:09",
            "2024-12-31T22:05:09Z",
            "2024-12-31T22:05:09+00:00",
        ],
        *[
            "2024-12-31T22:05:09.1+0000",
            " 2024-12-31T22:05:09+0000",
            "2024-12-31T22:05:09+0000\n",
        ],
        *[
            "2023-02-29T00:00:00+0000",
            "2024-12-31T24:00:00+0000",
            "2024-12-31T22:05:09+1801",
        ],
    ]
    expected = {
        t: datetime.strptime(t, "%Y-%m-%dT%H:%M:%S%z").timestamp() for t in valid
    }
    parsed = apply_to_values(
        spark,
        valid + invalid,
        lambda column: unix_seconds(time.parse_timestamp(column)),
    )
    assert parsed == expected | dict.fromkeys(invalid)


def parse_timestamp_strict(timestamp_str: str) -> float | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d[+-]\d\d[0-5]\d", timestamp_str, re.ASCII
    ):
        return None
    try:
        parsed = datetime.strptime(timestamp_str, "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None
    return (
        parsed.timestamp() if abs(parsed.utcoffset()) <= timedelta(hours=18) else None
    )


def test_parse_timestamp_matches_python_on_single_character_edits(spark):
    timestamps = [
        "2024-02-29T23:59:59+1800",
        "0001-01-01T00:00:00-0000",
        "1900-02-28T14:50:00-0945",
    ]
    mutations = {
        original[:position] + insertion + original[position + num_deleted :]
        for original in timestamps
        for position in range(len(original) + 1)
        for insertion in ["", *"0123456789+-:.TtZ \n\u0663"]
        for num_deleted in (0, 1)
    }
    parsed = apply_to_values(
        spark, mutations, lambda column: unix_seconds(time.parse_timestamp(column))
    )
    assert parsed == {value: parse_timestamp_strict(value) for value in mutations}


def test_lenient_parsing_accepts_only_unambiguous_timestamps(spark):
    expected = {
        " 2025-01-01 10:00:00.75Z ": "2025-01-01T10:00:00+0000",
        "2025-01-01T10:00:00-03:30": "2025-01-01T13:30:00+0000",
        "2025-01-01T10:00:00": None,
        "1735725600": None,
    }
    assert (
        apply_to_values(
            spark,
            expected,
            lambda c: time.format_timestamp(time.parse_timestamp_lenient(c)),
        )
        == expected
    )


def test_fingerprint_encodes_nulls_and_escapes_separators(spark):
    serialized = {
        ("a|", "b"): r"a\||b",
        ("a", "|b"): r"a|\|b",
        (None, ""): r"\N|",
        (r"\N", ""): r"\\N|",
    }
    df = from_rows(spark, serialized, "x string, y string").withColumn(
        "f", fingerprint(["x", "y"])
    )
    expected = [
        (*pair, hashlib.sha256(line.encode()).hexdigest())
        for pair, line in serialized.items()
    ]
    assert bag(df) == make_bag(*expected)


def test_payload_digest_normalizes_negative_zero_except_in_strings(spark):
    def count_distinct_digests(*payloads):
        df = from_rows(spark, payloads, "weight_kg double, notes string")
        return df.select(payload_digest(df)).distinct().count()

    assert count_distinct_digests((0.0, None), (-0.0, None)) == 1
    assert count_distinct_digests((0.05, None), (-0.05, None)) == 2
    assert (
        count_distinct_digests(
            *(
                (1.0, f"{prefix}:{sign}0.0,")
                for prefix in ("", 'a"')
                for sign in ("", "-")
            )
        )
        == 4
    )


def test_tokenize_works_as_transform_and_preserves_other_columns(spark):
    df = from_rows(spark, [(1, " b a  b"), (2, None), (3, "")], "id int, line string")
    assert bag(df.transform(tokenize)) == make_bag((1, "b"), (1, "a"), (1, "b"))


def test_count_words_preserves_case_and_punctuation(spark):
    lines = ["tick tock", "Tick, tock.", "tick tick"]
    assert dict(count_words(from_lines(spark, lines)).collect()) == Counter(
        " ".join(lines).split()
    )


def test_count_words_accepts_custom_split_and_mapping_udfs(spark):
    counts_df = count_words(
        from_lines(spark, ["ab,AB,x", "Ab,cd", None]),
        split=text.make_splitter_udf(lambda line: line.split(",")),
        mapping=text.make_mapping_udf(
            lambda word: word.lower() if len(word) > 1 else None
        ),
    )
    assert bag(counts_df) == make_bag(("ab", 3, 3), ("cd", 1, 1))


def test_lookup_matches_whole_words_from_in_memory_lines(spark):
    files_df = from_rows(
        spark, [(1, "a a ab"), (2, "a\nA"), (3, None)], "file_id long, body string"
    )
    result_df = look_up_words(from_lines(spark, ["a b", "a"]), files_df)
    assert bag(result_df) == make_bag(("a", 2, 3, 2), ("b", 1, 0, 0))
    assert look_up_words(from_lines(spark, []), files_df).isEmpty()
