"""Finding, linking and masking credentials. All of them are made up for the tests."""

import random
import re

import pytest

from tallyport.llm.secrets import (
    CONTEXT_DETECTORS,
    SECRET,
    STRONG_DETECTORS,
    WEAK_DETECTORS,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.rows import bag

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
KEY = "madeUp0Key" * 4
ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
FRAGMENTS = [
    *(
        HEX,
        HEX[1:],
        ACCESS,
        ACCESS[:15],
        KEY,
        "Token = '",
        "API_KEY:",
        "secret=",
        "abcdefg",
        "h",
    ),
    *(
        "user: robin",
        "pwd=abcd",
        "db://example.invalid",
        "\U0001d433é",
        " ",
        " ",
        "\n",
        "\n\n",
    ),
]


def find_high_confidence_spans(text):
    matches = [
        (m, 0)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII)
        if len(m[2]) >= 8
    ]
    matches += [(m, 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    matches += [(m, 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(m.start(), rank, m.end()) for m, rank in matches]


def find_spans_brute_force(text, max_distance):
    detectors, spans = (
        *STRONG_DETECTORS,
        *WEAK_DETECTORS,
        *CONTEXT_DETECTORS,
    ), find_high_confidence_spans(text)
    for rank, detector in enumerate(detectors[3:], 3):
        spans += [
            (m.start(), rank, m.end())
            for m in re.finditer(detector.pattern, text, re.ASCII)
        ]

    def are_linked(a, b):
        (first_start, first_rank, first_end), (second_start, second_rank, _) = sorted(
            [a, b]
        )
        complementary = (detectors[first_rank].role == SECRET) != (
            detectors[second_rank].role == SECRET
        )
        same_paragraph = not re.search("\n *\n", text[first_start:second_start])
        return (
            complementary
            and same_paragraph
            and second_start - first_end <= max_distance
        )

    candidates = [
        (span, any(are_linked(span, other) for other in spans))
        for span in sorted(spans)
    ]
    return [
        (detectors[s[1]].name, s[0], s[2], is_linked)
        for s, is_linked in candidates
        if is_linked or s[1] < 3
    ]


def test_spans_match_brute_force_search(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 40))) for n in range(400)]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), "secrets start kind"
    )
    results = find_secrets(docs, reach=25).collect()
    assert len(results) == 410
    for row in results:
        assert list(map(tuple, row.secrets)) == find_spans_brute_force(
            row.text or "", 25
        )


CASES = {
    "pwd=abcd": "pwd=abcd",
    f"see {KEY}": f"see {KEY}",
    "user: robin at https://example.invalid": "user: robin at https://example.invalid",
    "user: robin\npwd=abcd.": "*\n*",
    "user: robin\n\npwd=abcd": "user: robin\n\npwd=abcd",
    "user: robin\n[other]\npwd=abcd": "user: robin\n[other]\npwd=abcd",
    f"user: robin{' ' * 301}pwd=abcd": f"user: robin{' ' * 301}pwd=abcd",
    f"{KEY} goes with {ACCESS}!": "* goes with *!",
    "use db://robin:hunter@example.invalid/x now": "use * now",
    f'\U0001d433 token = "{HEX}" é {HEX}': '\U0001d433 *" é *',
}


def test_weak_matches_are_masked_only_when_linked(spark):
    masked_df = mask_secrets(create_documents_df(spark, enumerate(CASES)), "*")
    assert [row.text for row in sorted(masked_df.collect())] == list(CASES.values())


def test_masks_thousands_of_secrets_in_one_document(spark):
    docs = create_documents_df(spark, [(1, f"{HEX} " * 5000)])
    assert mask_secrets(docs, "*").first().text == "* " * 5000


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_rows_without_secrets_are_unchanged(spark, rows):
    docs = add_conflicting_columns(create_documents_df(spark, rows), "secrets")
    assert bag(mask_secrets(docs)) == bag(docs)


def test_masking_many_secrets_preserves_surrounding_text(spark):
    segments = [f"\ufeff é \U0001d433 \x00{n % 7} \n" for n in range(40_000)]
    (row,) = mask_secrets(
        create_documents_df(spark, [(1, ("0f" * 16).join(segments))])
    ).collect()
    assert row.text.split("[SECRET]") == segments
