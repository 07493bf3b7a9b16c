"""Detect and mask credentials, including multi-part credentials.

Some secrets can be recognised by pattern alone. Others, such as a short password or a username,
are only sensitive next to their counterpart. Every candidate is therefore represented as an
interval, and an interval join links secrets to nearby identifiers and endpoints in the same scope.

Scopes never cross documents, so the join runs as a merge over each row's sorted arrays, without
materializing pairs. It uses only built-in SQL functions and requires no shuffle.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tallyport.functions.columns import with_pushdown_barrier
from tallyport.llm.frames import bind, text_or_empty

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


class Detector(NamedTuple):
    """A detection rule whose candidates are the leftmost non-overlapping matches of ``pattern``.

    A match is dropped unless its ``value_group`` has at least ``shortest`` characters.
    """

    name: str
    role: str
    pattern: str
    value_group: int = 0
    shortest: int = 0


_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/]"

# Always reported, regardless of context.
STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"(?i)({_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        value_group=2,
        shortest=8,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, "[0-9a-f]{32,}"),
)
# Reported only near an identifier or an endpoint.
WEAK_DETECTORS = (
    Detector(
        "weak_assign",
        SECRET,
        rf"(?i)(?<![a-z])(?:(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,7}}(?!{_VALUE_CHAR_PATTERN})"
        rf"|(?:pwd|pass|passphrase|(?:secret|access|account|private)_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}})",
    ),
    Detector(
        "bare_key",
        SECRET,
        rf"(?<!{_BASE64_CHAR_PATTERN})(?={_BASE64_CHAR_PATTERN}{{40}}(?!{_BASE64_CHAR_PATTERN}))"
        rf"(?={_BASE64_CHAR_PATTERN}*[A-Z])(?={_BASE64_CHAR_PATTERN}*[a-z])(?={_BASE64_CHAR_PATTERN}*[0-9+/]){_BASE64_CHAR_PATTERN}{{40}}",
    ),
    Detector("url_login", SECRET, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
)
# Reported only near a secret.
CONTEXT_DETECTORS = (
    Detector(
        "identifier",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user_?(?:name|id)?|login|(?:client|key|app)_?id|account_?(?:name|sid))"
        rf"{_ASSIGNMENT_PATTERN}[A-Za-z0-9@._-]{{3,}}",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})"""
        r"""[^\s"'<>,;]+""",
    ),
)
# A scope ends at a blank line or before a section header in square brackets.
_SCOPE_END_DETECTOR = Detector(
    "scope_end", BOUNDARY, r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]++\])"
)

_ALL_DETECTORS = (
    *STRONG_DETECTORS,
    *WEAK_DETECTORS,
    *CONTEXT_DETECTORS,
    _SCOPE_END_DETECTOR,
)
# Larger than any text length plus any reach.
_SCOPE_DISTANCE = 1 << 32
# The decoder strips one leading byte order mark, so prepend this one to preserve any in the text.
_UTF32_BOM = "\ufeff".encode("utf-32-be")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return bind(values, scan)


def _find_candidates(text: Column, detector: Detector) -> Column:
    """Return one detector's intervals, deriving their offsets from match and gap lengths."""

    def build_interval(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, detector.pattern, detector.value_group)
            if detector.shortest
            else match
        )
        interval = struct(
            (end - length(match)).alias("start"),
            lit(_ALL_DETECTORS.index(detector)).alias("rank"),
            end.alias("end"),
            lit(detector.name).alias("kind"),
            lit(detector.role).alias("role"),
        )
        return when(length(value) >= detector.shortest, interval)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        intervals = zip_with(
            matches, _prefix_scan(lengths, lambda a, b: a + b), build_interval
        )
        return when(size(matches) > 0, F.filter(intervals, isnotnull)).otherwise(
            F.array()
        )

    return bind(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _find_candidates_by_scope(text: Column) -> Column:
    """Return sorted candidates, each with a ``shift`` offset that prevents cross-scope links."""

    def add_context(matches: Column) -> Column:
        context = [
            _find_candidates(text, detector)
            for detector in (*CONTEXT_DETECTORS, _SCOPE_END_DETECTOR)
        ]
        return when(size(matches) > 0, sort_array(concat(matches, *context))).otherwise(
            matches
        )

    def add_scope_offsets(candidates: Column) -> Column:
        boundary_flags = transform(
            candidates, lambda c: (c["role"] == BOUNDARY).cast("long")
        )
        return zip_with(
            candidates,
            _prefix_scan(boundary_flags, lambda a, b: a + b),
            lambda c, scope_id: c.withField("shift", scope_id * _SCOPE_DISTANCE),
        )

    primary_matches = concat(
        *(
            _find_candidates(text, detector)
            for detector in (*STRONG_DETECTORS, *WEAK_DETECTORS)
        )
    )
    candidates = bind(bind(primary_matches, add_context), add_scope_offsets)
    return F.filter(candidates, lambda c: c["role"] != BOUNDARY)


def _interval_join(candidates: Column, roles: list[str], reach: int) -> Column:
    """Flag each sorted candidate that is within ``reach`` of a candidate with one of ``roles``."""

    def get_offsets(side: str) -> Column:
        return transform(
            candidates, lambda c: when(c["role"].isin(roles), c[side] + c["shift"])
        )

    def is_within_reach(gap_before: Column, gap_after: Column) -> Column:
        return coalesce(least(gap_before, gap_after) <= reach, lit(False))

    prev_ends = _prefix_scan(get_offsets("end"), greatest)
    next_starts = reverse(_prefix_scan(reverse(get_offsets("start")), least))
    return zip_with(
        zip_with(candidates, prev_ends, lambda c, end: c["start"] + c["shift"] - end),
        zip_with(
            candidates, next_starts, lambda c, start: start - c["end"] - c["shift"]
        ),
        is_within_reach,
    )


def secret_spans(text: Column, reach: int = 300) -> Column:
    """Return the credential spans in a non-null text, sorted by start and then detector order.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive) and
    ``linked``, which is true if a counterpart in the same scope is within ``reach`` code points.
    """

    def link_candidates(candidates: Column) -> Column:
        nearby = zip_with(
            _interval_join(candidates, [SECRET], reach),
            _interval_join(candidates, [IDENTIFIER, ENDPOINT], reach),
            lambda secret, other: struct(secret.alias("secret"), other.alias("other")),
        )
        return zip_with(candidates, nearby, build_span)

    def build_span(candidate: Column, nearby: Column) -> Column:
        is_linked = when(candidate["role"] == SECRET, nearby["other"]).otherwise(
            nearby["secret"]
        )
        fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*fields, is_linked.alias("linked"))

    strong_kinds = [detector.name for detector in STRONG_DETECTORS]
    spans = bind(_find_candidates_by_scope(text), link_candidates)
    return F.filter(
        spans, lambda span: span["linked"] | span["kind"].isin(strong_kinds)
    )


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Add a ``secrets`` column with the ``secret_spans`` of each full text.

    Null or empty texts have no spans. Spans of different kinds may overlap. Rows are scanned
    independently, so duplicate rows get the same spans.
    """
    return docs.withColumn(
        "secrets", with_pushdown_barrier(secret_spans(text_or_empty(), reach))
    )


def _slice_code_points(utf32: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 bytes by code point offset. Slicing a string would scan it from the start."""
    sliced = utf32.substr(4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_UTF32_BOM), sliced), "UTF-32")


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans in a text with ``mask``. ``spans`` must be sorted and non-empty."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def mask_with_prefix(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = _slice_code_points(utf32, prev_end, span["start"])
            return when(span["start"] >= prev_end, concat(prefix, lit(mask)))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, mask_with_prefix), ""), suffix)

    ends = _prefix_scan(spans["end"], greatest)
    return bind(
        encode(text, "UTF-32"), lambda utf32: bind(ends, partial(replace_spans, utf32))
    )


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", reach: int = 300
) -> DataFrame:
    """Replace each credential span in ``text`` with ``mask``, merging overlapping spans.

    Texts without spans, including nulls, and all other columns are left unchanged.
    """
    text = col("text")

    def apply_mask(spans: Column) -> Column:
        return when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)

    return docs.withColumn(
        "text", bind(secret_spans(text_or_empty(), reach), apply_mask)
    )
