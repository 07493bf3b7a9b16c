"""Extract articles from web pages using per-host wrapper induction.

Wrappers (page templates) are inferred by aggregation: each task aligns the pages in its partition
into one partial wrapper per host, and these are merged in two further stages. Inference shuffles no
pages and uses all of them, however large the host. A second pass applies the wrappers to the pages.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from tallyport.llm import wrappers
from tallyport.llm.frames import join_lookup, temp_column_name
from tallyport.llm.main_text import extract_main_text
from tallyport.llm.wrappers import Node
from tallyport.sources.scratch import materialize

# Maximum number of wrappers a task builds in memory at once.
MAX_OPEN_WRAPPERS = 500
# Number of salt buckets, which caps how many tasks merge one host's partial wrappers.
MERGE_SALTS = 256

_PRUNE_INTERVAL_PAGES = 16
_WRAPPER_SCHEMA = "host string, pages long, wrapper string"
_WRAPPER_ARROW_TYPE = pa.struct(
    {"host": "string", "pages": "int64", "wrapper": "string"}
)


def _url_host() -> Column:
    """Return the lowercased host of ``url``, or an empty string if it has none."""
    host = regexp_extract(
        "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))


def _iter_rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Yield the named columns as row tuples, converting from Arrow in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(batch[name][start : start + 256].to_pylist() for name in names)
            )


def _to_record_batches(
    host_wrappers: Iterable[tuple[str, Node]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (host, root.seen, wrappers.dumps(wrappers.prune(root)))
        for host, root in host_wrappers
    )
    for chunk in batched(rows, MAX_OPEN_WRAPPERS):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _WRAPPER_ARROW_TYPE))


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host_wrappers: dict[str, Node] = {}
    for host, html in _iter_rows(batches, "host", "html"):
        page_wrapper = wrappers.wrapper_of(html)
        if host not in host_wrappers:
            if len(host_wrappers) == MAX_OPEN_WRAPPERS:
                yield from _to_record_batches(host_wrappers.items())
                host_wrappers.clear()
            host_wrappers[host] = page_wrapper
        elif (
            wrappers.unify(host_wrappers[host], page_wrapper).seen
            % _PRUNE_INTERVAL_PAGES
            == 0
        ):
            wrappers.prune(host_wrappers[host])
    yield from _to_record_batches(host_wrappers.items())


def _align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_wrappers(rows: Iterator[tuple[str, str]]) -> Node:
        partial_wrappers = (wrappers.loads(wrapper) for _, wrapper in rows)
        return reduce(
            lambda left, right: wrappers.prune(wrappers.unify(left, right)),
            partial_wrappers,
        )

    rows_by_host = groupby(_iter_rows(batches, "host", "wrapper"), itemgetter(0))
    yield from _to_record_batches(
        (host, merge_wrappers(rows)) for host, rows in rows_by_host
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a wrapper for each host with more than one page.

    The input has ``url`` and ``html`` columns; rows without a host or HTML are skipped. The result
    has ``host``, ``pages`` (the page count) and ``wrapper`` columns.
    """
    valid_pages = pages.select(_url_host().alias("host"), "html").filter(
        "host != '' and html != ''"
    )
    host_wrappers = valid_pages.mapInArrow(_align_pages, _WRAPPER_SCHEMA)
    salt = pmod(xxhash64("wrapper"), lit(MERGE_SALTS))
    for partition_keys in (["host", salt], ["host"]):
        sorted_wrappers = host_wrappers.repartition(
            *partition_keys
        ).sortWithinPartitions("host", "wrapper")
        host_wrappers = sorted_wrappers.mapInArrow(_align_wrappers, _WRAPPER_SCHEMA)
    return host_wrappers.filter("pages > 1")


def extract_articles(
    pages: DataFrame, stored_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's article as plain-text blocks joined by blank lines.

    Wrappers are inferred from ``pages`` unless provided. If the host has no wrapper or ``url`` is
    null, extraction falls back to markup and text-length heuristics. Null or empty HTML and pages
    without an article yield an empty string. Pages are never truncated by length or nesting depth.
    Duplicate pages each keep their article. Ties between candidates resolve to the first.
    """
    if stored_wrappers is None:
        stored_wrappers = materialize(infer_wrappers(pages))

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(MAX_OPEN_WRAPPERS)(wrappers.loads)
        rows = _iter_rows(
            [pa.record_batch({"html": html, "wrapper": wrapper})], "html", "wrapper"
        )
        texts = [
            extract_main_text(page or "", serialized and load_wrapper(serialized))
            for page, serialized in rows
        ]
        return pa.array(texts, pa.string())

    host_col = temp_column_name()
    wrapper_col = temp_column_name()
    lookup = stored_wrappers.select(
        col("host").alias(host_col), col("wrapper").alias(wrapper_col)
    )
    joined = join_lookup(pages.withColumn(host_col, _url_host()), lookup, host_col)
    return joined.withColumn("text", extract_text_udf("html", wrapper_col)).drop(
        host_col, wrapper_col
    )
