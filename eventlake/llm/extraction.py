"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Pages and wrappers are aligned by the same operation. Each task therefore pre-aggregates its pages
into one wrapper per host, and two more stages merge those, so inference never shuffles the pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    octet_length,
    pandas_udf,
    pmod,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.llm.corpus import carried, restore_columns
from eventlake.llm.main_text import extract_article_text
from eventlake.llm.markup import Text, parse, walk
from eventlake.llm.wrappers import (
    MIN_REPEATS,
    Node,
    align,
    article_fingerprint,
    checksum,
    serialize_wrapper,
    expression,
    loads,
    build_wrapper,
)
from eventlake.operators.joins import skew_safe_lookup
from eventlake.session import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

# Each row holds either a wrapper, or one page's article fingerprint and text node checksums.
INFERENCE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "wrapper": pa.string(),
        "article": pa.int64(),
        "texts": pa.list_(pa.int64()),
    }
)

MIN_TEMPLATE_RATIO = 0.5

HOSTS_IN_MEMORY = 2000
MERGE_FAN_IN = 16
MAX_BROADCAST_BYTES = 16 << 20


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` that matches all its pages, along with its ``expression``.

    ``template`` holds the checksums of texts that occur with at least half of the host's distinct
    articles. Pages whose URL is null or has no host are excluded.
    """
    pages_with_host = _with_host(pages).where("host != ''").select("host", "html")
    parsed_df = materialize(
        pages_with_host.mapInArrow(_parse_pages, from_arrow_schema(INFERENCE_SCHEMA)),
        "page-findings",
    )
    partial_df = parsed_df.select("host", "wrapper").dropna()
    # Salt the first merge so that a host with pages in every partition is spread across tasks.
    salt = pmod(xxhash64("wrapper"), MERGE_FAN_IN)
    for partition_keys in (["host", salt], ["host"]):
        sorted_df = partial_df.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        partial_df = sorted_df.mapInArrow(_merge_wrappers, parsed_df.schema).select(
            "host", "wrapper"
        )

    @pandas_udf("string")
    def to_expression(serialized_wrappers: pd.Series) -> pd.Series:
        return serialized_wrappers.map(lambda wrapper: expression(loads(wrapper)))

    wrappers_df = materialize(
        partial_df.join(_build_templates(parsed_df), "host", "left"), "wrappers"
    )
    return wrappers_df.withColumn("expression", to_expression("wrapper"))


def extract_main_text(pages: DataFrame, site_wrappers: DataFrame) -> DataFrame:
    """Add each page's article text to ``pages`` as the ``text`` column.

    Character references are decoded, whitespace is collapsed, and blocks are joined by one space.
    Null, empty and boilerplate-only pages yield an empty string. If a host has no wrapper, one is
    built from the page itself, and content a wrapper has not seen is treated as variable text.
    Duplicate rows get the same result.

    Pages are processed in full at any length or depth. If two candidates for the article have equal
    weight, the first is chosen. Empty input produces empty output, and other columns pass through.
    """

    @pandas_udf("string")
    def extract(
        htmls: pd.Series, serialized_wrappers: pd.Series, templates: pd.Series
    ) -> pd.Series:
        wrapper_cache = {
            wrapper: loads(wrapper) for wrapper in serialized_wrappers.dropna().unique()
        }
        texts = [
            extract_article_text(
                page,
                wrapper_cache.get(wrapper) or build_wrapper(page),
                set(template.tolist()),
            )
            for page, wrapper, template in zip(
                map(parse, htmls), serialized_wrappers, templates
            )
        ]
        return pd.Series(texts, dtype=object)

    wrappers_df = site_wrappers.select("host", "wrapper", "template")
    size_bytes = (
        wrappers_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    wrappers_df = (
        broadcast(wrappers_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else wrappers_df.hint("merge")
    )
    joined_df = _with_host(pages).join(wrappers_df, "host", "left")
    text = extract("html", "wrapper", coalesce("template", array()))
    return restore_columns(joined_df.withColumn("text", text), pages, text="text")


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(coalesce(col("url"), lit("")), HOST_PATTERN, 1))
    return carried(pages, host=host, html=coalesce(col("html"), lit("")))


def _build_templates(parsed_df: DataFrame) -> DataFrame:
    """Collect the checksums of each host's template texts, using exact counts.

    A host's list is at most twice as long as that of its average article.
    """
    article_counts = parsed_df.groupBy("host").agg(
        count_distinct("article").alias("n_articles")
    )
    occurrences_df = parsed_df.select("host", "article", explode("texts").alias("text"))
    text_counts = occurrences_df.groupBy("host", "text").agg(
        count_distinct("article").alias("n_with")
    )
    repeated_df = skew_safe_lookup(
        text_counts.where(col("n_with") >= MIN_REPEATS), article_counts, "host", "inner"
    )
    frequent_df = repeated_df.where(
        col("n_with") >= MIN_TEMPLATE_RATIO * col("n_articles")
    )
    return frequent_df.groupBy("host").agg(collect_list("text").alias("template"))


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accumulator = _WrapperAccumulator()
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = parse(html.as_py())
            fingerprint = article_fingerprint(page)
            text_checksums = {
                checksum(node) for node in walk(page) if isinstance(node, Text)
            }
            rows.append(
                {"host": host, "article": fingerprint, "texts": list(text_checksums)}
            )
            rows += accumulator.add(host, build_wrapper(page, fingerprint))
        yield pa.RecordBatch.from_pylist(rows, INFERENCE_SCHEMA)
    yield pa.RecordBatch.from_pylist(accumulator.flush(), INFERENCE_SCHEMA)


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accumulator = _WrapperAccumulator()
    for batch in batches:
        for host, wrapper in zip(batch["host"].to_pylist(), batch["wrapper"]):
            if rows := accumulator.add(host, loads(wrapper.as_py())):
                yield pa.RecordBatch.from_pylist(rows, INFERENCE_SCHEMA)
    yield pa.RecordBatch.from_pylist(accumulator.flush(), INFERENCE_SCHEMA)


class _WrapperAccumulator:
    """Per-task buffer of partially merged wrappers, keyed by host."""

    def __init__(self) -> None:
        self._wrappers: dict[str, Node] = {}

    def add(self, host: str, wrapper: Node) -> list[dict]:
        """Merge ``wrapper`` into the host's entry and return any rows flushed to make room.

        If the input is sorted by host, a host is never split across flushes.
        """
        existing = self._wrappers.get(host)
        flushed = (
            self.flush()
            if existing is None and len(self._wrappers) >= HOSTS_IN_MEMORY
            else []
        )
        self._wrappers[host] = wrapper if existing is None else align(existing, wrapper)
        return flushed

    def flush(self) -> list[dict]:
        rows = [
            {"host": host, "wrapper": serialize_wrapper(wrapper)}
            for host, wrapper in self._wrappers.items()
        ]
        self._wrappers = {}
        return rows
