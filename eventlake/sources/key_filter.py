"""Persisted Bloom filters over the keys of an append-only table, to skip lookups for new keys.

Each day has one blocked Bloom filter, in which a key sets a few bits of a single 64-bit word
(Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Words are stored as rows,
so building is an aggregation, probing is a join, and no filter has to fit in one task. Each word
also records the first and last load that set its bits. On a hit, only that load range is scanned.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit, pmod, to_date, xxhash64

from eventlake.sources.schemas import RECORD_KEY
from eventlake.sources.tables import StagedWrite, Table

# With one word per key per day, the false positive rate is about 1 in 10,000. Additional keys only
# cause more loads to be scanned. The word count is fixed by a filter's first write.
FILTER_WORDS_SETTING = "spark.eventlake.filterWords"
DEFAULT_WORDS = 1 << 20
BITS_PER_KEY = 8


class KeyFilter:
    """Bloom filters stored in ``table``, partitioned by ``day`` and published with the loads."""

    def __init__(self, table: Table) -> None:
        self.table = table
        configured_words = int(
            table.spark.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_WORDS))
        )
        self.n_words = table.bookmark("words", configured_words)

    def loads_to_search(
        self, keys: DataFrame, days: Collection[int]
    ) -> dict[int, range]:
        """Return, per day, the range of loads that may contain any of ``keys``.

        ``days`` are the event days of ``keys``.
        """
        if not self.table.exists:
            return {}
        probes = self._placed(keys).withColumnRenamed("bits", "wanted")
        hits = probes.join(self.table.read(days), ["day", "word"]).filter(
            "bits & wanted = wanted"
        )
        load_ranges = hits.groupBy(self.table.layout.number()).agg(
            F.min("first"), F.max("last")
        )
        return {
            day: range(first, last + 1) for day, first, last in load_ranges.collect()
        }

    def draft_addition(self, keys: DataFrame, load_number: int) -> StagedWrite:
        words = self._placed(keys).withColumns(
            {"first": lit(load_number), "last": lit(load_number)}
        )
        if self.table.exists:
            words = words.unionByName(
                self.table.read(self.table.layout.touched_by(words))
            )
        merged = words.groupBy("day", "word").agg(
            bit_or("bits").alias("bits"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        return self.table.draft_replacement((), merged, words=self.n_words)

    def _placed(self, keys: DataFrame) -> DataFrame:
        bit_exprs = [
            f"shiftleft(1L, int(shiftright(draw, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        ]
        return keys.withColumn("draw", xxhash64(*RECORD_KEY, lit("bits"))).select(
            to_date("event_timestamp").alias("day"),
            pmod(xxhash64(*RECORD_KEY), self.n_words).alias("word"),
            expr(" | ".join(bit_exprs)).alias("bits"),
        )
