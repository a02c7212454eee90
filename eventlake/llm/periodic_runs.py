"""Finding and collapsing the loops in which a text says the same words over and over.

Every word of every text goes through ``automaton``, in the task that reads it. Nothing is shuffled,
so no source or group of copies can be hot. A text of n words takes time in proportion to n log n
whatever it holds, and a few hundred bytes a word.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, make_valid_utf8, when
from pyspark.sql.pandas.types import from_arrow_type

from eventlake.functions.evaluation import with_pushdown_barrier
from eventlake.llm.automaton import find_primitive_squares
from eventlake.llm.corpus import with_row_key, restore_columns


class Run(NamedTuple):
    """``length`` words from word ``start`` on, whose smallest period no neighbour continues."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunThreshold:
    """A run has at least so many ``words``, and at least so many ``repeats`` of its period."""

    words: int = 24
    repeats: int = 3

    def __post_init__(self) -> None:
        if self.repeats < 2:
            raise ValueError("A run repeats its period at least twice")


RESULT_TYPE = pa.struct(
    {
        "runs": pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64()))),
        "collapsed": pa.string(),
    }
)


def find_periodic_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """``docs`` with all their ``runs``, by start and then period, and the ``collapsed`` text.

    Words lie between ASCII white space, count from 0 and are compared exactly. Runs may overlap or
    nest. The collapsed text lacks every word that some run has after its first period, and has one
    space between the others. A null or blank text has no runs and collapses to the empty one.

    Every row is judged by its whole text alone, so null ids and repeated rows change nothing. No
    rows give none, and other columns are carried along.
    """

    @arrow_udf(from_arrow_type(RESULT_TYPE))
    def examine(texts: pa.Array) -> pa.Array:
        findings = []
        for text in texts:
            words = text.as_py().split()
            runs = find_runs(words, threshold)
            findings.append((runs, b" ".join(collapse_runs(words, runs))))
        return pa.array(findings, RESULT_TYPE)

    rows = with_row_key(docs).withColumn(
        "data", with_pushdown_barrier(make_valid_utf8("text").cast("binary"))
    )
    # Marked as nondeterministic, it is not run a second time for a filter on its result.
    judged = rows.withColumn("found", examine.asNondeterministic()("data"))
    return restore_columns(judged, docs, runs="found.runs", collapsed="found.collapsed")


def get_strongest_run(runs: Column) -> Column:
    """The first of ``runs`` with the greatest exact length over period; null if there is none."""

    def stronger(best: Column, run: Column) -> Column:
        wins = run["length"] * best["period"] > best["length"] * run["period"]
        return when(wins, run).otherwise(best)

    return aggregate(runs, get(runs, 0), stronger)


def find_runs(
    words: Sequence[Hashable], threshold: RunThreshold = RunThreshold()
) -> list[Run]:
    """A run ends in a square at each of its later words. One of them is extended to the right."""
    runs = []
    for end, period, length in find_primitive_squares(words):
        if length == max(threshold.words, threshold.repeats * period):
            start = end - length
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            runs.append(Run(start, end - start, period))
    return sorted(runs, key=lambda run: (run.start, run.period))


def collapse_runs(words: Sequence[bytes], runs: Sequence[Run]) -> list[bytes]:
    kept, resume = [], 0
    for first, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        kept += words[resume:first]
        resume = max(resume, end)
    return [*kept, *words[resume:]]
