"""Information-theoretic sanitisation of personal data (Sánchez and Batet, "C-sanitized", 2016).

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the
corpus. Masking them is not enough if a name or place that always co-occurs with one can
re-identify it. An entity c has information content IC(c) = -log p(c), of which a term t discloses
the pointwise mutual information PMI(c; t) = log p(c | t) / p(c). Both are estimated from the full
texts that mention the entity. A term that discloses too much is generalised to its prefix wherever
it occurs, or redacted if the prefix still discloses too much.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    bit_xor,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from eventlake.llm.corpus import (
    ROW_KEY,
    with_row_key,
    restore_columns,
    apply_bloom_filter,
)
from eventlake.llm.expressions import bind_once, running, cumulative_sums
from eventlake.operators.joins import skew_safe_lookup, null_safe_join
from eventlake.session import materialize, union_all

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
MIN_TERM_LENGTH = 3
GENERALISED_PREFIX_LENGTH = 2

# Split texts into passages at word boundaries, so computing a term's offset takes constant time.
PASSAGE_PATTERN = r"(?s).{1,512}+\p{L}*+"


@dataclass(frozen=True)
class PiiType:
    """A PII detector. Texts not matching ``hint`` are skipped; ``entity`` is null if invalid."""

    name: str
    hint: str
    pattern: str
    entity: Callable[[Column], Column]


def _extract_digits(match: Column, min_digits: int, max_digits: int) -> Column:
    digits = regexp_replace(match, "[^0-9]", "")
    return when(length(digits).between(min_digits, max_digits), digits)


def _parse_ip_address(match: Column) -> Column:
    return when(
        forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255), match
    )


def _parse_card_number(match: Column) -> Column:
    digits = _extract_digits(match, 12, 19)
    return when(call_function("luhn_check", digits), digits)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long
# runs of letters or digits.
PII_TYPES = (
    PiiType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lower,
    ),
    PiiType("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _parse_ip_address),
    PiiType("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _parse_card_number),
    PiiType(
        "phone",
        "[+]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: _extract_digits(match, 9, 15),
    ),
)


def sanitise(
    docs: DataFrame, disclosure_threshold: float = 0.9, noise_threshold: int = 2
) -> DataFrame:
    """Return ``docs`` with sanitised ``text`` and the ``spans`` that were replaced.

    Each span has a ``start`` and ``end`` in code points of the original text, a ``kind`` and a
    ``replacement``. Spans are sorted by start, then in ``PII_TYPES`` order. Spans of different
    kinds may overlap, in which case the first one's replacement is used for its whole range. Null
    text has no spans and stays null. Duplicate rows get the same result. See ``disclosing_terms``
    for ``disclosure_threshold`` and ``noise_threshold``.

    Texts are never truncated, empty input gives empty output, and other columns are preserved.
    """
    rows = with_row_key(docs, has_text=col("text").isNotNull())
    risky_terms = materialize(
        disclosing_terms(docs, disclosure_threshold, noise_threshold),
        "disclosing-terms",
    )
    occurrences = apply_bloom_filter(_explode_terms(rows), risky_terms, [TERM_KIND])
    preceding_words = array_join(F.slice("words", 1, col("index")), "")
    start = col("offset") + col("index") + length(preceding_words)
    occurrences = occurrences.withColumns(
        {"start": start, "end": start + length("word")}
    )
    occurrences = occurrences.select(*ROW_KEY, TERM_KIND, "start", "end")
    span = _build_span(
        col("start"), len(PII_TYPES), col("end"), TERM_KIND, col("replacement")
    )
    term_spans = (
        occurrences.join(risky_terms, TERM_KIND)
        .groupBy(ROW_KEY)
        .agg(collect_set(span).alias("term_spans"))
    )

    def build_mask_span(mention: Column) -> Column:
        replacement = concat(lit("["), upper(mention["kind"]), lit("]"))
        return _build_span(
            mention["start"],
            mention["rank"],
            mention["end"],
            mention["kind"],
            replacement,
        )

    rows = rows.withColumn(
        "entity_spans", transform(_find_mentions(col("text")), build_mask_span)
    )
    rows = null_safe_join(rows, term_spans, ROW_KEY, "left")
    all_spans = array_sort(concat("entity_spans", coalesce("term_spans", array())))
    rows = rows.withColumn("spans", bind_once(all_spans, _drop_covered_terms))
    text = when(size("spans") == 0, col("text")).otherwise(
        bind_once(col("spans"), _replace_spans)
    )
    spans = transform("spans", lambda span: span.dropFields("rank"))
    return restore_columns(rows, docs, text=when(col("has_text"), text), spans=spans)


def disclosing_terms(
    docs: DataFrame, disclosure_threshold: float = 0.9, noise_threshold: int = 2
) -> DataFrame:
    """Return each ``term`` whose PMI / IC for some entity is at least ``disclosure_threshold``.

    Terms are lower-cased runs of three or more letters, and are returned with their
    ``replacement``. A term co-occurs with an entity if it appears anywhere in a text that mentions
    the entity. Because every text has rare words, up to ``noise_threshold`` co-occurrences are
    ignored as noise. The exception is a name (a term never written in lower case) that occurs
    nowhere else. An entity mentioned in every text has no information content to disclose.
    """
    rows = with_row_key(docs)
    form_counts = materialize(_count_forms(rows), "term-counts")
    n_terms = (form_counts.agg(F.sum("uses")).first()[0] or 0) / 2

    entity_key = ["kind", "entity"]
    mentions = rows.select("text_hash", inline(_find_mentions(col("text"))))
    mentions = materialize(
        mentions.select(*entity_key, "text_hash").distinct(), "mentions"
    )
    # Entities mentioned in the same set of texts have identical counts, so evaluate them once as a
    # group, keyed by ``circle``.
    entity_groups = mentions.groupBy(entity_key).agg(
        bit_xor("text_hash").alias("circle")
    )
    group_texts = (
        skew_safe_lookup(mentions, entity_groups, entity_key, "inner")
        .select("circle", "text_hash")
        .distinct()
    )
    counts_by_text = _count_forms(
        apply_bloom_filter(rows, mentions, ["text_hash"]), "text_hash"
    ).drop("is_name")
    pairs = count_co_occurrences(group_texts, materialize(counts_by_text, "text-terms"))
    pairs = skew_safe_lookup(
        pairs.filter(col("around") < n_terms), form_counts, "form", "inner"
    )

    joint_count = col("together")
    total_count = col("uses")
    is_significant = (joint_count > noise_threshold) | (
        col("is_name") & (joint_count == total_count)
    )
    # PMI(c; t) >= threshold * IC(c) is equivalent to p(c | t) >= p(c) ** (1 - threshold).
    min_probability = F.pow(col("around") / max(n_terms, 1), 1 - disclosure_threshold)
    risky_forms = (
        pairs.filter(is_significant & (joint_count / total_count >= min_probability))
        .select("form")
        .distinct()
    )
    risky_forms = materialize(risky_forms, "risky-forms")

    is_generalised = col("form").endswith("*")
    terms = risky_forms.filter(~is_generalised).select(col("form").alias(TERM_KIND))
    terms = terms.withColumn("form", _with_generalised_form(col(TERM_KIND))[1])
    flagged = skew_safe_lookup(
        terms,
        risky_forms.filter(is_generalised).withColumn("is_risky", lit(True)),
        "form",
    )
    replacement = when(col("is_risky"), REDACTION_PLACEHOLDER).otherwise(col("form"))
    return flagged.select(TERM_KIND, replacement.alias("replacement"))


def count_co_occurrences(
    group_texts: DataFrame, counts_by_text: DataFrame
) -> DataFrame:
    """Count the co-occurrences of each ``form`` with entity groups.

    ``together`` is the form's count in a group's texts, and ``around`` is their total term count.

    A text such as a directory belongs to many groups, and joining its terms to each would be
    quadratic. A group is therefore joined only to the terms outside its largest text, and those
    are then looked up in the largest text. A term found only in that text discloses the most about
    the text's smallest group, so it is paired with that group alone.
    """
    text_lengths = counts_by_text.groupBy("text_hash").agg(
        (F.sum("uses") / 2).alias("length")
    )
    groups = (
        skew_safe_lookup(group_texts, text_lengths, "text_hash", "inner")
        .groupBy("circle")
        .agg(
            F.sum("length").alias("around"),
            F.max(struct("length", "text_hash"))["text_hash"].alias("text_hash"),
        )
    )
    groups = materialize(groups, "circles")
    other_texts = group_texts.join(groups, ["circle", "text_hash"], "left_anti")
    group_counts = counts_by_text.join(other_texts, "text_hash").groupBy(
        "circle", "form"
    )
    group_counts = group_counts.agg(F.sum("uses").alias("in_others")).join(
        groups, "circle"
    )
    group_counts = group_counts.join(counts_by_text, ["text_hash", "form"], "left")
    smallest_groups = groups.groupBy("text_hash").agg(F.min("around").alias("around"))
    largest_text_counts = skew_safe_lookup(
        counts_by_text, smallest_groups, "text_hash", "inner"
    )
    combined = union_all([group_counts, largest_text_counts]).fillna(
        0, ["uses", "in_others"]
    )
    return combined.select(
        "form", "around", (col("uses") + col("in_others")).alias("together")
    )


def _count_forms(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``uses`` per ``form``. Each occurrence counts twice: as a term and as its prefix."""
    is_name = bool_and(col("word") != col(TERM_KIND)).alias("is_name")
    counts = (
        _explode_terms(rows)
        .groupBy(*group_cols, TERM_KIND)
        .agg(count("*").alias("uses"), is_name)
    )
    forms = counts.withColumn(
        "form", explode(_with_generalised_form(col(TERM_KIND)))
    ).groupBy(*group_cols, "form")
    return forms.agg(F.sum("uses").alias("uses"), bool_and("is_name").alias("is_name"))


def _with_generalised_form(term: Column) -> Column:
    return array(term, concat(substring(term, 1, GENERALISED_PREFIX_LENGTH), lit("*")))


def _explode_terms(rows: DataFrame) -> DataFrame:
    """Return one row per term occurrence: ``words[index]`` of the passage at ``offset``."""

    def with_offsets(passages: Column) -> Column:
        offsets = F.slice(
            cumulative_sums(transform(passages, length)), 1, size(passages)
        )
        return arrays_zip(passages.alias("passage"), offsets.alias("offset"))

    passages = bind_once(
        regexp_extract_all("text", lit(PASSAGE_PATTERN), 0), with_offsets
    )
    passage_rows = rows.select(*ROW_KEY, inline(passages).alias("passage", "offset"))
    tokenized = passage_rows.select(
        *ROW_KEY, "offset", split("passage", r"\P{L}").alias("words")
    )
    words = tokenized.select("*", posexplode("words").alias("index", "word"))
    return words.filter(length("word") >= MIN_TERM_LENGTH).withColumn(
        TERM_KIND, lower("word")
    )


def _find_mentions(text: Column) -> Column:
    """Return the valid matches of all PII types, each with its offsets and normalised entity."""
    return concat(
        *[
            _find_mentions_of_type(text, pii_type, rank)
            for rank, pii_type in enumerate(PII_TYPES)
        ]
    )


def _find_mentions_of_type(text: Column, pii_type: PiiType, rank: int) -> Column:
    def build_valid_mentions(matches: Column, offsets: Column) -> Column:
        def build_mention(match: Column, i: Column) -> Column:
            return struct(
                (offsets[i + 1] - length(match)).alias("start"),
                offsets[i + 1].alias("end"),
                lit(rank).alias("rank"),
                lit(pii_type.name).alias("kind"),
                pii_type.entity(match).alias("entity"),
            )

        return F.filter(
            transform(matches, build_mention),
            lambda mention: mention["entity"].isNotNull(),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return bind_once(
            cumulative_sums(lengths),
            lambda offsets: build_valid_mentions(matches, offsets),
        )

    def to_mentions(matches: Column) -> Column:
        mentions = bind_once(
            split(text, pii_type.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, mentions)

    matches = regexp_extract_all(text, lit(pii_type.pattern), 0)
    return coalesce(
        when(text.rlike(pii_type.hint), bind_once(matches, to_mentions)), array()
    )


def _build_span(
    start: Column,
    rank: Column | int,
    end: Column,
    kind: Column | str,
    replacement: Column,
) -> Column:
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return running(spans["end"], greatest)


def _drop_covered_terms(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != TERM_KIND) | (span["end"] > max_ends[i]),
        )

    return bind_once(_running_max_ends(spans), filter_spans)


def _replace_spans(spans: Column) -> Column:
    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, start + 1, greatest(end - start, lit(0))), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span["start"]), span["replacement"]
            )
            return when(span["end"] > max_ends[i], segment)

        tail = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    text_chars = split("text", "")
    return bind_once(
        text_chars,
        lambda chars: bind_once(
            _running_max_ends(spans), lambda ends: rebuild_text(chars, ends)
        ),
    )
