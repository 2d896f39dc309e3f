"""Redact personally identifiable information (PII) and correlated terms using only DataFrame operations.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Masking an entity
is not enough if a strongly correlated term, such as a rare surname, stays in the text. Following
Sanchez and Batet, "C-sanitized" (2016), a term's *disclosure* score for an entity is their pointwise mutual
information (PMI), normalised by the entity's information content:

    log(P(entity | term) / P(entity)) / -log P(entity)

The score is 0 for a term that is independent of the entity, and approaches 1 for one that only occurs with it.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    log2,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardstar.functions.rows import make_struct
from wardstar.llm.words import text_or_empty
from wardstar.operators.relational import aggregate_for_skew_join
from wardstar.operators.skew import with_group_aggregates
from wardstar.sources.files import materialize

TERM_KIND = "term"

_LETTER = r"\p{L}\p{M}"
_TERM = f"[{_LETTER}]++"
_SPANS_TYPE = (
    "array<struct<kind:string,start:int,end:int,value:string,replacement:string>>"
)


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds and smoothing for redacting terms that disclose an entity.

    A term co-occurs with an entity if both appear anywhere in the same document. `unseen_documents` is a
    pseudocount added to each term's document frequency, so one co-occurrence is weaker evidence than several.
    A term is generalised to its initial if its disclosure score is at least `generalise_from`, and removed
    if the score is at least `remove_from`.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    unseen_documents: float = 1.0


@dataclass(frozen=True)
class EntityType:
    """A PII entity type: its regex, validator, normaliser (`identity`) and required substring (`needs`)."""

    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]
    needs: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


# The lookbehinds and possessive quantifiers do not affect which strings match. They keep matching linear in
# the text length and prevent stack overflows on long runs of letters or digits.
ENTITY_TYPES = {
    "email": EntityType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
        needs="@",
    ),
    "ip": EntityType(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip, lambda value: value
    ),
    "card": EntityType(r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    "phone": EntityType(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        _extract_digits,
        needs="+",
    ),
}


def find_entity_spans(text: Column) -> Column:
    """Return the entity spans in a non-null text, ordered by kind and then by start offset.

    A span has a `kind`, a `start` and an exclusive `end` in code points, the `value` and its `replacement`.
    Matches of the same kind are leftmost and non-overlapping. Invalid matches are dropped without retrying.
    """

    def find_spans_of_kind(kind: str, entity: EntityType) -> Column:
        spans = _find_pattern_spans(
            text,
            entity.pattern,
            kind,
            lambda value: when(entity.is_valid(value), f"[{kind.upper()}]"),
        )
        return when(text.contains(entity.needs), spans).otherwise(_empty_spans())

    return concat(
        *(find_spans_of_kind(kind, entity) for kind, entity in ENTITY_TYPES.items())
    )


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact each (`doc_id`, `text`) row and return `doc_id`, `spans` and `sanitised_text`.

    `spans` lists the entities, followed by every occurrence outside them of a term that discloses one of the
    document's own entities. Documents without entities are unchanged, and null text is treated as empty.
    `doc_id` is not used as a key, so it may be null or duplicated. Overlapping spans are merged and use
    the replacement of the span that starts first.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # Use a generator rather than a projection so that filter pushdown does not recompute the spans.
    with_spans = texts.select(
        "*", explode(array(find_entity_spans(col("text")))).alias("spans")
    )
    pii_docs = with_spans.where(size("spans") > 0).withColumn(
        "row", monotonically_increasing_id()
    )
    pii_docs = materialize(pii_docs, "entity-holders")

    disclosing_terms = find_disclosing_terms(texts, pii_docs, config)
    generalised = concat(upper(left("term", lit(1))), lit("."))
    replacement = when(col("disclosure") >= config.remove_from, "[REMOVED]").otherwise(
        generalised
    )
    entries = collect_list(struct("term", replacement))
    replacements = disclosing_terms.groupBy("row").agg(
        map_from_entries(entries).alias("replacements")
    )

    term_spans = _find_pattern_spans(
        col("text"),
        _TERM,
        TERM_KIND,
        lambda value: try_element_at("replacements", lower(value)),
    )
    term_spans = F.filter(
        term_spans, lambda term: ~exists("spans", lambda entity: _covers(entity, term))
    )
    spans = when(isnull("replacements"), col("spans")).otherwise(
        concat("spans", term_spans)
    )
    annotated = pii_docs.join(replacements, "row", "left").select(
        "doc_id", "text", spans.alias("spans")
    )
    redacted = annotated.select(
        "doc_id",
        "spans",
        replace_spans(col("text"), col("spans")).alias("sanitised_text"),
    )
    return redacted.union(
        with_spans.where(size("spans") == 0).select("doc_id", "spans", "text")
    )


def find_disclosing_terms(
    texts: DataFrame, pii_docs: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return each (`row`, `term`) whose maximum `disclosure` over the row's entities reaches the threshold.

    Document frequencies are computed over all `texts`. `pii_docs` contains the rows that have entities, with
    a unique `row` ID, `text` and `spans`.
    """
    information_content = log(texts.count() / col("with_entity"))

    def disclosure_score(joint_count: Column) -> Column:
        return 1 + try_divide(
            log(joint_count / (col("with_term") + config.unseen_documents)),
            information_content,
        )

    # Entities that occur in the same set of rows have equal scores, so a long address list deduplicates to one entity.
    row_set_hash = bit_xor(xxhash64("row")).alias("rows")
    entities = materialize(_explode_entities(pii_docs), "held-entities")
    entities = with_group_aggregates(
        entities, "entity", "row", count("*").alias("with_entity"), row_set_hash
    )
    entities = entities.drop("entity").distinct()

    # The smaller document frequency is an upper bound on the joint count, which prunes most pairs before aggregation.
    term = explode(_distinct_terms(col("text"))).alias("term")
    candidates = (
        pii_docs.select("row", term)
        .join(
            aggregate_for_skew_join(
                texts.select(term), ["term"], count("*").alias("with_term")
            ),
            "term",
        )
        .join(entities, "row")
        .where(
            disclosure_score(least("with_term", "with_entity"))
            >= config.generalise_from
        )
    )
    candidates = materialize(candidates, "meetings")
    pairs = aggregate_for_skew_join(
        candidates,
        ["rows", "term", "with_entity", "with_term"],
        disclosure_score(count("*")).alias("disclosure"),
    )
    risky_pairs = pairs.where(col("disclosure") >= config.generalise_from).select(
        "rows", "term", "disclosure"
    )
    return aggregate_for_skew_join(
        candidates.join(risky_pairs, ["rows", "term"]),
        ["row", "term"],
        F.max("disclosure").alias("disclosure"),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Return the text with each span substituted by its replacement."""

    def rewrite(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            return when(
                prev_end <= span["start"],
                concat(
                    _slice_utf32(encoded, prev_end, span["start"]), span["replacement"]
                ),
            )

        remainder = _slice_utf32(encoded, zeroifnull(array_max(max_ends)), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), remainder)

    def to_sortable_struct(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("start", "end", "replacement"))
        )

    def apply_spans(encoded: Column, sorted_spans: Column) -> Column:
        return _let(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: rewrite(encoded, sorted_spans, max_ends),
        )

    spans_by_start = sort_array(transform(spans, to_sortable_struct))
    return _let(
        _encode_utf32(text),
        lambda encoded: _let(
            spans_by_start, lambda sorted_spans: apply_spans(encoded, sorted_spans)
        ),
    )


def _find_pattern_spans(
    text: Column, pattern: str, kind: str, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Return spans for matches with a non-null replacement. Offsets are cumulative sums of match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = get(matches, index)
            return make_struct(
                kind=kind,
                start=end - length(value),
                end=end,
                value=value,
                replacement=replacement_fn(value),
            )

        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        spans = F.filter(
            transform(ends, build_span), lambda span: span["replacement"].isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(_empty_spans())

    return _let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def _covers(span: Column, other: Column) -> Column:
    return (span["start"] <= other["start"]) & (other["end"] <= span["end"])


def _entity_id(span: Column) -> Column:
    normalised_values = (
        when(span["kind"] == kind, entity.identity(span["value"]))
        for kind, entity in ENTITY_TYPES.items()
    )
    return concat(span["kind"], lit(":"), coalesce(*normalised_values))


def _explode_entities(pii_docs: DataFrame) -> DataFrame:
    return pii_docs.select(
        "row", explode(array_distinct(transform("spans", _entity_id))).alias("entity")
    )


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers in O(log n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, index: combine(value, zeroifnull(get(acc, index - offset))),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return _let(values, scan)


def _encode_utf32(text: Column) -> Column:
    """Encode the text as fixed-width UTF-32 so that slicing does not scan the preceding characters."""
    return encode(text, "UTF-32")


def _slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    byte_order_mark = lit(b"\x00\x00\xfe\xff")
    return decode(
        concat(byte_order_mark, substring(encoded, 4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )
