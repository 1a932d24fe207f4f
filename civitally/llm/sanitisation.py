"""Redact personal data and the terms that could disclose it (based on Sánchez and Batet).

Every distinct identifier in the corpus is a protected entity ``c`` with the information content
``IC(c) = -log p(c)``. A term ``t`` discloses ``PMI(c, t) = log p(c | t) - log p(c)`` of that, as
estimated from their co-occurrence within a context window. A term that discloses ``IC(c) / alpha``
or more is sanitised wherever it occurs, even where the entity is absent. It is generalised to a
prefix stem if that stem stays below the threshold for every entity, and is removed otherwise.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    log2,
)

from civitally.llm.arrays import (
    to_list_array,
    combine,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    run_totals,
)
from civitally.llm.batches import (
    select_id_and_text,
    apply_text_udf,
    split_batches,
    text_digest,
    row_as_struct,
)
from civitally.llm.blocks import materialize_wide_rows
from civitally.llm.identifiers import PREFILTER_PATTERN, Span, find_identifiers
from civitally.llm.words import ALPHANUMERIC, TokenizedBatch, deduplicate_keys_per_text
from civitally.operators.joins import (
    fits_broadcast,
    join_lookup,
    semi_join,
    salted_join,
)
from civitally.storage.scratch import scratch_folder, scratch_scope

NAME = "name"
GENERALISED = "generalised"
REMOVED = "removed"

_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, text string"
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for protected entities and disclosure thresholds.

    ``alpha`` must be at least 1; higher values allow less disclosure. A term co-occurs with an
    entity if it is within ``context_words`` terms on either side. They must co-occur in at least
    ``min_contexts`` distinct contexts, since a single one gives any rare word a high PMI.
    ``names`` are words or phrases to protect like identifiers, matched case-insensitively.
    """

    alpha: float = 1.05
    context_words: int = 10
    min_contexts: int = 3
    stem_characters: int = 3
    names: tuple[str, ...] = ()

    def __post_init__(self):
        if self.alpha < 1 or not all(self.names):
            raise ValueError("alpha must be at least 1, and no name may be empty")

    @cached_property
    def _name_pattern(self) -> re.Pattern:
        longest_first = sorted(map(re.escape, self.names), key=len, reverse=True)
        return re.compile(rf"(?<!\w)(?:{'|'.join(longest_first)})(?!\w)", re.IGNORECASE)

    def may_mention(self, texts: pa.Array) -> pa.Array:
        """Return a prefilter mask that is false for texts that cannot contain a protected entity."""
        return pc.match_substring_regex(texts, "" if self.names else PREFILTER_PATTERN)

    def mentions(self, text: str) -> list[Span]:
        """Return the identifier spans in a text, followed by the name spans."""
        name_matches = self._name_pattern.finditer(text) if self.names else ()
        return find_identifiers(text) + [
            Span(NAME, *match.span()) for match in name_matches
        ]


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(pc.ascii_lower(texts), ALPHANUMERIC)


def _span_term_ranges(
    words: TokenizedBatch, mentions: list[list[Span]]
) -> tuple[np.ndarray, ...]:
    """Return the text index, start term index and exclusive end term index of every span."""
    text_indices = np.repeat(
        np.arange(len(mentions)), [len(spans) for spans in mentions]
    )
    spans = np.array(
        [span[1:] for text_spans in mentions for span in text_spans], np.int64
    ).reshape(-1, 2)
    starts, ends = (
        words.text_offsets[words.owners] + bounds for bounds in words.character_spans()
    )
    spans += words.text_offsets[text_indices, None]
    return (
        text_indices,
        np.searchsorted(ends, spans[:, 0], "right"),
        np.searchsorted(starts, spans[:, 1]),
    )


def _extract_contexts(policy: SanitisationPolicy, texts: pa.Array) -> pa.RecordBatch:
    """Return one row per text, entity and co-occurring term or stem, with a hash of the context."""
    texts = texts.filter(policy.may_mention(texts))
    strings = texts.to_pylist()
    words = _tokenize(texts)
    mentions = [policy.mentions(text) for text in strings]
    entities = [
        _entity_fingerprint(text, span)
        for text, spans in zip(strings, mentions)
        for span in spans
    ]
    entities = np.array(entities, np.uint64)
    text_indices, span_starts, span_ends = _span_term_ranges(words, mentions)

    starts = np.maximum(span_starts - policy.context_words, words.offsets[text_indices])
    lengths = (
        np.minimum(span_ends + policy.context_words, words.offsets[text_indices + 1])
        - starts
    )
    positions = concat_ranges(starts, lengths)
    is_context = ~coverage_mask(span_starts, span_ends, len(words))[positions]
    context_hashes = run_totals(
        words.hashes[positions] * is_context, lengths_to_offsets(lengths), np.uint64
    )

    positions = positions[is_context]
    mention_ids = np.repeat(np.arange(len(text_indices)), lengths)[is_context]
    terms = np.append(
        words.hashes[positions], words.stem_hashes(policy.stem_characters)[positions]
    )
    mention_ids = np.tile(mention_ids, 2)
    unique_indices = np.unique(
        combine(combine(text_indices, entities)[mention_ids], terms), return_index=True
    )[1]
    columns = (
        entities[mention_ids[unique_indices]],
        terms[unique_indices],
        context_hashes[mention_ids[unique_indices]],
    )
    return pa.record_batch(
        [c.view(np.int64) for c in columns], ["entity", "term", "wording"]
    )


def _entity_fingerprint(text: str, span: Span) -> int:
    """Hash a span's kind and value, ignoring case and digit grouping."""
    value = text[span.start : span.end].lower()
    if span.kind in ("card", "phone"):
        value = "".join(filter(str.isdigit, value))
    return xxhash.xxh3_64_intdigest(f"{span.kind}:{value}".encode())


def _explode_terms(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per distinct term or stem in each document, with the ``digest`` of its text."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _tokenize(batch["text"])
            word_and_stem_hashes = np.column_stack(
                [words.hashes, words.stem_hashes(policy.stem_characters)]
            )
            terms, offsets = deduplicate_keys_per_text(
                word_and_stem_hashes.ravel(), 2 * words.offsets
            )
            digests = [
                hashlib.sha256(text.as_buffer()).digest() for text in batch["text"]
            ]
            term_lists = to_list_array(terms.view(np.int64), offsets)
            yield pa.record_batch({"digest": digests, "terms": term_lists})

    doc_terms = select_id_and_text(docs).mapInArrow(
        extract_terms, "digest binary, terms array<long>"
    )
    return doc_terms.select("digest", explode("terms").alias("term"))


def find_disclosing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the ``term`` and ``entity`` fingerprint pairs that reach the disclosure threshold.

    ``disclosure`` and the entity's ``information`` are in bits. Probabilities are relative document
    frequencies, except that duplicate contexts count once because they add no evidence.
    """

    def extract_partition_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _extract_contexts(policy, batch["text"])

    schema = "entity long, term long, wording long"
    contexts = materialize_wide_rows(
        select_id_and_text(docs).mapInArrow(extract_partition_contexts, schema)
    )
    pairs = contexts.groupBy("entity", "term").agg(
        count("*").alias("with_copies"), count_distinct("wording").alias("together")
    )
    pairs = materialize_wide_rows(pairs.filter(col("together") >= policy.min_contexts))
    entity_counts = semi_join(contexts, pairs.select("entity")).groupBy("entity")
    entity_counts = entity_counts.agg(count_distinct("wording").alias("with_entity"))
    term_counts = semi_join(
        _explode_terms(docs, policy).select("term"), pairs.select("term")
    )
    term_counts = term_counts.groupBy("term").agg(count("*").alias("with_term"))

    information = log2(docs.count() / col("with_entity"))
    p_entity_given_term = expr("together / (with_term - with_copies + together)")
    scored = join_lookup(
        join_lookup(pairs, entity_counts, ["entity"]), term_counts, ["term"]
    ).select(
        "term",
        "entity",
        (information + log2(p_entity_given_term)).alias("disclosure"),
        information.alias("information"),
    )
    reaches_threshold = col("disclosure") >= col("information") / policy.alpha
    return scored.filter(reaches_threshold & (col("information") > 0))


def _sanitise_batch(
    policy: SanitisationPolicy, texts: pa.Array, disclosing_terms: pa.Array
) -> pa.Array:
    """Return the spans and sanitised text for each input; the text is null if there are no spans."""
    spans = [[] for _ in range(len(texts))]
    sanitised = [None] * len(texts)
    for row in np.flatnonzero(
        pc.or_(policy.may_mention(texts), disclosing_terms.is_valid())
    ):
        text = texts[row].as_py()
        spans[row] = policy.mentions(text)
        if disclosing_terms[row].is_valid:
            terms = disclosing_terms[row].values.to_numpy().view(np.uint64)
            spans[row] += _find_term_spans(
                policy, _tokenize(texts[row : row + 1]), terms, spans[row]
            )
        if spans[row]:
            sanitised[row] = _replace_spans(policy, text, spans[row])
    columns = pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)), pa.array(
        sanitised, pa.string()
    )
    return pa.StructArray.from_arrays(columns, ["spans", "text"])


def _find_term_spans(
    policy: SanitisationPolicy,
    words: TokenizedBatch,
    terms: np.ndarray,
    mentions: list[Span],
) -> list[Span]:
    """Find the spans of ``terms`` in a single text, excluding any that overlap ``mentions``."""
    starts, ends = words.character_spans()
    is_match = np.isin(words.hashes, terms) & ~coverage_mask(
        *_span_term_ranges(words, [mentions])[1:], len(words)
    )
    stem_is_safe = ~np.isin(words.stem_hashes(policy.stem_characters), terms)
    stem_is_safe &= ends - starts > policy.stem_characters
    return [
        Span(kind, int(starts[index]), int(ends[index]))
        for kind, kind_mask in ((GENERALISED, stem_is_safe), (REMOVED, ~stem_is_safe))
        for index in np.flatnonzero(is_match & kind_mask)
    ]


def _replace_spans(policy: SanitisationPolicy, text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            stem = text[start : start + policy.stem_characters]
            parts += [
                text[cursor:start],
                f"{stem}…" if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _with_sanitisation_result(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its sanitisation result in ``outcome``."""
    spark = docs.sparkSession
    output_dir = scratch_folder(spark)
    with scratch_scope():
        terms = find_disclosing_terms(docs, policy).select("term")
        doc_terms = semi_join(_explode_terms(docs, policy), terms)
        doc_terms = materialize_wide_rows(
            doc_terms.groupBy("digest").agg(collect_set("term").alias("terms")),
            output_dir,
        )

    rows = docs.select(row_as_struct(), text_digest())
    if fits_broadcast(spark, doc_terms.agg(F.sum(array_size("terms"))).first()[0] or 0):
        rows = rows.join(broadcast(doc_terms), "digest", "left")
    else:
        rows = salted_join(rows, doc_terms, ["digest"], "left")
    result = apply_text_udf(
        lambda texts, terms: _sanitise_batch(policy, texts, terms),
        _RESULT_SCHEMA,
        "terms",
    )
    return rows.select("doc", "doc.text", "terms").select(
        "doc", result.alias("outcome")
    )


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the sanitised ``text`` for each input row.

    Spans have a ``kind``, and a ``start`` and exclusive ``end`` in code points. They are ordered
    by kind (email, ip, card, phone, name, generalised, removed) and then by start. Identifiers of
    different kinds may overlap. Null and empty texts have no spans and are returned unchanged.
    """
    return _with_sanitisation_result(docs, policy).select(
        col("doc.doc_id").cast("long").alias("doc_id"),
        "outcome.spans",
        coalesce("outcome.text", "doc.text").alias("text"),
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact the ``find_personal_data`` spans in ``text``, preserving all rows and columns.

    A generalised term becomes its stem and an ellipsis; any other span becomes its kind in
    brackets, as in ``[EMAIL]``. Overlapping spans are merged and take the kind of the first.
    """
    doc = col("doc").withField("text", coalesce("outcome.text", "doc.text"))
    return (
        _with_sanitisation_result(docs, policy).select(doc.alias("doc")).select("doc.*")
    )
