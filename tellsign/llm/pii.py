"""Sanitising personal data, together with the terms that would give it away.

Masking an address is of little use if its owner's rare name stays beside it. Following Sánchez and
Batet (2016), the corpus itself says how much a term ``t`` tells about a protected entity ``c``.
The entity holds ``-log p(c)`` bits of information, of which the term discloses
``log(p(c, t) / (p(c) p(t)))``. All probabilities are shares of all documents, and ``p(c, t)`` is
that of documents with both, however far apart. What stands inside an identifier is not a term.

The entities are the identifiers of :mod:`tellsign.llm.identifiers`, which are always masked. Where
a term shares a document with one and discloses too much of it, the term is generalised throughout
that document, or removed if its generalisation also discloses too much. Documents without an
identifier stay as they are and are never shuffled. Only built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import holds
from tellsign.llm.identifiers import find_identifiers
from tellsign.llm.rows import text_or_empty, unpack_rows, pack_rows
from tellsign.llm.spans import find_matches, let, rewrite
from tellsign.operators.joins import lookup_join
from tellsign.operators.tables import apply_to_subset, record, union_all
from tellsign.sources.scratch import materialize

GENERALISED = "generalised"
REMOVED = "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Arrays are searched from end to end, so a text's exposed terms are dealt into so many.
_TERM_BUCKETS = 256
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def initial(term: Column) -> Column:
    """A term's first character, which stands for all terms that start with it."""
    return F.concat(F.substring(term, 1, 1), F.lit("…"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term tells too much, and what becomes of it.

    Attributes:
        max_share: The share of an entity's information that a term may disclose.
        min_texts: In how many different texts a pair must occur to count. At 1 a rare name goes
            even if it is mentioned once; more spares the rare words that are there by chance.
        generalise: From a lower-case term to something vaguer that is not itself a term.
    """

    max_share: float = 0.7
    min_texts: int = 1
    generalise: Callable[[Column], Column] = initial


def sanitise(
    docs: DataFrame,
    *,
    text_col: str = "text",
    policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Every row with ``spans`` and the ``sanitised`` text, in place of any columns so named.

    A span has ``start`` and ``end`` in code points, its ``kind`` and its ``replacement``. Those of
    identifiers come first, and may overlap; generalised and then removed terms follow. A null text
    counts as empty, and texts of any length are read whole. Repeated rows each count and each come
    back, equal texts get equal results, and no rows give no rows.
    """
    holders = _texts_with_identifiers(docs, text_col)
    held = _terms_with_doc_frequency(docs, text_col, holders, policy)
    exposed = _find_disclosing_terms(holders, held, docs.count(), policy)
    findings = materialize(_build_redaction_spans(holders, exposed, policy))
    text = F.col("text")

    def with_findings(rows: DataFrame) -> DataFrame:
        keyed = materialize(rows.withColumn("key", _key(text)))
        return lookup_join(keyed, findings, ["key"])

    rows = apply_to_subset(
        pack_rows(docs, text=text_or_empty(text_col)),
        F.size(find_identifiers(text)) > 0,
        with_findings,
        lambda clean: clean.withColumn("spans", F.array().cast(_SPANS_SCHEMA)),
    )
    sanitised = rewrite(text, F.col("spans"), lambda span, _: span["replacement"])
    return unpack_rows(rows.withColumn("sanitised", sanitised), "spans", "sanitised")


def disclosure_risks(
    docs: DataFrame,
    *,
    text_col: str = "text",
    policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """``entity``, ``term`` and ``disclosed_share`` of each pair, for choosing a threshold.

    Every entity is paired with every term of its texts, so a long directory gives many rows.
    The share is null for an entity that is in every document, and so holds no information.
    """
    holders = _texts_with_identifiers(docs, text_col)
    mentioned = lookup_join(
        _explode_entities(holders),
        materialize(_aggregate_entities(holders)),
        ["entity"],
        "inner",
    )
    pairs = _terms_with_doc_frequency(docs, text_col, holders, policy).join(
        mentioned, "key"
    )
    return _compute_disclosure_risks(pairs, docs.count(), policy)


def _key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _mask_mentions(text: Column, mentions: Column) -> Column:
    return rewrite(text, mentions, lambda _, length: F.repeat(F.lit(" "), length))


def _texts_with_identifiers(docs: DataFrame, text_col: str) -> DataFrame:
    """Each distinct text with identifiers, stored with its ``copies`` and with them blanked out."""
    text = F.col("text")
    holding = docs.select(text_or_empty(text_col).alias("text")).filter(
        F.size(find_identifiers(text)) > 0
    )
    distinct = holding.groupBy("text").agg(F.count("*").alias("copies"))
    blanked = _mask_mentions(text, F.col("mentions"))
    return materialize(
        distinct.withColumn("mentions", find_identifiers(text)).select(
            _key(text).alias("key"),
            F.octet_length(text).alias("size"),
            "copies",
            "mentions",
            blanked.alias("blanked"),
        )
    )


def _extract_terms(text: Column, policy: DisclosurePolicy) -> Column:
    """The distinct terms of a text and their generalisations, which are measured alike."""

    def with_vaguer(terms: Column) -> Column:
        return F.concat(terms, F.array_distinct(F.transform(terms, policy.generalise)))

    found = F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    return let(F.array_distinct(found), with_vaguer)


def _explode_entities(holders: DataFrame) -> DataFrame:
    entity = F.explode(F.array_distinct("mentions.entity")).alias("entity")
    return holders.select("key", "size", "copies", entity)


def _aggregate_entities(holders: DataFrame) -> DataFrame:
    """Each ``entity``, the documents ``with_entity``, the ``longest`` and their ``digest``."""
    quarters = [
        F.conv(F.hex(F.substring("key", at, 8)), 16, 10) for at in range(1, 32, 8)
    ]
    digest = F.array(*[F.sum(quarter.cast("decimal(28, 0)")) for quarter in quarters])
    return (
        _explode_entities(holders)
        .groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.max(F.struct("size", "key"))["key"].alias("longest"),
            digest.alias("digest"),
        )
    )


def _deduplicate_entities(entities: DataFrame) -> DataFrame:
    """One of all entities that are in just the same texts, as the same terms disclose them.

    This spares a directory the pairing of each of its addresses with each of its names.
    """
    alike = entities.groupBy("digest", "with_entity", "longest")
    return alike.agg(F.min("entity").alias("entity")).drop("digest")


def _terms_with_doc_frequency(
    docs: DataFrame, text_col: str, holders: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """The ``key`` of each holder beside each ``term`` of it, and the documents ``with_term``."""
    text = text_or_empty(text_col)
    blanked = let(
        find_identifiers(text), lambda mentions: _mask_mentions(text, mentions)
    )
    terms = materialize(
        docs.select(F.explode(_extract_terms(blanked, policy)).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    held = holders.select(
        "key", F.explode(_extract_terms(F.col("blanked"), policy)).alias("term")
    )
    return lookup_join(materialize(held), terms, ["term"], "inner")


def _find_disclosing_terms(
    holders: DataFrame, held: DataFrame, total: int, policy: DisclosurePolicy
) -> DataFrame:
    """``key`` and ``term`` wherever a term of a text tells too much of one of its entities.

    No entity is paired with the terms of its longest text, so a directory does not cost its entries
    squared. A pair that shares another text is found there, and then looked up in the longest. Of
    the pairs that share just one text, that with its rarest entity tells the most.
    """
    entities = materialize(_deduplicate_entities(_aggregate_entities(holders)))
    mentioned = materialize(
        lookup_join(
            _explode_entities(holders).drop("size"), entities, ["entity"], "inner"
        )
    )
    rarest = mentioned.groupBy("key", "copies").agg(
        F.min("with_entity").alias("with_entity")
    )
    with_rarest = held.join(materialize(rarest), "key")
    suspects = materialize(with_rarest.filter(_may_disclose(total, policy)))
    terms = suspects.drop("with_entity")
    elsewhere = mentioned.filter(F.col("key") != F.col("longest")).drop("copies")
    pairs = lookup_join(terms, elsewhere, ["key"], "inner")
    pairs = materialize(pairs.filter(_may_disclose(total, policy)))
    wanted = pairs.select(
        "entity", "with_entity", "term", F.col("longest").alias("key")
    ).distinct()
    pairs = union_all([pairs, materialize(wanted.join(terms, ["key", "term"]))])
    too_telling = _compute_disclosure_risks(pairs, total, policy).filter(
        F.col("disclosed_share") > policy.max_share
    )
    shared = lookup_join(
        pairs, materialize(too_telling), ["entity", "term"], "left_semi"
    )
    alone = suspects.filter(_share(F.col("copies"), total) > policy.max_share)
    return union_all([shared, alone] if policy.min_texts <= 1 else [shared]).select(
        "key", "term"
    )


def _may_disclose(total: int, policy: DisclosurePolicy) -> Column:
    """Whether a term would tell too much if it were in every document of the entity.

    No term that does tell too much fails this. One document of slack absorbs any rounding.
    """
    with_entity = F.col("with_entity")
    return (
        F.col("with_term")
        < with_entity * (total / with_entity) ** (1 - policy.max_share) + 1
    )


def _compute_disclosure_risks(
    pairs: DataFrame, total: int, policy: DisclosurePolicy
) -> DataFrame:
    counted = (
        pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
    )
    share = _share(F.col("together"), total)
    return counted.select("entity", "term", share.alias("disclosed_share"))


def _share(together: Column, total: int) -> Column:
    left_open = F.log2(F.col("with_term") / together)
    return 1 - F.try_divide(left_open, F.log2(total / F.col("with_entity")))


def _build_redaction_spans(
    holders: DataFrame, exposed: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """``key`` and all ``spans`` of each holder, given the terms that are ``exposed`` in it."""

    def bucket(term: Column) -> Column:
        return F.hash(term).bitwiseAND(_TERM_BUCKETS - 1)

    def is_exposed(term: Column) -> Column:
        return holds(F.array_contains(F.try_element_at("exposed", bucket(term)), term))

    def edit(match: Column) -> Column:
        vaguer = policy.generalise(F.lower(match["value"]))
        removal = record(kind=REMOVED, at=match, new="")
        return F.when(is_exposed(vaguer), removal).otherwise(
            record(kind=GENERALISED, at=match, new=vaguer)
        )

    def mask(mention: Column) -> Column:
        return span(
            mention, mention["kind"], F.format_string("[%s]", F.upper(mention["kind"]))
        )

    def span(at: Column, kind: Column, new: Column) -> Column:
        return record(start=at["start"], end=at["end"], kind=kind, replacement=new)

    by_text = (
        exposed.groupBy("key", bucket(F.col("term")).alias("bucket"))
        .agg(F.collect_set("term").alias("terms"))
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "terms"))).alias(
                "exposed"
            )
        )
    )
    terms = find_matches(F.col("blanked"), _TERM_PATTERN)
    telling = F.filter(terms, lambda match: is_exposed(F.lower(match["value"])))
    by_kind = F.sort_array(F.transform(telling, edit))
    edits = F.transform(by_kind, lambda one: span(one["at"], one["kind"], one["new"]))
    added = F.when(F.col("exposed").isNotNull(), edits).otherwise(F.array())
    spans = F.concat(F.transform("mentions", mask), added)
    return holders.join(by_text, "key", "left").select("key", spans.alias("spans"))
