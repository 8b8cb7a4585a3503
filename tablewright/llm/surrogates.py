"""Pseudonymize personal data (PII) with realistic surrogates, using only native Spark expressions.

Email addresses, IPv4 addresses, card, phone and social security numbers, secrets and person names
are detected with the patterns in :mod:`~tablewright.llm.entities`. A name must appear once with a
title or a listed given name; its individual words are then matched throughout the document.

*Coreference:* mentions that differ only in case or separators resolve to one entity, which has one
surrogate across the corpus. *Consistency:* a surrogate preserves its entity's kind, script and
gender, and each mention's case and separators. *Uniqueness:* no two entities share a surrogate, and
no generated one matches a real entity in the corpus. Listed given names are permuted by category.

Surrogates are derived with keyed HMAC-SHA256. Anyone with the key can test guesses of the original
values, and the key is embedded in the query plan, so treat event logs as equally sensitive.

Texts are searched in full regardless of length. Texts without mentions, including null and empty
ones, pass through unchanged and without a shuffle. Each input row produces exactly one output row,
regardless of its id or any duplicates.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.llm import entities
from tablewright.llm.documents import materialize_with_row_ids
from tablewright.operators.skew import lookup_join
from tablewright.sqltext import quote_columns

MAX_ATTEMPTS = 40
# From this attempt on, each retry adds a character so a small value space cannot be exhausted.
WIDENING_ATTEMPT = 6

_ENTITY_KEY = ["kind", "value"]
_NUMERIC_KINDS = ("ssn", "card", "phone")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add or overwrite the ``entities`` column.

    ``entities`` lists each surrogate's ``kind``, and its zero-based ``start`` and ``length`` in the
    new text. It contains no original values. All other columns are preserved.
    """
    if not key:
        raise ValueError("surrogates need a key")
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("text", "entities")
    ]
    df = docs.select(
        F.struct(*quote_columns(passthrough_cols)).alias("rest"),
        F.col("text").cast("string"),
    )
    pii_pattern = _with_word_boundaries(
        f"{entities.STRUCTURED_PII_PATTERN}|{entities.PERSON_PATTERN}"
    )
    has_pii = F.coalesce("text", F.lit("")).rlike(pii_pattern)

    pii_df = materialize_with_row_ids(_split_at_mentions(df.filter(has_pii)))
    mentions_df = materialize(_explode_mentions(pii_df))
    surrogates_df = assign_surrogates(mentions_df.select(_ENTITY_KEY), key)
    rewritten_df = _rewrite_texts(
        pii_df, lookup_join(mentions_df, surrogates_df, _ENTITY_KEY)
    )
    unchanged_df = df.filter(~has_pii).withColumn("entities", F.array())
    return rewritten_df.union(unchanged_df).select("rest.*", "text", "entities")


def assign_surrogates(entities_df: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and canonical ``value``.

    Each attempt generates a candidate per unassigned entity. The few that collide with a real
    value, an assigned surrogate, or the candidate of a smaller value are retried.
    """
    distinct_df = materialize(entities_df.distinct())
    mapped_name = F.when(
        F.col("kind") == "name", F.try_element_at(_build_name_mapping(key), "value")
    )
    assigned_df = distinct_df.withColumn("surrogate", mapped_name).filter(
        "surrogate IS NOT NULL"
    )
    pending_df = distinct_df.filter(mapped_name.isNull())
    for attempt in range(MAX_ATTEMPTS):
        reserved_df = distinct_df.selectExpr("kind", "value AS surrogate").union(
            assigned_df.drop("value")
        )
        candidates = _propose_surrogates(pending_df, key, attempt).groupBy(
            "kind", "surrogate"
        )
        accepted_df = candidates.agg(F.min("value").alias("value")).join(
            reserved_df, reserved_df.columns, "anti"
        )
        accepted_df = materialize(accepted_df)
        assigned_df = assigned_df.unionByName(accepted_df)
        pending_df = materialize(pending_df.join(accepted_df, _ENTITY_KEY, "anti"))
        if pending_df.isEmpty():
            return assigned_df
    raise RuntimeError(
        f"{pending_df.count()} entities found no free surrogate in their format"
    )


def _with_word_boundaries(pattern: str) -> str:
    return f"{entities.WORD_START}(?:{pattern}){entities.WORD_END}"


def _split_at_mentions(df: DataFrame) -> DataFrame:
    """Split each text into its ``mentions`` and the ``gaps`` before, between and after them."""
    person_matches = F.regexp_extract_all(
        "text", F.lit(_with_word_boundaries(entities.PERSON_PATTERN)), 0
    )
    words = F.regexp_extract_all(F.array_join(person_matches, " "), F.lit(r"\p{L}+"), 0)
    names = F.array_except(words, F.lit(entities.TITLES))
    alternation = F.concat_ws(
        "|",
        F.lit(entities.STRUCTURED_PII_PATTERN),
        "names",
        F.transform("names", F.upper),
    )
    pattern = F.concat(
        F.lit(f"{entities.WORD_START}(?:"), alternation, F.lit(f"){entities.WORD_END}")
    )
    return (
        df.withColumn("names", names)
        .withColumn("pattern", pattern)
        .select(
            "rest",
            F.regexp_extract_all("text", F.col("pattern"), 0).alias("mentions"),
            F.split("text", F.col("pattern")).alias("gaps"),
        )
    )


def _explode_mentions(pii_df: DataFrame) -> DataFrame:
    """Return one row per mention, with its entity key and the length of the preceding ``gap``."""
    mention = F.col("mention")
    patterns = entities.PII_PATTERNS | {"name": r"\p{L}+", "secret": ".*"}
    kind = F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{regex})$"), kind)
            for kind, regex in patterns.items()
        )
    )
    canonical_value = (
        F.when(F.col("kind") == "secret", mention)
        .when(
            F.col("kind").isin(*_NUMERIC_KINDS),
            F.regexp_replace(mention, rf"{entities.COUNTRY_CODE}|\D", ""),
        )
        .otherwise(F.lower(mention))
    )
    struct_sql = "(at AS place, text AS mention, length(gaps[at]) AS gap)"
    exploded_df = pii_df.selectExpr(
        "row", f"inline(transform(mentions, (text, at) -> {struct_sql}))"
    )
    return exploded_df.withColumn("kind", kind).withColumn("value", canonical_value)


def _rewrite_texts(pii_df: DataFrame, mentions_df: DataFrame) -> DataFrame:
    formatted_df = mentions_df.select(
        "row", "place", "kind", "gap", _format_like_mention().alias("shown")
    )
    length = F.length("shown").cast("long")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row").orderBy("place"))
    spans_df = formatted_df.withColumns({"start": end - length, "length": length})
    edit = F.struct("place", "shown", F.struct("kind", "start", "length").alias("span"))
    edits_df = spans_df.groupBy("row").agg(
        F.array_sort(F.collect_list(edit)).alias("edits")
    )

    joined_df = pii_df.join(edits_df, "row", "left").withColumn(
        "edits", F.coalesce("edits", F.array())
    )
    parts = F.zip_with(
        "gaps", "edits.shown", lambda gap, surrogate: F.concat_ws("", gap, surrogate)
    )
    return joined_df.select(
        "rest",
        F.array_join(parts, "").alias("text"),
        F.col("edits.span").alias("entities"),
    )


def _format_like_mention() -> Column:
    """Format the surrogate to match its mention's country code and separators, or its case."""
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    separators = F.split(F.regexp_replace(mention, entities.COUNTRY_CODE, ""), r"\d")
    digits = F.zip_with(
        separators, F.split(surrogate, ""), lambda a, b: F.concat_ws("", a, b)
    )
    number = F.concat(
        F.regexp_extract(mention, entities.COUNTRY_CODE, 0), F.array_join(digits, "")
    )

    def match_case(char: Column, original: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(char)).otherwise(char)

    word = F.array_join(
        F.zip_with(F.split(surrogate, ""), F.split(mention, ""), match_case), ""
    )
    return (
        F.when(F.col("kind").isin(*_NUMERIC_KINDS), number)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(word)
    )


def _propose_surrogates(pending_df: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate a candidate ``surrogate`` per entity, based on its value's prefix and suffix."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")

    def extract_affix(patterns: dict[str, str]) -> Column:
        matches = (
            F.when(kind == kind_name, F.regexp_extract(value, regex, 0))
            for kind_name, regex in patterns.items()
        )
        return F.coalesce(*matches, F.lit(""))

    parts_df = pending_df.withColumns(
        {
            "seed": _hmac(key, F.concat_ws(":", kind, value, F.lit(attempt))),
            "is_hexadecimal": (kind == "secret") & value.rlike("(?i)^[0-9a-f]+$"),
            "head": extract_affix(
                {"card": "^.", "secret": f"^(?:{entities.SECRET_PREFIX})"}
            ),
            "tail": extract_affix(
                {
                    "email": "@.*",
                    "name": f"(?<=..)(?:{'|'.join(entities.GENDERED_ENDINGS)})$",
                }
            ),
        }
    )
    body = F.expr(
        "substr(value, length(head) + 1, length(value) - length(head) - length(tail))"
    )
    padded = F.rpad(body, F.length(body) + max(attempt - WIDENING_ATTEMPT + 1, 0), body)
    randomized = F.concat(
        "head", _randomize_characters(F.lower(padded), seed, F.col("is_hexadecimal"))
    )
    parts_df = parts_df.withColumns(
        {"drawn": randomized, "domain_seed": _hmac(key, F.col("tail"))}
    )

    # Addresses that share a domain also share a surrogate domain, which keeps the original TLD.
    domain = _randomize_characters(
        F.regexp_extract("tail", r".*\.", 0), F.col("domain_seed"), F.lit(False)
    )
    octets = (
        F.pmod(F.xxhash64(seed, F.lit(idx)), F.lit(max_octet)) + 1
        for idx, max_octet in enumerate([223, 254, 254, 254])
    )
    surrogate = (
        F.when(
            kind == "email",
            F.concat("drawn", domain, F.substring_index("tail", ".", -1)),
        )
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "card", _with_luhn_digit(F.col("drawn")))
        .otherwise(F.concat("drawn", "tail"))
    )
    return parts_df.select(*_ENTITY_KEY, surrogate.alias("surrogate"))


def _randomize_characters(text: Column, seed: Column, is_hexadecimal: Column) -> Column:
    """Resample each letter and digit of already lowercased ``text`` from its own alphabet."""

    def sample_char(char: Column, idx: Column) -> Column:
        alphabet = reduce(
            lambda acc, entry: acc.when(char.rlike(entry[0]), entry[1]),
            entities.ALPHABETS.items(),
            F.when(is_hexadecimal, "0123456789abcdef"),
        ).otherwise(char)
        return F.substring(
            alphabet, F.pmod(F.xxhash64(seed, idx), F.length(alphabet)) + 1, 1
        )

    return F.array_join(F.transform(F.split(text, ""), sample_char), "")


def _with_luhn_digit(digits: Column) -> Column:
    """Replace the last digit with the Luhn check digit, so the card number's checksum is valid."""

    def luhn_term(digit: Column, idx: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(idx % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = F.left(digits, F.length(digits) - 1)
    terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)))


def _build_name_mapping(key: str) -> Column:
    """Map each listed given name to the next in its category, cycling in keyed HMAC order."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        ordered = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += map(":".join, zip(ordered, ordered[1:] + ordered[:1]))
    return F.str_to_map(F.lit(",".join(pairs)))


def _hmac(key: str, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA256 of ``message``, keyed with the SHA-256 of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )
