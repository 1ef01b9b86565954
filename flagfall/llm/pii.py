"""Pseudonymise personal data (PII) with realistic surrogates derived from a secret key.

E-mail addresses, phone, card, account and social security numbers, IP addresses, secrets and
person names get format-preserving surrogates; names also keep their script and gender. The mapping
is one-to-one across the corpus: all mentions of an entity share a surrogate, distinct entities get
distinct surrogates, and no surrogate equals another entity's real value.

Detection is pattern-based. A name is detected if it follows an honorific or starts with one of
the common given names in `flagfall.llm.person_names`; other names and postal addresses are not.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.errors import InputError
from flagfall.llm.entities import find_mentions
from flagfall.llm.frames import (
    broadcast_if_within_limits,
    select_key_and_text,
    staged,
    unwrap_rows,
    join_findings,
)
from flagfall.llm.person_names import FEMALE, MALE, UNKNOWN
from flagfall.llm.surrogates import match_original_format, generate_surrogate
from flagfall.llm.tasks import BLOCK_BYTES, add_columns, iter_blocks, map_batches
from flagfall.storage.scratch import drop_materialized

# With half of a format's value space in use, a trillion entities need about 40 attempts.
_MAX_ATTEMPTS = 64
_REPLACED_SCHEMA = (
    "text string, entities array<struct<start: int, end: int, kind: string>>"
)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and add their output spans as `entities`.

    Each entity has `start` and `end` character offsets and a `kind`. The result contains none of
    the replaced values, and the scratch tables that held them are dropped. Output is deterministic
    for a given key and corpus. Keep the key secret, as it lets anyone verify guessed values.

    Null texts and texts without PII are unchanged and have no entities. Document ids do not affect
    the result, so they may be missing or duplicated. An existing `entities` column is overwritten.
    """
    if not key:
        raise InputError("surrogates need a key that is not empty")
    texts = select_key_and_text(docs)
    mention_schema = "start int, end int, kind string, value string, gender string"
    key_type = texts.schema["key"].dataType.simpleString()
    pii_tables = [
        staged(
            map_batches(texts, _detect_mentions, f"key {key_type}, {mention_schema}"),
            "mentions",
        )
    ]
    try:
        mentions = pii_tables[0]
        surrogates = broadcast_if_within_limits(
            _assign_surrogates(_aggregate_entities(mentions), key, pii_tables)
        )
        edit = F.struct("start", "end", "kind", "surrogate")
        edits = staged(
            mentions.join(surrogates, ["kind", "value"])
            .groupBy("key")
            .agg(F.sort_array(F.collect_set(edit)).alias("edits")),
            "edits",
        )
    finally:
        drop_materialized(*pii_tables)
    docs_with_edits = unwrap_rows(join_findings(docs, edits), entities=F.col("edits"))
    return add_columns(
        docs_with_edits, ["text", "entities"], _rewrite_texts, _REPLACED_SCHEMA
    )


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    """Group mentions by `kind` and `value`, choosing each entity's gender by majority vote."""
    vote_margin = F.count_if(F.col("gender") == FEMALE) - F.count_if(
        F.col("gender") == MALE
    )
    gender = (
        F.when(vote_margin > 0, FEMALE).when(vote_margin < 0, MALE).otherwise(UNKNOWN)
    )
    return mentions.groupBy("kind", "value").agg(gender.alias("gender"))


def _assign_surrogates(
    entities: DataFrame, key: bytes, pii_tables: list[DataFrame]
) -> DataFrame:
    """Assign each entity a unique `surrogate`, adding staged tables to `pii_tables` for cleanup.

    A candidate is rejected if it collides with a real value or an assigned surrogate. If entities
    share a candidate, the one with the smallest `value` gets it. Only unassigned entities retry.
    """
    pending = staged(entities, "entities")
    pii_tables.append(pending)
    reserved = pending.select("kind", F.col("value").alias("surrogate"))
    assigned = None
    for attempt in range(_MAX_ATTEMPTS):
        generate = partial(_generate_surrogate_batch, key, attempt)
        candidates = add_columns(
            pending, ["value", "kind", "gender"], generate, "surrogate string"
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = available.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        pii_tables.append(accepted := staged(accepted, "surrogates"))
        assigned = accepted if assigned is None else assigned.union(accepted)
        if accepted.count() == pending.count():
            return assigned
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = staged(
            pending.join(accepted, ["kind", "value"], "left_anti"), "entities"
        )
        pii_tables.append(pending)
    raise InputError(
        "the corpus holds most values of one format, leaving too few for surrogates"
    )


def _decode_strings(cells: pa.Array) -> list[str | None]:
    raw = cells.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [None if text is None else text.decode(errors="replace") for text in raw]


def _detect_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for block in iter_blocks(batches, "text", BLOCK_BYTES):
        texts = enumerate(_decode_strings(block["text"]))
        if mentions := [
            (i, *mention) for i, text in texts for mention in find_mentions(text)
        ]:
            row_indices, *columns = map(list, zip(*mentions))
            yield block["key"].take(row_indices), *columns


def _generate_surrogate_batch(
    key: bytes, attempt: int, *columns: pa.Array
) -> list[list[str]]:
    entities = zip(*map(_decode_strings, columns))
    return [
        [
            generate_surrogate(key, kind, value, gender, attempt)
            for value, kind, gender in entities
        ]
    ]


def _rewrite_texts(cells: pa.Array, edits: pa.Array) -> list[list]:
    rewritten = (
        _apply_edits(text, row_edits) if row_edits else (text, [])
        for text, row_edits in zip(_decode_strings(cells), edits.to_pylist())
    )
    return [*map(list, zip(*rewritten))]


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[dict]]:
    """Return the text with surrogates substituted, and their spans in the rewritten text."""
    parts = []
    entities = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = match_original_format(kind, surrogate, text[start:end])
        parts += [text[input_offset:start], replacement]
        input_offset, output_offset = end, output_offset + start - input_offset + len(
            replacement
        )
        entities.append(
            {
                "start": output_offset - len(replacement),
                "end": output_offset,
                "kind": kind,
            }
        )
    return "".join([*parts, text[input_offset:]]), entities
