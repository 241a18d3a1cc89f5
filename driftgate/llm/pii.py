"""Replace PII and secrets with keyed surrogates of the same type.

Unlike a placeholder such as ``<EMAIL>``, a surrogate keeps the text natural: numbers keep their
format and checksums, names keep their gender and script, and mentions of an entity stay consistent.
Surrogates are deterministic given the key, so every executor and every later run derives the same
values, and the corpus is rewritten in one pass without a shuffle or a stored mapping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, transform

from driftgate.llm.entities import GIVEN_NAMES, NAME_KINDS, Entity, find_entities
from driftgate.llm.surrogates import SurrogateGenerator, canonicalize, match_formatting
from driftgate.llm.tasks import make_arrow_udf, named, sanitize_utf8
from driftgate.operators.frames import aggregate

MAX_ATTEMPTS = 32

_MENTION = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("entity_id", pa.int64()),
    ]
)
_RESULT = pa.struct([("text", pa.string()), ("entities", pa.list_(_MENTION))])
_RESULT_DDL = (
    "struct<text: string, "
    "entities: array<struct<kind: string, start: int, end: int, entity_id: long>>>"
)


def replace_personal_data(
    docs: DataFrame,
    key: str | bytes,
    text_column: str = "text",
    entities_column: str | None = "entities",
    given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in ``text_column`` and record the mentions in ``entities_column``, if not None.

    Each mention has a ``kind``, ``start`` and exclusive ``end`` character offsets in the new text,
    and a keyed ``entity_id``; the original value is not kept. An entity has the same surrogate
    throughout the corpus, except in documents where it collides with an original value or another
    entity's surrogate, in which case the next candidate is used. Formatted values never share a
    default surrogate. Names come from a smaller pool and may collide across documents; use
    ``find_surrogate_collisions`` to detect this.

    Texts are scanned in full. Null texts and texts without entities are unchanged. All rows and
    other columns are preserved, except that an existing ``entities_column`` is replaced.

    Args:
        key: The secret key. Anyone who has it can reverse the replacement of formatted values.
        given_names: The given names to detect and to draw surrogates from, keyed by gender.
    """
    if not key:
        raise ValueError("surrogates need a key")
    generator = SurrogateGenerator(
        key.encode() if isinstance(key, str) else key, given_names
    )
    gender_by_name = {
        name.lower(): gender for gender, names in given_names.items() for name in names
    }

    def replace_batch(texts: pa.Array) -> pa.Array:
        results = (
            (
                replace_entities(text, find_entities(text, gender_by_name), generator)
                if text
                else (text, [])
            )
            for text in texts.to_pylist()
        )
        return pa.array(results, _RESULT)

    replace_udf = make_arrow_udf(docs.sparkSession, replace_batch, _RESULT_DDL)
    result = replace_udf(sanitize_utf8(text_column))
    extra_columns = {entities_column: result["entities"]} if entities_column else {}
    return docs.withColumns({text_column: result["text"], **extra_columns})


def find_surrogate_collisions(
    replaced_docs: DataFrame,
    text_column: str = "text",
    entities_column: str = "entities",
) -> DataFrame:
    """Return each ``kind`` and ``surrogate`` shared by multiple entities in a rewritten corpus."""
    mentions = transform(
        named(entities_column),
        lambda mention: mention.withField(
            "surrogate",
            named(text_column).substr(mention.start + 1, mention.end - mention.start),
        ),
    )
    assignments = (
        replaced_docs.select(inline(mentions))
        .select("kind", "surrogate", "entity_id")
        .distinct()
    )
    return aggregate(assignments, ["kind", "surrogate"], "count(*) AS entities").filter(
        "entities > 1"
    )


def replace_entities(
    text: str, entities: Sequence[Entity], generator: SurrogateGenerator
) -> tuple[str, list[tuple]]:
    """Replace the entities in one text and return the new text and its mentions."""
    values = [
        canonicalize(entity.kind, text[entity.start : entity.end])
        for entity in entities
    ]
    assignments = _assign_surrogates(
        {(e.kind, value): e.gender for e, value in zip(entities, values)}, generator
    )
    parts = []
    mentions = []
    input_offset = 0
    output_offset = 0
    for (start, end, kind, _), value in zip(entities, values):
        replacement = match_formatting(kind, assignments[kind, value], text[start:end])
        parts += [text[input_offset:start], replacement]
        output_offset += start - input_offset + len(replacement)
        mentions.append(
            (
                kind,
                output_offset - len(replacement),
                output_offset,
                generator.tag(f"{kind} {value}"),
            )
        )
        input_offset = end
    return "".join([*parts, text[input_offset:]]), mentions


def _assign_surrogates(
    entities: Mapping[tuple[str, str], str | None], generator: SurrogateGenerator
) -> dict[tuple[str, str], str]:
    """Assign each entity its first candidate surrogate that has no collision in the document.

    A candidate collides if it equals another entity's surrogate or any original value, which it
    would leak. If a document has so many values of one format that no candidate is free within
    ``MAX_ATTEMPTS``, all values of that kind fall back to their default surrogates, which are
    distinct by construction.
    """
    used_values = {value for _, value in entities}
    assignments = {}
    exhausted_kinds = set()
    for (kind, value), gender in sorted(entities.items()):
        candidates = generator.candidates(kind, value, gender)
        if kind not in NAME_KINDS:
            candidates = islice(
                candidates, 0 if kind in exhausted_kinds else MAX_ATTEMPTS
            )
        surrogate = next(
            (candidate for candidate in candidates if candidate not in used_values),
            None,
        )
        if surrogate is None:
            exhausted_kinds.add(kind)
        assignments[kind, value] = surrogate
        used_values.add(surrogate)
    for kind, value in assignments:
        if kind in exhausted_kinds:
            assignments[kind, value] = next(generator.candidates(kind, value))
    return assignments
