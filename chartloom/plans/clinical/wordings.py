"""Parse a clinician's question by matching it against templates. Unmatched questions get no intent.

Matching ignores ASCII case, leading, trailing and repeated whitespace, and one trailing ``?`` or ``.``. A template must
match the whole question, and the first match is used. Templates support these slots:

- ``WHO`` is ``patient <id>`` or a first and last name;
- ``TOPIC`` and ``REASON`` are free text that a row's description or reason, respectively, must contain;
- ``KIND``, ``VERB`` and ``STATE`` are keys of :data:`NOUN_TO_RESOURCES`, :data:`VERB_TO_RESOURCES` and
  :data:`STATE_TO_RESOURCES`, respectively;
- ``NOT`` negates, ``CURRENT`` selects records active when the question is asked, and ``YEAR`` filters by year.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.names import string_array_literal
from chartloom.functions.values import ascii_lower
from chartloom.operators.columns import compute_once
from chartloom.schema import CLINICAL_RESOURCES

TREATMENT_RESOURCES = ("medications", "procedures")

# Map question keywords to the resources they refer to.
NOUN_TO_RESOURCES = {
    **{resource: (resource,) for resource in CLINICAL_RESOURCES},
    "billing transactions": ("claims_transactions",),
    "diagnoses": ("conditions",),
    "drugs": ("medications",),
    "insurance periods": ("payer_transitions",),
    "treatments": TREATMENT_RESOURCES,
    "vaccinations": ("immunizations",),
    "visits": ("encounters",),
}
VERB_TO_RESOURCES = {
    "diagnosed with": ("conditions",),
    "prescribed": ("medications",),
    "tested for": ("observations",),
    "treated with": TREATMENT_RESOURCES,
    "vaccinated with": ("immunizations",),
}
STATE_TO_RESOURCES = {"allergic to": ("allergies",), "taking": ("medications",)}

# (template, resources) pairs. Empty resources are resolved from the KIND, VERB or STATE slot.
QUESTION_TEMPLATES = (
    ("when was WHO born", ("patients",)),
    ("what is the birth date of WHO", ("patients",)),
    ("what medications is WHO CURRENT taking", ("medications",)),
    (
        "(?:list|show|summarize) the CURRENT (?=allergies|conditions|medications)KIND of WHO",
        (),
    ),
    ("(?:list|show|summarize) the KIND of WHO(?: in YEAR)?", ()),
    ("how was WHO treated for REASON(?: in YEAR)?", TREATMENT_RESOURCES),
    ("was WHO(?: ever)? VERB TOPIC(?: in YEAR)?", ()),
    ("(?:who was|which patients were)(?: NOT)? VERB TOPIC(?: in YEAR)?", ()),
    ("(?:who is|which patients are)(?: NOT)? CURRENT STATE TOPIC", ()),
    (
        "which (?=treatments|drugs|medications|procedures)KIND were given for REASON(?: in YEAR)?",
        (),
    ),
    ("what was given for REASON(?: in YEAR)?", TREATMENT_RESOURCES),
    (
        "what (?:was|did) WHO (?:prescribed|take)(?: for REASON)?(?: in YEAR)?",
        ("medications",),
    ),
    ("what KIND has WHO had(?: in YEAR)?", ()),
    ("(?:list|show|summarize) WHO's KIND(?: in YEAR)?", ()),
    ("who CURRENT takes TOPIC", ("medications",)),
    ("is WHO CURRENT STATE TOPIC", ()),
)

_SLOT_PATTERNS = {
    "WHO": ".+?",
    "TOPIC": ".+?",
    "REASON": ".+?",
    "YEAR": "[0-9]{4}",
    "NOT": "never|not",
    "CURRENT": "current(?:ly)?",
    "KIND": "|".join(NOUN_TO_RESOURCES),
    "VERB": "|".join(VERB_TO_RESOURCES),
    "STATE": "|".join(STATE_TO_RESOURCES),
}
_SLOT_NAME_REGEX = re.compile("|".join(_SLOT_PATTERNS))


def normalize_text(text: Column | str) -> Column:
    """Lowercase ASCII letters and normalize whitespace so questions, names and descriptions can be compared."""
    return F.trim(F.regexp_replace(ascii_lower(text), r"\s+", " "))


def with_intent(prompts: DataFrame) -> DataFrame:
    """Add an ``intent`` struct parsed from ``question`` and ``asked_at``, or null if no template matches.

    The struct contains ``resources`` and ``negated``, plus ``who``, ``topic``, ``reason``, ``year`` and
    ``in_force_at``, which are null when the question does not specify them.
    """
    normalized = compute_once(
        prompts, "_text", F.regexp_replace(normalize_text("question"), r" ?[?.]\z", "")
    )
    return compute_once(
        normalized,
        "intent",
        F.coalesce(*(_parse_intent(*template) for template in QUESTION_TEMPLATES)),
    ).drop("_text")


def _parse_intent(template: str, resources: tuple[str, ...]) -> Column:
    slots = _SLOT_NAME_REGEX.findall(template)
    pattern = rf"(?s)\A{_SLOT_NAME_REGEX.sub(lambda match: f'({_SLOT_PATTERNS[match[0]]})', template)}\z"

    def extract_slot(*names: str) -> Column:
        groups = [
            F.regexp_extract("_text", pattern, n)
            for n, slot in enumerate(slots, 1)
            if slot in names
        ]
        return (
            F.when(groups[0] != "", groups[0]) if groups else F.lit(None).cast("string")
        )

    def extract_phrase(name: str) -> Column:
        return F.regexp_replace(extract_slot(name), r"\A(?:an?|the) ", "")

    resource_map = F.from_json(
        F.lit(json.dumps(NOUN_TO_RESOURCES | VERB_TO_RESOURCES | STATE_TO_RESOURCES)),
        "map<string, array<string>>",
    )
    requested_resources = (
        string_array_literal(resources)
        if resources
        else resource_map[extract_slot("KIND", "VERB", "STATE")]
    )
    intent = F.struct(
        requested_resources.alias("resources"),
        extract_slot("NOT").isNotNull().alias("negated"),
        extract_slot("WHO").alias("who"),
        extract_phrase("TOPIC").alias("topic"),
        extract_phrase("REASON").alias("reason"),
        extract_slot("YEAR").cast("int").alias("year"),
        F.when(extract_slot("CURRENT").isNotNull(), F.col("asked_at")).alias(
            "in_force_at"
        ),
    )
    return F.when(F.col("_text").rlike(pattern), intent)
