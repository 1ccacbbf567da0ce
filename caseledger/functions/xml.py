"""XML payloads stored in text columns.

Payloads may be NULL, empty, a fragment with several roots, prefixed by an XML
declaration, or truncated. Each is wrapped in a synthetic root and parsed with
``from_xml`` against an explicit schema; unparsable text is flagged instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseledger.functions.text import col

_ROOT_OPEN = "<payload>"
_ROOT_CLOSE = "</payload>"
_DECLARATION = r"^\s*<\?xml[^>]*\?>"
_CORRUPT = "_corrupt_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "ignoreSurroundingSpaces": "false"}

# auditElement/field nodes with their name attribute and set and unset choices.
AUDIT_SCHEMA = (
    "auditElement array<struct<field: array<struct<_name: string, "
    "setChoice: array<string>, unsetChoice: array<string>>>>>, "
    f"{_CORRUPT} string"
)

# productionid elements of a stored file's details.
FILE_DETAILS_SCHEMA = f"productionid array<string>, {_CORRUPT} string"


def _wrapped(payload: str | Column) -> Column:
    body = F.regexp_replace(col(payload), _DECLARATION, "")
    return F.concat(F.lit(_ROOT_OPEN), body, F.lit(_ROOT_CLOSE))


def parse_payload(payload: str | Column, schema: str) -> Column:
    """The parsed payload as a struct; NULL text gives NULL."""
    return F.from_xml(_wrapped(payload), schema, _OPTIONS)


def is_malformed(parsed: Column) -> Column:
    """True when the text could not be parsed; false for NULL text."""
    return F.coalesce(parsed[_CORRUPT].isNotNull(), F.lit(False))


def audit_fields(parsed: Column) -> Column:
    """All ``auditElement/field`` nodes of a parsed audit payload, as one array."""
    return F.flatten(
        F.transform(parsed["auditElement"], lambda e: F.coalesce(e["field"], F.array()))
    )


def first_production_id(details: str | Column) -> Column:
    """Integer in the first ``productionid`` element; NULL if absent, malformed or not an integer."""
    parsed = parse_payload(details, FILE_DETAILS_SCHEMA)
    first = F.get(parsed["productionid"], 0)
    return F.when(~is_malformed(parsed), first.try_cast("bigint"))


def mentioned_field_ids(details: str | Column) -> Column:
    """Distinct ids N of every ``field id="N"`` in the text, well-formed or not."""
    found = F.regexp_extract_all(col(details), F.lit(r'field id="(-?\d+)"'), 1)
    return F.array_distinct(F.transform(found, lambda s: s.try_cast("bigint")))
