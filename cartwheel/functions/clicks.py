"""Click-log expressions: event metadata fields read with the JSON variant type.

``event_metadata`` is a JSON object or null. Reading its values as variants keeps
their JSON types, so a quoted "123" is not taken for a product id and a
numeric search phrase is not taken for text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.whole_json import whole_object


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metadata_fields(c) -> Column:
    """Event metadata as a map of variants; null unless it is exactly one JSON object."""
    return whole_object(_col(c), "variant", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _field(fields, key: str) -> tuple[Column, Column]:
    """The first value of ``key`` and its JSON type."""
    value = F.try_element_at(_col(fields), F.lit(key))
    return value, F.schema_of_variant(value)


def metadata_product_id(fields) -> Column:
    """The metadata's product_id when it is a whole JSON number within 32 bits."""
    value, kind = _field(fields, "product_id")
    whole = (kind == "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(whole, F.try_variant_get(value, "$", "int"))


def metadata_text(fields, key: str) -> Column:
    """The metadata's ``key`` when it is a JSON string; null otherwise."""
    value, kind = _field(fields, key)
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def metadata_number(fields, key: str) -> Column:
    """The metadata's ``key`` as a double when it is a JSON number; null otherwise."""
    value, kind = _field(fields, key)
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(value, "$", "double"))
