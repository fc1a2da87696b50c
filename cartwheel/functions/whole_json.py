"""Reading a text cell as exactly one JSON value.

Spark's JSON reader stops at the end of the first value and overlooks what
follows. These cells are therefore read as the first element of an array that
ends with a mark: only if the mark comes right after it was the text one value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column, ddl: str, options: dict[str, str], mark: str, is_mark: Callable[[Column], Column]) -> Column:
    """The text as one value of type ``ddl``; null if it is anything else, or if more text follows.

    ``mark`` is JSON of the same type that does not occur in the data, and
    ``is_mark`` recognises it. The text is parsed once.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit(f",{mark}]")), f"array<{ddl}>", options)
    one = F.transform(F.array(read), lambda r: F.when((F.size(r) == 2) & is_mark(F.get(r, F.lit(1))), F.get(r, F.lit(0))))
    return F.get(one, F.lit(0))


def whole_object(text: Column, values: str, options: dict[str, str]) -> Column:
    """One JSON object as a map from its keys to ``values``; repeated keys stay, in order."""
    return whole_json(text, f"map<string,{values}>", options, '{"~end~":1}',
                      lambda last: F.try_element_at(last, F.lit("~end~")).isNotNull())
