"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<name>.sql`` file computes one report from the raw tables registered as
views under their own names (transactions, product, category, click_stream,
shoppers, topic_messages). They are independent statements of the results,
used to check the Spark jobs. Shared pieces are written once and spliced in:

* ``{order_lines}`` / ``{booking_lines}``: CTEs ending in ``priced_lines``,
  over every transactions row or over distinct bookings;
* ``{product_dim}``: product rows keyed by their integer id, with labels;
* ``{click_events}``: distinct click events with normalised name, source and
  instant, plus each session's most frequent source (``session_source``);
* ``{instant:col}``: ``col`` read as an instant (ISO-8601 with zone, or
  zone-less text as UTC), null otherwise;
* ``{decimal:col}``: ``col`` read as a decimal number, null otherwise.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

INSTANT_SQL = (
    "CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}"
    "(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:?\\d{{2}})$') THEN TRY_CAST({c} AS TIMESTAMPTZ) "
    "WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
    "THEN TRY_CAST({c} || 'Z' AS TIMESTAMPTZ) END"
)
DECIMAL_SQL = (
    "CASE WHEN regexp_matches({c}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)


def _fragment(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    text = _fragment(name)
    lines = _strip_comments(_fragment("order_lines"))
    text = text.replace("{order_lines}", lines.replace("{source}", "transactions"))
    text = text.replace(
        "{booking_lines}", lines.replace("{source}", "(SELECT DISTINCT * FROM transactions)")
    )
    text = text.replace("{product_dim}", _strip_comments(_fragment("product_dim")))
    text = text.replace("{click_events}", _strip_comments(_fragment("click_events")))
    text = re.sub(r"\{instant:(\w+)\}", lambda m: "(" + INSTANT_SQL.format(c=m.group(1)) + ")",
                  text)
    text = re.sub(r"\{decimal:(\w+)\}", lambda m: "(" + DECIMAL_SQL.format(c=m.group(1)) + ")",
                  text)
    return text


def available() -> list[str]:
    """Names of the reports with reference SQL."""
    shared = {"order_lines", "product_dim", "click_events"}
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in shared)
