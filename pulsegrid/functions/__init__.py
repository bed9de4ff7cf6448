"""Column expressions shared by the operators (all JVM-side built-ins)."""

from pulsegrid.functions.text import clean_line, split_keep, split_drop_trailing
from pulsegrid.functions.keys import catalog_key, visitor_id
from pulsegrid.functions.timefmt import utc_date, utc_hour, stats_time_text

__all__ = [
    "clean_line", "split_keep", "split_drop_trailing", "catalog_key",
    "visitor_id", "utc_date", "utc_hour", "stats_time_text",
]
