"""Table readers and writers."""

from panelcast.sources.tables import (
    SCHEMAS,
    read_daily_bars,
    read_market_episodes,
    read_predictions,
    read_run_log,
    read_search_grid,
    read_sector_lookup,
    read_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "read_daily_bars",
    "read_market_episodes",
    "read_predictions",
    "read_run_log",
    "read_search_grid",
    "read_sector_lookup",
    "read_table",
    "table_path",
]
