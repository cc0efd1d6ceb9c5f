"""Contract-portfolio analytics on Spark.

Lazy DataFrame operators that break contract value down by manager, status,
customer, country and region; rank and search managers and customers; measure
yearly growth, compound growth and customer lifecycle; and profile, clean,
maintain and export the underlying tables.  Every operator takes and returns
DataFrames, so plans stay lazy until the caller acts on them.
"""

from contractlens.session import build_session, ensure_checkpoint_dir, scratch_path
from contractlens.sources.tables import PortfolioTables, load_tables

__all__ = [
    "PortfolioTables",
    "build_session",
    "ensure_checkpoint_dir",
    "load_tables",
    "scratch_path",
]
