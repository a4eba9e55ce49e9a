"""Load, audit and analyse ball-by-ball cricket data with Apache Spark."""

from stumpline.model import MatchTables
from stumpline.session import build_session
from stumpline.sources.match_store import MatchStore
from stumpline.sources.table_folder import TableFolder

__all__ = ["MatchStore", "MatchTables", "TableFolder", "build_session"]
