"""Upsert a stream of new and corrected documents into a `MatchStore`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stumpline.plans.loading import merge_updates
from stumpline.scale.sizing import ensure_parallelism
from stumpline.sources.match_store import LAST_REWRITE, MatchStore
from stumpline.streaming import plumbing


def start_loading(
    updates: DataFrame, store_location: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the store, keeping the latest valid version of every document.

    Invalid updates are quarantined once. The stored versions are the only state, and they make replays idempotent.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = MatchStore(batch_df.sparkSession, store_location)
        merge_updates(store, ensure_parallelism(batch_df))
        base_version = plumbing.find_compaction_start(
            store.folder.versions("matches"), store.folder.notes.get(LAST_REWRITE, 0)
        )
        if base_version is not None:
            store.compact_recent(after=base_version)

    return plumbing.start(updates, store_location, merge_batch, every)
