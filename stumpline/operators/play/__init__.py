"""Match progression by innings, over and ball, and summaries across matches."""
