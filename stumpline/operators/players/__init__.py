"""Batting and bowling statistics. Outside `identities`, players are keyed by exact name, so namesakes are merged."""
