"""Team results: win records, standings, form and ratings. Teams are keyed by name and gender."""
