"""Reusable DataFrame operators: grouped summaries, rankings, sketches, graph iterations, keyed state, models."""
