"""Structured Streaming jobs: Bronze ingest, continuous gold, stateful command replays."""
