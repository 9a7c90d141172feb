"""End-to-end plans: backfill modes, runs with progress, batched and resumed runs."""
