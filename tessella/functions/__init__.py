"""Column expressions and the small per-row helpers used inside Arrow-batched tasks."""
