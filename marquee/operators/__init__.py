"""Reusable DataFrame operators: validation, recoding, consolidation, merges,
numbering, data-quality checks, graph components, sampling and sketches."""
