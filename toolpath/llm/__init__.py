"""Training-data operators: deduplication, decontamination, scoring, extraction, packing."""
