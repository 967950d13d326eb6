"""Training-data operators: search, filtering, deduplication, decontamination and packing of text corpora."""
