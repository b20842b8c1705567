"""Operations on text corpora for training data: extraction, filtering, deduplication, packing."""
