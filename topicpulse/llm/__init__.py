"""Operations that prepare text corpora for training language models: archives, filters, dedup, packing."""
