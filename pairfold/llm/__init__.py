"""Operations for large text corpora: deduplication, filtering, search, mixing."""
