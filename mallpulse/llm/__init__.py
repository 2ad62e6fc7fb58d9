"""Operations for preparing language-model training data: cleaning, deduplication, scoring and encoding."""
