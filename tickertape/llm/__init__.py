"""Operations that prepare text for training language models: filtering, deduplication, privacy, mixing and formatting."""
