"""Building blocks for large text training corpora: duplicates, mixing, privacy,
sharding, languages, tokens, licences and vector search."""
