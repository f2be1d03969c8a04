"""Jobs that prepare text for training language models: filtering, near-duplicate removal,
scanning, scoring, search, formatting, encoding, packing and sharding."""
