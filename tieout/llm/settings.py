"""Production settings shared by the corpus queries and the corpus pipeline."""

DECONTAMINATION = {"window_words": 10, "shingle_words": 5, "min_containment": 1.0}
NEAR_DUPLICATES = {"shingle_words": 3, "max_bits": 3}
MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2, "block_words": 2048}
NUM_SHARDS = 64
MIN_REVISIT_BYTES = 1000

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
