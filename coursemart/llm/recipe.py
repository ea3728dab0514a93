"""Configuration for preparing the training corpus."""

from coursemart.llm.urls import Rule

SHARDS = 16

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Tokenizer (encodes each word independently), end-of-document token id, and sequence length.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048

# Weights cycled over the sources, mix size relative to the corpus, and maximum sampling rate.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_RATE = 2.0

MIN_COSINE = 0.93

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
