"""Defaults shared by the jobs.  Every job takes these as arguments too."""

# Passage packing limit, in whitespace-separated words.
MAX_WORDS = 300
# Length of the built-in hashed vectors and of vectors a model must return.
DIMS = 384
# Documents returned per question, and candidates an approximate search shortlists.
K = 3
NUM_CANDIDATES = 100
# Model names written into request bodies for outside models.
EMBED_MODEL = "all-minilm"
GENERATE_MODEL = "deepseek-r1:14b"
TEMPERATURE = 0.6
# Scores are rounded to this many decimals before ranking.
SCORE_DECIMALS = 6
