"""Review comment text: tokens, a Portuguese-to-English glossary and stop words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese review words and the English word they are counted as.
GLOSSARY = {
    "produto": "product",
    "entrega": "delivery",
    "prazo": "deadline",
    "chegou": "arrived",
    "recebi": "received",
    "ótimo": "great",
    "bom": "good",
    "recomendo": "recommend",
    "loja": "store",
    "veio": "came",
    "quebrado": "broken",
    "errado": "wrong",
    "atrasou": "delayed",
    "não": "not",
}

# Words left out of word counts (Portuguese and English function words).
STOP_WORDS = [
    "a", "o", "e", "de", "do", "da", "que", "em", "um", "uma", "para", "com", "os", "as",
    "no", "na", "mas", "por", "se", "é", "the", "and", "of", "to",
]


def comment_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters; digits, punctuation and emoji separate tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1)
