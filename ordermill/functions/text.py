"""Text expressions: null tokens, title case and whole-value aliases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of cased letters (upper, lower or title case), or of anything else.
CASED_RUN = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
# Text whose words are parted by spaces alone.
PLAIN_WORDS = r"^[A-Za-z ]*\z"


def null_if_token(col: Column, tokens: Iterable[str]) -> Column:
    """Null when the text equals one of the tokens exactly; other text is kept byte for byte."""
    tokens = list(tokens)
    longest = max((len(token.encode()) for token in tokens), default=0)
    # Long text is told apart by its length, which costs less than hashing it.
    is_token = (F.octet_length(col) <= longest) & col.isin(tokens)
    return F.when(is_token, F.lit(None).cast("string")).otherwise(col)


def title_case(col: Column) -> Column:
    """Title-case each run of cased letters: first letter upper, the rest lower.

    Any character that is not a cased letter starts a new word, so "o'neil-SMITH"
    becomes "O'Neil-Smith" and "lamp 330s" becomes "Lamp 330S". Nothing is trimmed. Plain words need no splitting into runs.
    """
    runs = F.regexp_extract_all(col, F.lit(CASED_RUN), 0)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col.rlike(PLAIN_WORDS), F.initcap(col)).otherwise(
        F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")
    )


def apply_aliases(col: Column, aliases: Mapping[str, str]) -> Column:
    """Replace a whole value found in the alias map; anything else passes unchanged."""
    if not aliases:
        return col
    pairs = [F.lit(x) for kv in aliases.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col)
