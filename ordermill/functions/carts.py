"""Shopping-cart text: validation against the list-of-pairs grammar and extraction of entries.

A cart is written like a list literal of pairs, e.g. ``[('desk lamp', 2), ("chef's knife", '1')]``.
A name is quoted text without its own quote character or a backslash; a quantity is a signed
integer or decimal, ``None``, or quoted text. Entries open with ``(`` or ``[`` and close with
``)`` or ``]``; one trailing comma is allowed inside an entry and after the last entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import title_case

QUOTED = r"""'[^'\\]*'|"[^"\\]*\""""
NUMBER_TOKEN = r"[-+]?\d+(?:\.\d*)?"
# One cart entry; group 1 is the quoted name, group 2 the quantity token.
CART_ITEM = rf"[(\[]\s*({QUOTED})\s*,\s*({QUOTED}|{NUMBER_TOKEN}|None)\s*,?\s*[)\]]"
# A whole cart. It repeats a group, which takes stack for every entry, so it is for short text only.
_ENTRY_TEXT = CART_ITEM.replace(f"({QUOTED})", f"(?:{QUOTED})", 1).replace(f"({QUOTED}|", f"(?:{QUOTED}|", 1)
SHORT_CART = rf"^\s*\[\s*(?:{_ENTRY_TEXT}\s*(?:,\s*{_ENTRY_TEXT}\s*)*+(?:,\s*)?)?\]\s*\z"
SHORT_CART_BYTES = 1000
# Stands for an entry while the text around the entries is checked.
ENTRY = "\x01"


def _strip_quotes(token: Column) -> Column:
    quoted = token.startswith("'") | token.startswith('"')
    return F.when(quoted, token.substr(F.lit(2), F.length(token) - 2)).otherwise(token)


def cart_is_valid(cart: Column) -> Column:
    """True when the text is a cart under the grammar; false for null and for any other text.

    Short text is matched as a whole. In longer text, each entry is replaced by one mark. Around the marks,
    white space aside, only the brackets and single commas after entries may remain; no pattern repeats a
    group there, so a cart can have any length.
    """
    rest = F.regexp_replace(F.regexp_replace(cart, CART_ITEM, ENTRY), r"\s", "")
    foreign = F.when(cart.contains(ENTRY), F.regexp_replace(cart, CART_ITEM, "").contains(ENTRY)).otherwise(False)
    valid = (rest.rlike(rf"^\[[{ENTRY},]*\]\z") & ~rest.startswith("[,") & ~rest.contains(",,")
             & ~rest.contains(ENTRY + ENTRY) & ~foreign)
    whole = F.when(F.octet_length(cart) <= SHORT_CART_BYTES, cart.rlike(SHORT_CART)).otherwise(valid)
    return F.coalesce(whole, F.lit(False))


def cart_entries(cart: Column) -> Column:
    """The entries found in cart text, in cart order, as (product_name, quantity) text pairs,
    without checking the whole text first (see cart_items).

    The product name loses its quotes and is title-cased; the quantity keeps its text,
    without outer quotes (``None`` stays the text ``None``).
    """
    names = F.transform(F.regexp_extract_all(cart, F.lit(CART_ITEM), 1),
                        lambda name: name.substr(F.lit(2), F.length(name) - 2))  # a name always has quotes
    quantities = F.regexp_extract_all(cart, F.lit(CART_ITEM), 2)
    entries = F.zip_with(
        names,
        quantities,
        lambda name, qty: F.struct(
            title_case(name).alias("product_name"),
            _strip_quotes(qty).alias("quantity"),
        ),
    )
    return entries


def cart_items(cart: Column) -> Column:
    """The entries of a valid cart (see cart_entries); null for an invalid cart."""
    return F.when(cart_is_valid(cart), cart_entries(cart))
