"""Simple Unicode case folding, one character to one character.

Word list reports compare words under this folding: ``K`` and the Kelvin sign
are equal, as are the two small sigmas, while dotted capital and dotless small i
equal only themselves.  Masking takes all four forms of i for one another.
"""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_char(char: str) -> str:
    """The character that stands for all its case forms."""
    for form in (char.casefold(), char.lower()):
        if len(form) == 1:
            return form
    return char


def fold(text: str) -> str:
    return "".join(map(fold_char, text))


#: Dotted capital and dotless small i, which masking takes for an i.
OTHER_I = "\u0130\u0131"


def mask_fold(text: str) -> str:
    """The text as masking compares it."""
    return fold(text).translate(dict.fromkeys(map(ord, OTHER_I), "i"))


@cache
def _case_forms() -> dict[str, str]:
    """All characters that fold to each character with more than one form."""
    forms: dict[str, str] = {}
    for code in range(sys.maxunicode + 1):
        if (folded := fold_char(char := chr(code))) != char:
            forms[folded] = forms.get(folded, folded) + char
    return forms


def any_case(char: str) -> str:
    """A regular expression for all characters that masking takes for ``char``."""
    forms = _case_forms().get(mask_fold(char), char)
    if mask_fold(char) == "i":
        forms += OTHER_I
    if len(forms) > 1:
        return f"[{forms}]"
    return char if char.isalnum() or char in "_ " else "\\x{%x}" % ord(char)


def folded(text: Column) -> Column:
    """The column's texts under simple case folding."""
    pairs = [(form, forms[0]) for forms in _case_forms().values() for form in forms[1:]]
    return F.translate(text, "".join(a for a, _ in pairs), "".join(b for _, b in pairs))


def mask_folded(text: Column) -> Column:
    """The column's texts as masking compares them."""
    return F.translate(folded(text), OTHER_I, "ii")
