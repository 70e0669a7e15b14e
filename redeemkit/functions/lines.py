"""Rules for raw CSV lines as the upstream systems deliver them.

Quotes mean nothing: a line is split on every comma.  Data files may carry
a byte-order mark before the header and a carriage return before the line
break; one of each is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from redeemkit.functions.missing import MISSING_TOKEN

# Java regular expressions; \A and \z anchor at the very start and end of the
# text (``^`` and ``$`` would also match around a final line terminator).
_TRAILING_CR = "\\r\\z"
_LEADING_BOM = "\\A\ufeff"
_TRAILING_COMMAS = ",+\\z"
# A count field: base-10 digits and nothing else.
DIGITS = "\\A[0-9]+\\z"


def clean_line(line) -> Column:
    """Drops one trailing carriage return and one leading U+FEFF."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(line, _TRAILING_CR, ""), _LEADING_BOM, "")


def split_fields(text: Column, strip_trailing_commas: bool) -> Column:
    """Splits on every comma, keeping empty fields.

    With ``strip_trailing_commas`` the trailing commas go first, so a line
    whose last field is empty loses that field.
    """
    if strip_trailing_commas:
        text = F.regexp_replace(text, _TRAILING_COMMAS, "")
    return F.split(text, ",", -1)


# A field with one of these, or with nothing in it, is only safe in quotes.
_NEEDS_QUOTES = '[",\\r\\n]|\\A\\s|\\s\\z|\\A\\z'


def quoted_field(text: Column) -> Column:
    """``text`` as a CSV field that any CSV reader gets back unchanged."""
    in_quotes = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES), in_quotes).otherwise(text)


def csv_line(columns: Iterable[str], missing: str = MISSING_TOKEN, quoted: bool = False) -> Column:
    """Joins ``columns`` with commas, writing SQL NULL as ``missing``.

    Unless ``quoted``, a value holding a comma or line break is written as is, the
    way the downstream readers of headerless files expect.
    """
    field = quoted_field if quoted else lambda text: text
    return F.concat_ws(
        ",", *[F.coalesce(field(F.col(c).cast("string")), F.lit(missing)) for c in columns]
    )
