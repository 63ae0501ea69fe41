"""String expressions whose SQL meaning differs from Spark's defaults.

Each is a plain column expression, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values the raw exports use in place of a missing value.
CITY_PLACEHOLDERS = ("not available in demo dataset", "(not set)")
COUNTRY_PLACEHOLDERS = ("(not set)",)
# Category paths that carry no category, and the brand-menu prefix that is no category either.
CATEGORY_PLACEHOLDERS = ("(not set)", "${escCatTitle}")
BRAND_MENU_PREFIX = "Home/Shop by Brand/"
# Every placeholder text, for profiling.
ALL_PLACEHOLDERS = ("(not set)", "not available in demo dataset", "${escCatTitle}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_placeholder(col: Column | str, placeholders: tuple[str, ...]) -> Column:
    """The value, or NULL when it is one of the placeholders (exact text)."""
    c = _col(col)
    return F.when(~c.isin(*placeholders), c)


def strip_first_word(col: Column | str) -> Column:
    """Remove the first run of non-space characters; the space after it stays.

    ``'Acme Blue Mug'`` gives ``' Blue Mug'``. Only the first run goes, unlike a
    plain regex replace, which would remove every match.
    """
    return F.regexp_replace(_col(col), r"^(\s*)\S+", "$1")


def leaf_category(path: Column | str) -> Column:
    """Last segment of a ``/``-separated category path, trailing ``/`` removed.

    Placeholder paths and the brand menu give NULL. ``'Home/Bags/'`` gives
    ``'Bags'`` and a bare ``'Hats'`` gives ``'Hats'``.
    """
    p = _col(path)
    no_category = p.isin(*CATEGORY_PLACEHOLDERS) | p.startswith(BRAND_MENU_PREFIX)
    trimmed = F.regexp_replace(p, "/+$", "")
    return F.when(~no_category, F.substring_index(trimmed, "/", -1))


def truncate(col: Column | str, n: int) -> Column:
    """First ``n`` characters, as a ``VARCHAR(n)`` cast does."""
    return F.substring(_col(col), 1, n)


def delete_chars(col: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(col), chars, "")


def slash_depth(col: Column | str) -> Column:
    """Number of ``/`` characters in a path."""
    c = _col(col)
    return (F.length(c) - F.length(F.translate(c, "/", ""))).cast("int")
