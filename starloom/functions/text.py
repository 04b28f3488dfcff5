"""Normalized keys for name matching."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, upper


def name_key(name: Column) -> Column:
    """Normalize a name to the uppercased ASCII letters and digits of its Unicode NFD form.

    "Camión S.A." and "CAMION SA" produce the same key. Returns null if the key is empty.
    """
    accented, unaccented = _build_accent_translation()
    key = upper(
        regexp_replace(translate(name, accented, unaccented), "[^A-Za-z0-9]+", "")
    )
    return nullif(key, lit(""))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the `translate` arguments that map accented characters to their ASCII base letters.

    Works around Spark's lack of Unicode normalization. All such characters are in the Basic
    Multilingual Plane.
    """
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x10000)
    }
    ascii_map = {
        char: base for char, base in bases.items() if base.isascii() and base.isalnum()
    }
    return "".join(ascii_map), "".join(ascii_map.values())
