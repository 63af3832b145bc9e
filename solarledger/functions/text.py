"""Text cleanup and number parsing on Spark columns."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed as surrounding white space: ASCII white space and the no-break space.
EDGE_SPACE_CHARS = " \t\n\r\f\u000b\u00a0"

# A plain decimal: optional minus sign, digits, optional '.' followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# White space that decoded HTML text can also hold at its edges: the Unicode space characters.
HTML_SPACE_CHARS = EDGE_SPACE_CHARS + "\u0085\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Pieces of HTML text: a character reference, text without any, or a lone ampersand.
HTML_PIECE = r"(?s)&#?[A-Za-z0-9]+;|[^&]+|&"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(EDGE_SPACE_CHARS))


def is_plain_decimal(col: Column) -> Column:
    return col.rlike(PLAIN_DECIMAL)


def plain_decimal(col: Column | str, dtype: str) -> Column:
    """Trimmed text as a number of `dtype` when it is a plain decimal, else NULL."""
    trimmed = strip_ws(col)
    return F.when(is_plain_decimal(trimmed), trimmed.try_cast(dtype))


def decode_html_references(col: Column) -> Column:
    """Text with its named, decimal and hexadecimal character references replaced; unknown ones stay."""
    named = F.from_json(F.lit(json.dumps({f"&{name}": char for name, char in html5.items()})), "map<string,string>")

    def decoded(piece: Column) -> Column:
        digits = F.regexp_extract(piece, r"(?i)^&#x?0*([0-9a-f]{1,7});$", 1)
        code = F.when(piece.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("long")
        is_char = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        numeric = piece.rlike(r"^&#([0-9]+|[xX][0-9a-fA-F]+);$")
        return F.when(numeric & is_char, char).when(piece.rlike("^&[A-Za-z]"), F.coalesce(named[piece], piece)).otherwise(piece)

    pieces = F.regexp_extract_all(col, F.lit(HTML_PIECE), 0)
    return F.when(col.contains("&"), F.array_join(F.transform(pieces, decoded), "")).otherwise(col)


def decode_html_text(col: Column) -> Column:
    """Cell text: tags removed, character references decoded, surrounding white space removed."""
    return F.btrim(decode_html_references(F.regexp_replace(col, r"<[^>]*>", "")), F.lit(HTML_SPACE_CHARS))


def plain_number_text(col: Column) -> Column:
    """Decimal as text without exponent, thousands separator or trailing zeros."""
    s = col.cast("string")
    s = F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)
    return F.when(s == "-0", F.lit("0")).otherwise(s)
