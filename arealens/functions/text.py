"""Text cleaning expressions for scraped HTML cells and names."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# One pattern finds every character reference: decimal, hexadecimal or named.
_ENTITY = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]{1,31});"

# The rest of a tag after its name: attribute values in quotes may hold ">".
TAG_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""


def _named_entities() -> Column:
    # The HTML 5 names that end with a semicolon, as one constant map.
    names = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
    return F.from_json(F.lit(json.dumps(names)), "map<string,string>")


def _codepoint_to_text(hex_digits: Column) -> Column:
    """Character for a code point given as hex digits; U+FFFD where there is none."""
    digits = F.upper(F.regexp_replace(hex_digits, "^0+", ""))
    padded = F.lpad(digits, 6, "0")
    known = (F.length(digits).between(1, 6)) & (padded <= "10FFFF") & ~padded.between("00D800", "00DFFF")
    return F.decode(F.unhex(F.concat(F.lit("00"), F.when(known, padded).otherwise("00FFFD"))), "utf-32")


def decode_entities(text: Column) -> Column:
    """Decode named (``&uuml;``) and numeric (``&#233;``, ``&#xE9;``) references.

    Unknown names stay as written.  Texts without ``&`` skip the work.
    """
    refs = F.regexp_extract_all(text, F.lit(_ENTITY), 1)
    parts = F.split(text, _ENTITY, -1)
    names = _named_entities()

    def one(ref: Column) -> Column:
        is_hex = ref.startswith("#x") | ref.startswith("#X")
        is_dec = ref.startswith("#") & ~is_hex
        dec_hex = F.hex(F.coalesce(F.substr(ref, F.lit(2)).try_cast("bigint"), F.lit(0)))
        return (
            F.when(is_hex, _codepoint_to_text(F.substr(ref, F.lit(3))))
            .when(is_dec, _codepoint_to_text(dec_hex))
            .otherwise(F.coalesce(F.element_at(names, ref), F.concat(F.lit("&"), ref, F.lit(";"))))
        )

    decoded = F.transform(refs, one)
    joined = F.array_join(
        F.zip_with(parts, decoded, lambda p, d: F.concat(F.coalesce(p, F.lit("")), F.coalesce(d, F.lit("")))),
        "",
    )
    return F.when(F.instr(text, "&") > 0, joined).otherwise(text)


def strip_tags(html: Column) -> Column:
    """Remove every markup tag, keeping the text between tags."""
    return F.regexp_replace(html, "<(?=[A-Za-z/!?])" + TAG_REST + ">", "")


def squeeze_spaces(text: Column) -> Column:
    """Trim white space at both ends and make inner runs one space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def clean_cell_text(cell_html: Column) -> Column:
    """Cell text as a browser shows it: tags dropped, references decoded, spaces squeezed."""
    return squeeze_spaces(decode_entities(strip_tags(cell_html)))


def literal_replacement(text: Column) -> Column:
    """Escape ``\\`` and ``$`` so ``regexp_replace`` inserts the text literally."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("$"), F.lit("\\$"))
