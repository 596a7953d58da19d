"""Text trimming, normalisation and splitting."""

import sys
import unicodedata
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any whitespace character. By default, Spark's trim removes only U+0020.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The same characters listed explicitly, so trimming avoids a regex scan of the whole string.
WHITESPACE_CHARS = (
    " \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CHARS += "".join(map(chr, range(0x2000, 0x200B)))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.trim(text, F.lit(WHITESPACE_CHARS))


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    starts_with_visible_ascii = text.between("!", "~")
    return starts_with_visible_ascii | (F.ltrim(text, F.lit(WHITESPACE_CHARS)) != "")


def substring_before(text: Column, separator: str) -> Column:
    """Return the substring before the first separator, or the whole text if there is none."""
    return F.substring_index(text, separator, 1)


def substring_after(text: Column, separator: str) -> Column:
    """Return the substring after the first separator. The separator must be present."""
    return F.substr(text, F.instr(text, separator) + len(separator))


def words(text: Column) -> Column:
    """Split on spaces and drop empty tokens, preserving order."""
    return F.array_remove(F.split(text, " "), "")


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


@cache
def _build_combining_marks_pattern() -> str:
    marks = filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1)))
    return f"[{''.join(marks)}]"


def _build_ascii_folding_table() -> bytes:
    """Map each Latin-1 character to the single ASCII character it folds to, or else to itself."""

    def fold_code_point(code_point: int) -> int:
        decomposed = unicodedata.normalize("NFKD", chr(code_point).lower())
        unaccented = "".join(c for c in decomposed if not unicodedata.combining(c))
        return (
            ord(unaccented)
            if len(unaccented) == 1 and unaccented.isascii()
            else code_point
        )

    return bytes(map(fold_code_point, range(256)))


def fold(text: Column) -> Column:
    """Lowercase, decompose (NFKD) and strip combining marks: 'Nutrição' becomes 'nutricao'.

    Spark has no Unicode normalisation, so this runs in Python on Arrow batches. The UDF is a
    closure so that it is serialised by value and executors don't need the package installed.
    """
    marks_pattern = _build_combining_marks_pattern()
    folding_table = _build_ascii_folding_table()

    def decompose(value: str) -> str:
        """Lowercase and decompose a string, using a much faster lookup table for Latin-1 text."""
        translated = value.encode("latin-1", "ignore").translate(folding_table)
        if len(translated) == len(value) and translated.isascii():
            return translated.decode()
        return unicodedata.normalize("NFKD", value.lower())

    @F.arrow_udf("string")
    def fold_text(texts: pa.Array) -> pa.Array:
        decomposed = [t and decompose(t) for t in texts.to_pylist()]
        return pc.replace_substring_regex(
            pa.array(decomposed, texts.type), marks_pattern, ""
        )

    return fold_text(text)
