"""String helpers: Unicode-aware strip, HTML cleaning, prompt-safe text, chunking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, so strips match str.strip().
UNICODE_SPACES = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")

# The same set as a Java regex character class.
WS_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# White space within a line.
INLINE_WS = WS_CLASS.replace(r"\n", "")

# HTML entities decoded after tags are removed, in this order, each once.
HTML_ENTITIES = [("&#39;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"),
                 ("&nbsp;", " ")]


def ustrip(c: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.btrim(c, F.lit(UNICODE_SPACES))


def collapse_ws(c: Column) -> Column:
    """Replace each run of Unicode white space with one space."""
    return F.regexp_replace(c, F.lit(WS_CLASS + "+"), F.lit(" "))


def clean_html(c: Column, decode_entities: bool = True) -> Column:
    """Tags become one space each; five entities are decoded once; then strip."""
    out = F.regexp_replace(F.coalesce(c, F.lit("")), F.lit("<[^>]+>"), F.lit(" "))
    if decode_entities:
        for entity, char in HTML_ENTITIES:
            out = F.replace(out, F.lit(entity), F.lit(char))
    return ustrip(out)


def sanitize(c: Column, drop_backslash: bool = False) -> Column:
    """Make text safe inside a prompt.

    Double quotes become apostrophes, braces become parentheses, angle
    brackets (and optionally backslashes) are deleted, white-space runs
    collapse to one space, and the ends are stripped. Null becomes empty.
    """
    src, dst = '"{}<>', "'()"
    if drop_backslash:
        src += "\\"
    out = F.translate(F.coalesce(c, F.lit("")), src, dst)
    return ustrip(collapse_ws(out))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions referenced inside a higher-order function's lambda are
    evaluated once per element; binding them first avoids that.
    """
    return F.get(F.transform(F.array(value), body), 0)


def chunk_pieces(text: Column, size: int = 300, overlap: int = 50,
                 min_chars: int = 20) -> Column:
    """Overlapping character windows of ``text`` as an array, in order.

    Windows start every ``size - overlap`` characters while the start is inside
    the text; each window is stripped and kept only if longer than
    ``min_chars``. Lengths count code points.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be in [0, size)")
    step = size - overlap

    def windows(t: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.length(t), F.lit(1)) - 1, F.lit(step))
        pieces = F.transform(starts, lambda s: ustrip(F.substr(t, s + 1, F.lit(size))))
        return F.filter(pieces, lambda p: F.length(p) > min_chars)
    return let(F.coalesce(text, F.lit("")), windows)


def file_stem(name: Column) -> Column:
    """File name without its last '.' and what follows."""
    return F.regexp_replace(name, F.lit(r"\.[^.]*$"), F.lit(""))


def file_lead_id(name: Column) -> Column:
    """Lead id in a file name: the second '_' token up to its first '.'.

    A non-empty run of ASCII digits gives its base-10 value, anything else 0.
    """
    head = F.substring_index(F.get(F.split(name, "_"), F.lit(1)), ".", 1)
    value = F.when(head.rlike("^[0-9]+$"), head.try_cast("bigint"))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def excerpt(c: Column, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substr(c, F.lit(1), F.lit(n))
