"""Column functions for text: blank tests, sentence splitting, word counts,
greedy passage packing and word tokens.

Everything here builds native Spark expressions (regular expressions and
higher-order array functions), so it runs inside whole-stage code generation
on the executors and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, the set a strict trim removes at both ends.
_CTRL = "".join(chr(i) for i in range(0x21))

# Whitespace under the Unicode rule: U+0009-U+000D, U+001C-U+001F and the
# separators Zs, Zl, Zp, except the no-break spaces U+00A0, U+2007, U+202F.
_UNICODE_BLANK = r"^[\t-\r\x1C-\x1F\p{Z}&&[^\u00A0\u2007\u202F]]*\z"

# ASCII whitespace that separates words: space, tab, LF, VT, FF, CR.
_WORD_SEP = r"[ \t\n\x0B\f\r]+"

# Sentence ends.  A cut is marked by U+001E and "m"; a U+001E of the text itself reads
# U+001E and "e" meanwhile, so it stays in its sentence.
_ESCAPE = "\u001e"
_MARK = _ESCAPE + "m"
# (1) ! ? and the fullwidth ！？。, any run of . ! ? quotes and closing
#     brackets right after them, then any whitespace: always a cut.
_END_STRONG = r"([!?。！？][.!?。！？．\"'\p{Pe}\p{Pf}]*[\t\n\f\r\p{Zs}]*)"
# (2) a period (or fullwidth ．) with following closers, whitespace, then
#     optional opening quotes or brackets and an upper-case, title-case or
#     caseless letter: a cut before the opening quotes.
_END_PERIOD = (
    r"([.．][.．\"'\p{Pe}\p{Pf}]*[\t\n\f\r\p{Zs}]+)"
    r"([\"'\p{Ps}\p{Pi}]*[\p{Lu}\p{Lt}\p{Lo}])"
)
# (3) the paragraph separator U+2029.
_END_PARAGRAPH = r"\u2029"
# All three in one pattern, so the text is scanned once: group 1 is a strong
# end or U+2029 (cut after it); groups 2 and 3 are a period end and the letter
# that follows it (cut between them).  An unmatched group adds nothing to the
# replacement.  Most characters can't begin an end, which one look ahead tells.
_ENDS = r"(?=[!?。！？.．\u2029])(?:(" + _END_STRONG[1:-1] + "|" + _END_PARAGRAPH + ")|" + _END_PERIOD + ")"

# Tokens: maximal runs of Unicode letters and decimal digits.
_TOKEN = r"[\p{L}\p{Nd}]+"


def strict_trim(c: Column) -> Column:
    """Remove every character U+0000..U+0020 from both ends (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(_CTRL))


def is_blank_strict(c: Column) -> Column:
    """Null, or empty after :func:`strict_trim` (tab, newline, U+001F count;
    U+00A0, U+0085 and U+3000 do not)."""
    return c.isNull() | (strict_trim(c) == F.lit(""))


def is_blank_unicode(c: Column) -> Column:
    """Null, or only Unicode whitespace as defined by ``_UNICODE_BLANK``."""
    return c.isNull() | c.rlike(_UNICODE_BLANK)


def sentences(c: Column) -> Column:
    """Split a text into sentences with US-English rules for every language.

    Pieces keep their punctuation and inner text; each is strictly trimmed and
    empty pieces are dropped.  A newline alone never ends a sentence.  Null or
    blank text gives an empty array.
    """
    marked = F.regexp_replace(F.replace(c, F.lit(_ESCAPE), F.lit(_ESCAPE + "e")), _ENDS, "$1$2" + _MARK + "$3")
    pieces = F.transform(F.split(marked, _MARK), lambda s: strict_trim(F.replace(s, F.lit(_ESCAPE + "e"), F.lit(_ESCAPE))))
    kept = F.filter(pieces, lambda s: s != F.lit(""))
    return F.coalesce(kept, F.array().cast("array<string>"))


def word_count(c: Column) -> Column:
    """Pieces left after splitting an already trimmed text on ASCII whitespace."""
    return F.size(F.split(c, _WORD_SEP)).cast("int")


PASSAGE_TYPE = "array<struct<passage:string,words:int>>"


def pack_passages(sents: Column, max_words: int) -> Column:
    """Greedily pack an ordered array of sentences into passages.

    A sentence joins the open passage while the passage stays within
    ``max_words``; otherwise the passage closes and the sentence opens the next
    one, so a sentence longer than the limit stands alone.  Sentences are
    joined with one space.  Result: ``array<struct<passage, words>>``.

    The fold is sequential within one document and parallel across documents;
    it runs in the row, with no shuffle.
    """
    items = F.transform(sents, lambda s: F.struct(s.alias("s"), word_count(s).alias("w")))
    start = F.struct(
        F.array().cast(PASSAGE_TYPE).alias("done"),
        F.lit("").alias("cur"),
        F.lit(0).alias("n"),
    )

    def step(acc: Column, x: Column) -> Column:
        close = (acc["n"] > 0) & (acc["n"] + x["w"] > F.lit(max_words))
        closed = F.struct(
            F.array_append(acc["done"], F.struct(acc["cur"].alias("passage"), acc["n"].alias("words"))).alias("done"),
            x["s"].alias("cur"),
            x["w"].alias("n"),
        )
        grown = F.struct(
            acc["done"].alias("done"),
            F.when(acc["n"] > 0, F.concat(acc["cur"], F.lit(" "), x["s"])).otherwise(x["s"]).alias("cur"),
            (acc["n"] + x["w"]).alias("n"),
        )
        return F.when(close, closed).otherwise(grown)

    def finish(acc: Column) -> Column:
        last = F.struct(acc["cur"].alias("passage"), acc["n"].alias("words"))
        return F.when(acc["n"] > 0, F.array_append(acc["done"], last)).otherwise(acc["done"])

    return F.aggregate(items, start, step, finish)


def tokens(c: Column) -> Column:
    """Lower-cased letter and digit runs of a text (empty array for null)."""
    found = F.regexp_extract_all(c, F.lit(_TOKEN), 0)
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))
