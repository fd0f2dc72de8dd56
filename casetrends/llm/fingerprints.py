"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A section ends at a blank line, a paragraph at a line break.  The digest of a paragraph covers its
text and white space, that of a section its paragraphs, and the root the sections.  So texts are
equal if their roots are, and where roots differ, the branches that differ lead to the edits.  Below
the paragraphs the tree keeps short hashes of pieces of up to eight words, which measure how alike
two texts are.  Everything is Spark expressions over one text at a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_WORDS = 8
# Each pattern takes up the whole text, white space included.
_SECTIONS = r"(?s).+?(?:\n[ \t\r]*+\n\s*+|\z)"
_PARAGRAPHS = r"[^\n]*+\n|[^\n]++"
_SENTENCES = r"(?s).+?(?:[.!?]\s++|\z)"
_PIECES = r"\s*+(?:\S++\s*+){1,%d}+" % PIECE_WORDS


def _parts(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _piece_hashes(paragraph: Column) -> Column:
    """Hashes of 24 bits of the pieces of a paragraph, each with its place in the sentence.

    The place keeps a word that fills a whole line from counting as a single piece.
    """
    def in_sentence(sentence: Column) -> Column:
        return F.transform(_parts(sentence, _PIECES),
                           lambda piece, i: F.pmod(F.hash(F.trim(piece), i), F.lit(1 << 24)))
    return F.flatten(F.transform(_parts(paragraph, _SENTENCES), in_sentence))


def merkle_tree(text: Column) -> Column:
    """(root, sections); a section is (digest, paragraphs), a paragraph (digest, pieces).

    A null text counts as empty.  An empty text has no sections.
    """
    def paragraph(part: Column) -> Column:
        return F.struct(F.sha2(part, 256).alias("digest"), _piece_hashes(part).alias("pieces"))

    def digest_of(parts: Column) -> Column:
        return F.sha2(F.array_join(F.transform(parts, lambda p: p["digest"]), ","), 256)

    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(_parts(text, _SECTIONS), lambda s: F.transform(_parts(s, _PARAGRAPHS), paragraph))
    sections = F.transform(paragraphs, lambda p: F.struct(digest_of(p).alias("digest"), p.alias("paragraphs")))
    # An array of one element carries the sections, so that they are computed once.
    return F.transform(F.array(sections), lambda s: F.struct(digest_of(s).alias("root"), s.alias("sections")))[0]


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root, then the sections, each its digest and its paragraphs with their pieces.

    Digests below the root are shortened to 16 digits.
    """
    def paragraph(p: Column) -> Column:
        return F.concat(F.left(p["digest"], F.lit(16)), F.lit("."), F.array_join(p["pieces"].cast("array<string>"), "."))

    def section(s: Column) -> Column:
        return F.concat(F.left(s["digest"], F.lit(16)), F.lit(":"),
                        F.array_join(F.transform(s["paragraphs"], paragraph), ","))
    return F.concat(tree["root"], F.lit("/"), F.array_join(F.transform(tree["sections"], section), "/"))


def _pieces(tree: Column) -> Column:
    return F.flatten(F.transform(tree["sections"], lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["pieces"]))))


def likeness(a: Column, b: Column) -> Column:
    """How much two trees have in common, from 0 to 1; 1 for equal texts only.

    Twice the number of pieces that both have, by the number that each has, repeated ones not counted.
    """
    mine, other = F.array_distinct(_pieces(a)), F.array_distinct(_pieces(b))
    shared = F.try_divide(2 * F.size(F.array_intersect(mine, other)), F.size(mine) + F.size(other))
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.least(F.coalesce(shared, F.lit(0.0)), F.lit(1 - 1e-9)))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """(section, paragraph) numbers from 0 of the paragraphs of ``new`` that ``old`` does not have.

    Sections that both have are passed over as a whole.
    """
    known = F.transform(old["sections"], lambda s: s["digest"])
    held = F.flatten(F.transform(old["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["digest"])))

    def changed(section: Column, i: Column) -> Column:
        numbered = F.transform(section["paragraphs"], lambda p, j: F.struct(
            i.alias("section"), j.alias("paragraph"), p["digest"].alias("digest")))
        fresh = F.filter(numbered, lambda p: ~F.array_contains(held, p["digest"]))
        places = F.transform(fresh, lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")))
        return F.when(~F.array_contains(known, section["digest"]), places).otherwise(F.slice(places, 1, 0))
    return F.flatten(F.transform(new["sections"], changed))
