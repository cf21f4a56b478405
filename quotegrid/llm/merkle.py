"""Merkle trees over the sections and paragraphs of documents.

A text is cut into sections at blank lines, into paragraphs at line ends, and
into clauses after punctuation.  Clauses are the leaves; every node is the
hash of its children, up to the root.  Equal roots mean equal texts, and where
roots differ, so do the branches that lead to an edit.

Everything here builds Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_END = "\n\n"
PARAGRAPH_END = "\n"
CLAUSE_END = r"(?<=[.,;:!?]) "

# Hexadecimal digits of a leaf's hash that the fingerprint carries.
LEAF_DIGITS = 12


def _leaf(clause: Column) -> Column:
    return F.substring(F.sha2(clause, 256), 1, LEAF_DIGITS)


def _paragraph(paragraph: Column) -> Column:
    return F.array_join(F.transform(F.split(paragraph, CLAUSE_END), _leaf), "")


def _section(section: Column) -> Column:
    return F.array_join(F.transform(F.split(section, PARAGRAPH_END), _paragraph), ",")


def _node(children: Column, separator: str) -> Column:
    return F.sha2(F.array_join(F.transform(F.split(children, separator), lambda c: F.sha2(c, 256)), ""), 256)


def tree(text: Column) -> Column:
    """The leaves of a text's tree: sections by ``;``, paragraphs by ``,``.

    A null text counts as empty, which is one section with one empty leaf.
    """
    sections = F.split(F.coalesce(text, F.lit("")), SECTION_END)
    return F.array_join(F.transform(sections, _section), ";")


def fingerprint(leaves: Column) -> Column:
    """The root's hash, a colon, and the leaves it was computed from."""
    root = F.sha2(F.array_join(F.transform(F.split(leaves, ";"), lambda s: _node(s, ",")), ""), 256)
    return F.concat_ws(":", root, leaves)


def likeness(left: Column, right: Column) -> Column:
    """Share of leaves that two fingerprints have in common, from 0 to 1.

    Equal roots settle it at once; leaves that repeat within a text count once.
    """

    def leaves(print_: Column) -> Column:
        joined = F.regexp_replace(F.substring_index(print_, ":", -1), "[,;]", "")
        return F.array_distinct(F.regexp_extract_all(joined, F.lit(f"[0-9a-f]{{{LEAF_DIGITS}}}"), F.lit(0)))

    a, b = leaves(left), leaves(right)
    shared = F.size(F.array_intersect(a, b))
    return F.when(left == right, 1.0).otherwise(2.0 * shared / (F.size(a) + F.size(b)))


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), function)[0]


def _changed_range(old: Column, new: Column) -> Column:
    """Where two lists differ: ``first`` place, and how many were ``removed`` and ``added`` there."""

    def alike(a: Column, b: Column) -> Column:
        unlike = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
        return F.when(unlike == 0, F.size(a)).otherwise(unlike - 1).cast("int")

    def between(ends: Column) -> Column:
        before, after = ends["before"], F.least(ends["after"], F.size(old) - ends["before"], F.size(new) - ends["before"])
        return F.struct(
            before.alias("first"), (F.size(old) - before - after).alias("removed"), (F.size(new) - before - after).alias("added")
        )

    return _let(F.struct(alike(old, new).alias("before"), alike(F.reverse(old), F.reverse(new)).alias("after")), between)


def edits(before: Column, after: Column) -> Column:
    """Where one text was edited to become another, by their fingerprints.

    One entry per place: from ``paragraph`` of ``section`` on (both from 0),
    ``removed`` paragraphs gave way to ``added`` ones.  Sections that are alike at
    the start and the end are passed over.  Those between are compared one by
    one, or as a whole if their number changed; paragraphs are then counted
    from the first of these sections.  Several edits within a section are
    reported as the range from the first to the last.  The time grows with the
    length of the texts only.
    """

    def sections(print_: Column) -> Column:
        return F.split(F.substring_index(print_, ":", -1), ";")

    def pairs(texts: Column) -> Column:
        def cut(place: Column) -> Column:
            old = F.slice(texts["old"], place["first"] + 1, place["removed"])
            new = F.slice(texts["new"], place["first"] + 1, place["added"])
            whole = F.struct(F.lit(0).alias("number"), F.array_join(old, ",").alias("old"), F.array_join(new, ",").alias("new"))
            single = F.transform(
                F.arrays_zip(old.alias("old"), new.alias("new")),
                lambda pair, number: F.struct(number.alias("number"), pair["old"].alias("old"), pair["new"].alias("new")),
            )
            chosen = F.when(place["removed"] == place["added"], single).otherwise(F.array(whole))
            return F.transform(
                F.filter(chosen, lambda pair: pair["old"] != pair["new"]),
                lambda pair: F.struct((place["first"] + pair["number"]).alias("section"), pair["old"].alias("old"), pair["new"].alias("new")),
            )

        return _let(_changed_range(texts["old"], texts["new"]), cut)

    def place(pair: Column) -> Column:
        # No section at all has no paragraphs, while an empty one has one.
        def paragraphs(section: Column) -> Column:
            return F.filter(F.split(section, ","), lambda paragraph: paragraph != "")

        def named(found: Column) -> Column:
            return F.struct(
                pair["section"].alias("section"), found["first"].alias("paragraph"), found["removed"].alias("removed"), found["added"].alias("added")
            )

        lists = F.struct(paragraphs(pair["old"]).alias("old"), paragraphs(pair["new"]).alias("new"))
        return _let(_let(lists, lambda both: _changed_range(both["old"], both["new"])), named)

    texts = F.struct(sections(before).alias("old"), sections(after).alias("new"))
    return F.transform(_let(texts, pairs), place)


def with_fingerprints(rows: DataFrame, **texts: str) -> DataFrame:
    """Add one fingerprint column per keyword, of the text column it names.

    Works row by row: repeated rows, null texts (as empty) and very long texts
    need nothing special, and other columns stay.
    """
    named = {f"{name}_leaves": tree(F.col(column)) for name, column in texts.items()}
    rows = rows.withColumns(named)
    rows = rows.withColumns({name: fingerprint(F.col(f"{name}_leaves")) for name in texts})
    return reduce(DataFrame.drop, named, rows)
