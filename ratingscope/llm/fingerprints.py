"""Merkle-tree fingerprints of documents, from built-in functions only.

A paragraph is a line, hashed from its sentences. A section is a run of paragraphs that ends at a
blank one or at one whose hash is small. Since content decides where sections end, an insertion
leaves the sections after it as they were. The root is hashed from the sections.

Equal roots mean equal texts, and the branches in which two trees differ show where the edits are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.corpus import text_or_empty
from ratingscope.llm.expressions import let

# One in eight hexadecimal hashes sorts before this, so sections average eight paragraphs.
_SECTION_BOUNDARY = "2"


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add each document's Merkle `tree` and its root, the `fingerprint`. Nothing is shuffled.

    A null text has the fingerprint of the empty one. Rows are treated one by one, so ids and
    repeats do not matter; columns with the added names are replaced.
    """
    with_tree = docs.withColumn("tree", build_merkle_tree(text_or_empty()))
    return with_tree.withColumn("fingerprint", F.col("tree.root"))


def build_merkle_tree(text: Column) -> Column:
    """A struct of `root`, `sections` (hash, first, count) and `paragraphs` (hash, sentences)."""

    def paragraph(line: Column) -> Column:
        return let(
            F.transform(
                F.split(line, r"\. "), lambda sentence: _hash("sentence", sentence)
            ),
            lambda sentences: F.struct(
                _hash("paragraph", sentences).alias("hash"),
                sentences.alias("sentences"),
                (F.btrim(line, F.lit(" \t\r")) == "").alias("blank"),
            ),
        )

    def tree(paragraphs: Column) -> Column:
        return let(
            _build_sections(paragraphs),
            lambda sections: F.struct(
                _hash("root", sections["hash"]).alias("root"),
                sections.alias("sections"),
                paragraphs.alias("paragraphs"),
            ),
        )

    return let(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph), tree)


def tree_similarity(tree: Column, other: Column) -> Column:
    """The share of their distinct nodes that two trees have in common: 1 only for equal texts."""

    def dice(both: Column) -> Column:
        shared = F.size(F.array_intersect(both[0], both[1]))
        return 2 * shared / (F.size(both[0]) + F.size(both[1]))

    different = let(F.array(_node_hashes(tree), _node_hashes(other)), dice)
    return F.when(tree["root"] == other["root"], 1.0).otherwise(different)


def find_changed_paragraphs(tree: Column, before: Column) -> Column:
    """The numbers, from 0, of the paragraphs in `tree` that were added or edited since `before`.

    Only sections whose hashes differ are opened. A paragraph that was added several times is
    reported at its first place. Swap the trees to find what was removed.
    """
    changed = _first_unmatched_positions(
        _find_differing_leaves(tree, before), _find_differing_leaves(before, tree)
    )
    return F.when(
        tree["root"] == before["root"], F.array().cast("array<int>")
    ).otherwise(changed)


def _hash(level: str, content: Column) -> Column:
    """Hash a text or an array of hashes. The level keeps a text from posing as an inner node."""
    return F.sha2(F.concat_ws(":", F.lit(level), content), 256)


def _build_sections(paragraphs: Column) -> Column:
    def end_after(paragraph: Column, at: Column) -> Column:
        is_last = at + 1 == F.size(paragraphs)
        return F.when(
            is_last | paragraph["blank"] | (paragraph["hash"] < _SECTION_BOUNDARY),
            at + 1,
        )

    def between(ends: Column) -> Column:
        def section(end: Column, at: Column) -> Column:
            first = F.coalesce(F.get(ends, at - 1), F.lit(0))
            digest = _hash(
                "section", F.slice(paragraphs, first + 1, end - first)["hash"]
            )
            count = (end - first).alias("count")
            return F.struct(digest.alias("hash"), first.alias("first"), count)

        return F.transform(ends, section)

    return let(F.array_compact(F.transform(paragraphs, end_after)), between)


def _node_hashes(tree: Column) -> Column:
    sentences = F.flatten(tree["paragraphs"]["sentences"])
    inner = F.concat(
        F.array(tree["root"]), tree["sections"]["hash"], tree["paragraphs"]["hash"]
    )
    return F.array_union(inner, sentences)


def _with_position(node: Column, place: Column) -> Column:
    return F.struct(node["hash"].alias("hash"), place.alias("place"))


def _find_differing_leaves(tree: Column, other: Column) -> Column:
    """The hashes and numbers of the paragraphs in those sections of `tree` that `other` lacks."""

    def numbers(place: Column) -> Column:
        section = tree["sections"][place]
        return F.sequence(section["first"], section["first"] + section["count"] - 1)

    opened = _first_unmatched_positions(
        F.transform(tree["sections"], _with_position), other["sections"]
    )
    inside = F.flatten(F.transform(opened, numbers))
    return F.transform(
        inside, lambda number: _with_position(tree["paragraphs"][number], number)
    )


def _first_unmatched_positions(nodes: Column, known: Column) -> Column:
    """The first place of each hash in `nodes` that is not `known`, found by sorting both."""

    def leading(merged: Column) -> Column:
        def is_new(node: Column, at: Column) -> Column:
            return (node["place"] >= 0) & ~F.get(merged, at - 1)["hash"].eqNullSafe(
                node["hash"]
            )

        return F.sort_array(F.filter(merged, is_new)["place"])

    blockers = F.transform(known, lambda node: _with_position(node, F.lit(-1)))
    return let(F.sort_array(F.concat(nodes, blockers)), leading)
