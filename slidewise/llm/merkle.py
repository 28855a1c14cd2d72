"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text, as column expressions.

A section ends after one or more blank lines, a paragraph after its line
break; both keep their line breaks, so that texts are equal exactly if their
roots are.  Below a paragraph lie its pieces, cut in front of every word whose
hash says so.  An inserted word therefore changes the piece around it and no
other, and the pieces' hashes show how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\n)(?=[^\n])"
PARAGRAPH_END = r"(?<=\n)(?=[\s\S])"
PIECE_WORDS = 4  # words in a piece, on average
ROOT_DIGITS = 64
SKETCH_SIZE = 64  # piece hashes in a fingerprint
PIECE_DIGITS = 8


def pieces(paragraph: Column) -> Column:
    """The paragraph's pieces in order. Two paragraphs have the same pieces exactly if they are equal.

    Cuts are marked by line breaks, which a paragraph holds at its very end only.
    """
    marked = F.transform(F.split(paragraph, " ", -1), lambda word: F.when(
        (word != "") & (F.xxhash64(word) % PIECE_WORDS == 0), F.concat(F.lit("\n"), word)).otherwise(word))
    return F.split(F.array_join(marked, " "), "\n", -1)


def merkle_tree(text: Column) -> Column:
    """Array of sections: each has its ``hash`` and ``paragraphs``, and those have ``hash`` and ``pieces`` (SHA-256, hex).

    A null text has the tree of an empty one. An empty piece has a null hash.
    """
    def node(kind: str, hashes: Column) -> Column:
        return F.sha2(F.concat(F.lit(kind), F.array_join(hashes, " ", "-")), 256)

    def leaf(piece: Column) -> Column:
        return F.when(piece != "", F.sha2(piece, 256))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END, -1), lambda section: F.transform(
        F.split(section, PARAGRAPH_END, -1), lambda paragraph: F.transform(pieces(paragraph), leaf)))
    hashed = F.transform(sections, lambda section: F.transform(section, lambda leaves: F.struct(
        node("paragraph ", leaves).alias("hash"), leaves.alias("pieces"))))
    return F.transform(hashed, lambda paragraphs: F.struct(
        node("section ", paragraphs["hash"]).alias("hash"), paragraphs.alias("paragraphs")))


def fingerprint(sections: Column) -> Column:
    """The tree's root, followed by the smallest hashes of its pieces, as hex digits of bounded length.

    Equal texts have equal fingerprints, and different texts different ones.
    """
    def digest(tree: Column) -> Column:
        root = F.sha2(F.concat(F.lit("text "), F.array_join(tree["hash"], " ")), 256)
        leaves = F.flatten(F.flatten(F.transform(tree, lambda section: section["paragraphs"]["pieces"])))
        short = F.transform(F.array_compact(leaves), lambda leaf: F.substring(leaf, 1, PIECE_DIGITS))
        return F.concat(root, F.array_join(F.slice(F.sort_array(F.array_distinct(short)), 1, SKETCH_SIZE), ""))

    return F.get(F.transform(F.array(sections), digest), F.lit(0))  # works the tree out only once


def likeness(one: Column, other: Column) -> Column:
    """Twice the shared pieces over all pieces of both texts, read from two fingerprints: 0 to 1.

    Exact for texts whose pieces all fit into the fingerprints, else estimated
    from the smallest hashes of both. Texts without any piece are alike.
    """
    def sketch(print_: Column) -> Column:
        return F.regexp_extract_all(F.substring(print_, F.lit(ROOT_DIGITS + 1), F.length(print_)),
                                    F.lit("[0-9a-f]{%d}" % PIECE_DIGITS), F.lit(0))

    def compare(both: Column) -> Column:
        whole = (F.size(both["one"]) < SKETCH_SIZE) & (F.size(both["other"]) < SKETCH_SIZE)
        union = F.sort_array(F.array_union(both["one"], both["other"]))
        smallest = F.when(whole, union).otherwise(F.slice(union, 1, SKETCH_SIZE))
        shared = F.size(F.array_intersect(F.array_intersect(both["one"], both["other"]), smallest))
        return F.when(F.size(union) == 0, 1.0).otherwise(2.0 * shared / (F.size(smallest) + shared))

    return F.when(one == other, 1.0).otherwise(F.get(F.transform(
        F.array(F.struct(sketch(one).alias("one"), sketch(other).alias("other"))), compare), F.lit(0)))


def _middle(nodes: Column, others: Column) -> Column:
    """``nodes`` without what both arrays begin with and end with; nodes are compared by ``hash``."""
    def alike(a: Column, b: Column) -> Column:
        """How many nodes agree from the start."""
        differ = F.array_position(F.zip_with(a["hash"], b["hash"], lambda x, y: ~x.eqNullSafe(y)), True)
        return F.when(differ > 0, differ.cast("int") - 1).otherwise(F.size(a))

    start = alike(nodes, others)
    end = F.least(alike(F.reverse(nodes), F.reverse(others)), F.least(F.size(nodes), F.size(others)) - start)
    return F.slice(nodes, start + 1, F.size(nodes) - start - end)


def changed_paragraphs(sections: Column, others: Column) -> Column:
    """Array of ``tree, section, paragraph`` (from 0): the paragraphs of each tree that the other one lacks.

    Tree 0 is the first, so that its places were removed or changed, and those
    of tree 1 added or changed. Branches with equal hashes at the start and end
    are skipped unread, so inserted paragraphs don't move the rest. Where
    paragraphs only changed places, or repeat others, all between the equal
    ends are given.
    """
    def placed(tree: Column) -> Column:
        return F.transform(tree, lambda section, at: F.struct(
            section["hash"].alias("hash"), at.alias("at"), section["paragraphs"].alias("paragraphs")))

    def flat(tree: Column) -> Column:
        return F.flatten(F.transform(tree, lambda section: F.transform(section["paragraphs"], lambda paragraph, at: F.struct(
            paragraph["hash"].alias("hash"), section["at"].alias("section"), at.alias("paragraph")))))

    def let(first: Column, second: Column, body) -> Column:
        return F.get(F.transform(F.array(F.struct(first.alias("a"), second.alias("b"))),
                                 lambda pair: body(pair["a"], pair["b"])), F.lit(0))

    def listed(a: Column, b: Column) -> Column:
        def places(tree: int, nodes: Column) -> Column:
            return F.transform(nodes, lambda node: F.struct(F.lit(tree).alias("tree"), node["section"].alias("section"),
                                                            node["paragraph"].alias("paragraph")))

        lacking = F.concat(places(0, F.filter(a, lambda node: ~F.array_contains(b["hash"], node["hash"]))),
                           places(1, F.filter(b, lambda node: ~F.array_contains(a["hash"], node["hash"]))))
        return F.when(F.size(lacking) > 0, lacking).otherwise(F.concat(places(0, a), places(1, b)))

    return let(placed(sections), placed(others), lambda a, b: let(
        flat(_middle(a, b)), flat(_middle(b, a)), lambda c, d: let(_middle(c, d), _middle(d, c), listed)))
