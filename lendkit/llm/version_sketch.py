"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table of the document's paragraph digests.
Every digest is added to three cells, each of which keeps a count, the digests' exclusive or
and that of their checks.  Subtracting two fingerprints cancels what the versions share;
cells that are left with a single digest are then peeled off one after another.  Where that
gets stuck, larger tables are tried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 3
#: Cells of a fingerprint, of which only those in use are kept.  Versions that differ in a few
#: thousand paragraphs fit, and nearly all digests are alone in a cell, so that one round peels all.
CELLS = 12_288
RETRIES = 2
PEEL_ROUNDS = 12
#: Paragraphs end with a line or a sentence.  Looking for white space first makes the search faster.
PARAGRAPH_END = r"(?=\s)(?:\s*\n\s*|(?<=[.!?])\s+)"
CELL = "struct<cell:bigint,n:bigint,key:bigint,check:bigint>"


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; none for a NULL or blank text.

    Texts of every length are cut alike, so that versions of different length stay comparable.
    """
    parts = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _check(key: Column) -> Column:
    return F.xxhash64(key, F.lit("check")).bitwiseAND(F.lit(0xFFFFFFFF))


def _entries(key: Column, n: Column, cells: Column) -> Column:
    """The three single-digest cells that adding ``key`` ``n`` times changes."""
    size = (cells / HASHES).cast("long")
    place = lambda j: F.pmod(F.xxhash64(key, F.lit(j)), size) + j * size
    return F.array(
        *(F.struct(place(j).alias("cell"), n.alias("n"), key.alias("key"), _check(key).alias("check")) for j in range(HASHES))
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once: an array of one element gives it a name."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _combined(entries: Column) -> Column:
    """One cell for all entries of a cell; those that cancel out are left out.

    The time grows with the number of entries, however many cells there are.
    """
    none = F.lit(0).cast("long")

    def merged(same: Column) -> Column:
        xor = lambda name: F.aggregate(same, none, lambda total, e: total.bitwiseXOR(e[name])).alias(name)
        n = F.aggregate(same, none, lambda total, e: total + e["n"]).alias("n")
        return F.struct(F.get(same, F.lit(0))["cell"].alias("cell"), n, xor("key"), xor("check"))

    def cells(ordered: Column) -> Column:
        new = lambda e, i: F.when((i == 0) | (F.get(ordered, i - 1)["cell"] != e["cell"]), i)
        return _with(F.array_compact(F.transform(ordered, new)), lambda firsts: F.transform(firsts, cell(ordered, firsts)))

    def cell(ordered: Column, firsts: Column) -> Callable[[Column, Column], Column]:
        end = lambda k: F.coalesce(F.get(firsts, k + 1), F.size(ordered))
        several = lambda first, k: _with(F.slice(ordered, first + 1, end(k) - first), merged)
        return lambda first, k: F.when(end(k) - first == 1, F.get(ordered, first)).otherwise(several(first, k))

    full = lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0)
    return F.filter(_with(F.sort_array(entries), cells), full)


def sketch(digests: Column, cells: Column | int = CELLS) -> Column:
    """The table of ``digests`` as an array of its cells that aren't empty."""
    cells = cells if isinstance(cells, Column) else F.lit(cells)
    one = F.lit(1).cast("long")
    return _combined(F.flatten(F.transform(digests, lambda d: _entries(d, one, cells))))


def sketch_text(cells: Column) -> Column:
    """A sketch as a string: for each cell its number, count, digest and check in hexadecimal."""
    digits = lambda value, n: F.lpad(F.hex(value), n, "0")
    cell = lambda c: F.concat(digits(c["cell"], 4), digits(c["n"], 4), digits(c["key"], 16), digits(c["check"], 8))
    return F.lower(F.array_join(F.transform(cells, cell), ""))


def peel(left: Column, right: Column, cells: Column | int = CELLS) -> Column:
    """Digests that only one of two sketches has, as a struct of the arrays ``left`` and ``right``.

    NULL if the difference can't be peeled off completely.
    """
    cells = cells if isinstance(cells, Column) else F.lit(cells)
    negative = F.transform(right, lambda c: c.withField("n", -c["n"]))
    both = lambda found: F.concat(found["left"], found["right"])

    def alone(table: Column, n: int) -> Column:
        """Digests that are the only one in some cell, ``n`` times."""
        single = F.filter(table, lambda c: (c["n"] == n) & (c["check"] == _check(c["key"])))
        return F.array_distinct(F.transform(single, lambda c: c["key"]))

    def removed(table: Column, pure: Column) -> Column:
        """What remains without the digests ``pure``; their exclusive or tells if that is nothing."""
        change = lambda side, n: F.flatten(F.transform(pure[side], lambda k: _entries(k, F.lit(n).cast("long"), cells)))
        xor = lambda keys: F.aggregate(keys, F.lit(0).cast("long"), lambda total, key: total.bitwiseXOR(key))
        first = F.transform(F.filter(table, lambda c: c["cell"] < cells / HASHES), lambda c: c["key"])
        rest = lambda: _combined(F.concat(table, change("left", -1), change("right", 1)))
        return F.when(xor(first) == xor(both(pure)), F.array().cast(f"array<{CELL}>")).otherwise(rest())

    def once(state: Column, _: Column) -> Column:
        pure = F.struct(alone(state["cells"], 1).alias("left"), alone(state["cells"], -1).alias("right"))
        found = lambda p, side: F.concat(state[side], p[side]).alias(side)
        after = lambda p: F.struct(removed(state["cells"], p).alias("cells"), found(p, "left"), found(p, "right"))
        # An array of one element gives its value a name, so that it is computed once.
        step = F.transform(F.array(pure), lambda p: F.when(F.size(both(p)) == 0, state).otherwise(after(p)))
        return F.when(F.size(state["cells"]) == 0, state).otherwise(F.get(step, F.lit(0)))

    none = F.array().cast("array<bigint>")
    start = F.struct(_combined(F.concat(left, negative)).alias("cells"), none.alias("left"), none.alias("right"))
    found = lambda state: F.when(F.size(state["cells"]) == 0, F.struct(state["left"], state["right"]))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, once, found)


def compare_versions(left: Column, right: Column, left_sketch: Column, right_sketch: Column) -> Column:
    """Paragraph digests that differ between two versions, as ``peel`` returns them.

    ``left`` and ``right`` are the versions' digests.  Their fingerprints are compared first;
    larger tables that fit all digests of both follow only on failure, and in the end the digests
    themselves.
    """
    tries = [peel(left_sketch, right_sketch)]
    for n in range(RETRIES):
        cells = HASHES * (F.size(left) + F.size(right) + 16) * 4 ** (n + 1)
        tries.append(peel(sketch(left, cells), sketch(right, cells), cells))
    exact = F.struct(F.array_except(left, right).alias("left"), F.array_except(right, left).alias("right"))
    return F.coalesce(*tries, exact)


def likeness(left: Column, right: Column, differing: Column) -> Column:
    """Share of both versions' paragraphs that they have in common; 1 if neither has any."""
    both, apart = F.size(left) + F.size(right), F.size(differing["left"]) + F.size(differing["right"])
    return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))


def fingerprint_versions(versions: DataFrame, text_cols: list[str]) -> DataFrame:
    """Add for each text column ``x`` the array ``x_digests`` and the table ``x_sketch``.

    Equal texts have equal fingerprints; a NULL text has that of the empty text.
    """
    digests = versions.select("*", *(paragraph_digests(F.col(c)).alias(f"{c}_digests") for c in text_cols))
    return digests.select("*", *(sketch(F.col(f"{c}_digests")).alias(f"{c}_sketch") for c in text_cols))
