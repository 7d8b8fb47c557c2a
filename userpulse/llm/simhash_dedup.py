"""Near-duplicate detection by SimHash with a popcount grid.

A fingerprint of 64 bits is cut into two-bit segments and mapped to the number of set bits
in each. The Manhattan distance between two such vectors never exceeds the number of
differing bits, so fingerprints that are close in bits are close in the grid of vectors.
Near vectors are found by a range join on that grid, and their fingerprints are then
compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.llm.components import components
from userpulse.llm.tables import LOWER, UPPER, stored

SHINGLE_WORDS, MAX_BITS = 4, 4
SEGMENTS = 32
# Grid cells with more fingerprints are searched breadth first.
SMALL_CELL = 16
_LOWERED = bytes.maketrans(UPPER.encode(), LOWER.encode())


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included (no words: 0)."""
    words = (text or "").encode().translate(_LOWERED).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last, strict=True)], dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        set_bits += np.unpackbits(hashes[at : at + 65_536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint_udf(shingle: int = SHINGLE_WORDS):
    """A column function that gives a text's fingerprint as a signed number."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of


def popcounts(prints: np.ndarray) -> np.ndarray:
    """The set bits in each two-bit segment of unsigned fingerprints, one row for each."""
    shifts = np.arange(0, 64, 64 // SEGMENTS, dtype=np.uint64)
    return np.bitwise_count((prints[:, None] >> shifts) & np.uint64(3)).astype(np.int64)


def search_plan(max_bits: int) -> list[tuple[slice, int]]:
    """Segments to look at and the distance to look for in them.

    Two vectors within ``max_bits`` are within the first distance in the first part or
    within the second in the second part, since both distances plus one add up to one
    more than ``max_bits`` allows.
    """
    if max_bits > 9:
        raise ValueError("the grid finds fingerprints that differ in 9 bits at most")
    if max_bits < 1:
        return [(slice(0, SEGMENTS), 0)]
    near, nearer = max_bits // 2, max_bits - 1 - max_bits // 2
    middle = SEGMENTS // 2 + 2 * (near > nearer)
    return [(slice(0, middle), near), (slice(middle, SEGMENTS), nearer)]


def grid_cells(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) such that fingerprints within ``max_bits`` share a cell at least.

    Vectors within distance r meet half way: each takes the cells up to r // 2 steps away
    and, if r is odd, those one more step down.
    """
    counts = popcounts(prints)
    rows, cells = [], []
    for part, (segments, distance) in enumerate(search_plan(max_bits)):
        vectors = counts[:, segments]
        places = 3 ** np.arange(vectors.shape[1], dtype=np.int64)
        home = vectors @ places * 2 + part
        up, down = vectors < 2, vectors > 0
        moves = [(i, +1) for i in range(len(places))] + [(i, -1) for i in range(len(places))]
        free = {(i, way): (up if way > 0 else down)[:, i] for i, way in moves}
        rows.append(np.arange(len(prints)))
        cells.append(home)
        steps = [(m,) for m in moves if distance > 1 or (distance == 1 and m[1] < 0)]
        for length in range(2, distance // 2 + distance % 2 + 1):
            steps += [c for c in combinations(moves, length) if len({i for i, _ in c}) == length]
            steps += [((i, 2 * way),) for i, way in moves] if length == 2 else []
        for path in steps:
            fits = np.logical_and.reduce([free[i, way] if abs(way) == 1 else vectors[:, i] == (0 if way > 0 else 2) for i, way in path])
            rows.append(np.flatnonzero(fits))
            cells.append(home[fits] + 2 * sum(way * places[i] for i, way in path))
    return np.concatenate(rows), np.concatenate(cells)


def cell_links(cells: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same cell, given rows sorted by cell.

    Small cells give all their links. Large ones, as groups of very many near copies make,
    give enough to connect everything that is linked, at most one for each fingerprint.
    """
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    size = np.repeat(sizes, sizes)
    left, right = [], []
    small = np.flatnonzero(size <= SMALL_CELL)
    for step in range(1, SMALL_CELL):
        small = small[small + step < len(cells)]
        small = small[cells[small] == cells[small + step]]
        near = small[np.bitwise_count(prints[small] ^ prints[small + step]) <= max_bits]
        left.append(prints[near])
        right.append(prints[near + step])
    for start, n in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL], strict=True):
        apart = prints[start : start + n]
        while len(apart):
            reached, apart = [apart[0]], apart[1:]
            while reached and len(apart):
                one = reached.pop()
                near = np.bitwise_count(apart ^ one) <= max_bits
                left.append(np.full(near.sum(), one))
                right.append(apart[near])
                reached += list(apart[near])
                apart = apart[~near]
    return np.concatenate(left), np.concatenate(right)


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints ``fp`` within ``max_bits`` bits."""

    def spread(batches):
        for batch in batches:
            values = batch.column("fp").to_numpy(zero_copy_only=False)
            rows, cells = grid_cells(values.view(np.uint64), max_bits)
            for at in range(0, len(rows), 1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array(cells[at : at + (1 << 20)]), pa.array(values[rows[at : at + (1 << 20)]])], ["cell", "fp"])

    def compare(batches):
        cells, values = np.array([], dtype=np.int64), np.array([], dtype=np.int64)
        for batch in batches:
            cells = np.r_[cells, batch.column("cell").to_numpy()]
            values = np.r_[values, batch.column("fp").to_numpy()]
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            yield from links(cells[:whole], values[:whole])
            cells, values = cells[whole:], values[whole:]
        yield from links(cells, values)

    def links(cells, values):
        if len(cells):
            a, b = cell_links(cells, values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.uint64).view(np.int64)), pa.array(b.astype(np.uint64).view(np.int64))], ["a", "b"])

    cells = prints.mapInArrow(spread, "cell long, fp long")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or fewer; a
    component is named by the smallest doc_id that links reach. ``fingerprint`` is written
    as 16 hexadecimal digits. Null and empty texts have fingerprint zero, linked like any
    other. Repeated rows appear as often as in ``docs``; rows without an id get the
    component of their fingerprint, null if no row in it has an id.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_udf(shingle)(text).alias("fp")), "fingerprints")
    # Exact copies share a fingerprint, so each group of them is compared once.
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    grouped = prints.join(components(linked_fingerprints(prints.select("fp"), max_bits)), F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(grouped.join(names, "component").select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
