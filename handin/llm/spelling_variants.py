"""Group the spellings of a word: find words that differ in one character, and their usual form.

All words of the corpus are compared, but only with words that may be near. An error
leaves the first or the second half of a word as it was, so words meet in *cells*: those
of equal or next length that share a half. A cell is indexed by bits. For each position
and letter, 64-bit masks tell which of its words have that letter there. A word is
looked up letter by letter against 64 others at once: one mask holds those without an
error so far, others those with one letter replaced, added or left out, for which the
positions are shifted by one.

Cells of very many words are cut into parts that are compared by tasks of their own, so
neither the size of a cell nor the vocabulary is limited. No pairs are written: a lookup
gives the number of near words and the most frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handin.llm.documents import ascii_lower, staged

#: Words are runs of these characters.
LETTERS = r"A-Za-zÀ-ÿ"

#: Shorter words have near words by chance; rarer ones are mostly noise.
LEAST_LENGTH, LEAST_COUNT = 7, 2

#: A near word is the usual form if it is at least this many times as frequent.
LEAST_RATIO = 10

#: Words of a cell that one task indexes.
CELL_WORDS = 8192

#: Letters of the words that are indexed together, and lookups made together.
INDEX_LETTERS, LOOKUPS = 1 << 19, 1 << 16

#: What a word does in a part of a cell.
INDEXED, LOOKED_UP = 1, 2


def word_occurrences(
    docs: DataFrame, least_length: int = LEAST_LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``word``, one row for each word of every text, with A-Z lower-cased.

    Words are as long as possible; those shorter than ``least_length`` are left out. Null and
    empty texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_length},}}+"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def _cells(words: DataFrame) -> DataFrame:
    """Every word in the cells where its near words are, with what it does there."""
    length = F.col("length")
    # Words of ``size`` or one more letter are compared in one cell; half of ``size`` is its stem.
    places = F.explode(
        F.array(*(
            F.struct((length - longer).alias("size"), F.lit(side).alias("side")) for longer in (0, 1) for side in (0, 1)
        ))
    )
    half = F.floor(F.col("place.size") / 2).cast("int")
    stem = F.when(F.col("place.side") == 0, F.substring("word", F.lit(1), half)).otherwise(
        F.substring("word", length - F.col("place.size") + half + 1, length)
    )
    placed = words.select("word", "n", "length", places.alias("place")).select(
        "word", "n", "length", "place.*", F.xxhash64("place.size", "place.side", stem).alias("key")
    )
    counts = placed.groupBy("key").count().filter(F.col("count") > CELL_WORDS)
    parts = staged(counts.select("key", F.ceil(F.col("count") / CELL_WORDS).alias("parts")), "large-cells")
    split = placed.join(parts, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)).cast("int"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    numbers = F.sequence(F.lit(0), F.col("parts") - 1)
    uses = F.flatten(
        F.transform(
            numbers,
            lambda i: F.when(
                i == F.col("own"),
                F.array(F.struct(i.alias("index"), i.alias("lookup"), F.lit(INDEXED | LOOKED_UP).alias("role"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("own").alias("index"), i.alias("lookup"), F.lit(INDEXED).alias("role")),
                    F.struct(i.alias("index"), F.col("own").alias("lookup"), F.lit(LOOKED_UP).alias("role")),
                )
            ),
        )
    )
    used = split.withColumn("own", own).withColumn("use", F.explode(uses))
    cell = F.xxhash64("key", "use.index", "use.lookup").alias("cell")
    return used.select("size", cell, "side", "word", "n", "length", F.col("use.role").alias("role"))


def _look_up(size: int, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Near words in cells of one ``size``: (row, number of near words, row of the first of them).

    Rows are sorted by cell and then by how usual the word is.
    """
    count = len(rows["word"])
    codes = rows["word"].astype(f"U{size + 1}").view("<u4").reshape(count, size + 1)
    letters = np.unique(np.append(codes, 0))
    codes = np.searchsorted(letters, codes)
    new_cell = np.append(True, rows["cell"][1:] != rows["cell"][:-1])
    cell = np.cumsum(new_cell) - 1

    # Bits: the indexed words of a cell fill masks of 64 in their order.
    indexed = np.flatnonzero(rows["role"] & INDEXED)
    per_cell = np.bincount(cell[indexed], minlength=cell[-1] + 1)
    masks = -(-per_cell // 64)
    first_mask = np.cumsum(masks) - masks
    place = np.arange(len(indexed)) - (np.cumsum(per_cell) - per_cell)[cell[indexed]]
    mask, bit = first_mask[cell[indexed]] + place // 64, np.uint64(1) << (place % 64).astype(np.uint64)
    row_of = np.zeros(masks.sum() * 64, dtype=np.int64)
    row_of[mask * 64 + place % 64] = indexed

    n_masks, n_letters = int(masks.sum()), len(letters)
    index = np.zeros((size + 2, n_masks * n_letters), dtype=np.uint64)
    for at in range(size + 1):
        np.add.at(index[at], mask * n_letters + codes[indexed, at], bit)
    index[:, ::n_letters] = 0  # the end of a word is no letter
    of_length = np.zeros((2, n_masks), dtype=np.uint64)
    np.add.at(of_length, (rows["length"][indexed] - size, mask), bit)

    found = []
    for longer in (0, 1):
        asking = np.flatnonzero((rows["role"] & LOOKED_UP > 0) & (rows["length"] == size + longer))
        asking = asking[masks[cell[asking]] > 0]
        ends = np.cumsum(masks[cell[asking]])
        start = 0
        while start < len(asking):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + LOOKUPS, side="right")))
            some = asking[start:stop]
            start = stop
            repeats = masks[cell[some]]
            begins = np.cumsum(repeats) - repeats
            row = np.repeat(some, repeats)
            at_mask = first_mask[cell[row]] + np.arange(len(row)) - np.repeat(begins, repeats)
            near = _near(index, of_length, at_mask, at_mask * n_letters, codes[row].T, size, longer, rows["side"][row])
            numbers = np.add.reduceat(np.bitwise_count(near).astype(np.int64), begins)
            lowest = np.bitwise_count((near & -near) - np.uint64(1)).astype(np.int64)
            best = np.minimum.reduceat(np.where(near > 0, at_mask * 64 + lowest, len(row_of)), begins)
            hit = numbers > 0
            found.append((some[hit], numbers[hit], row_of[best[hit]]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _near(index, of_length, mask, base, codes, size, longer, side) -> np.ndarray:
    """Masks of the indexed words that differ from each looked-up word in exactly one letter."""
    same = np.full(len(mask), ~np.uint64(0))
    replaced, added, left_out = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
    same_stem = same
    for at in range(size + longer):
        letter = base + codes[at]
        here = index[at][letter]
        if longer:
            left_out = same if at == 0 else (left_out & index[at - 1][letter]) | same
        else:
            added = (added | same) & index[at + 1][letter]
            replaced = (replaced & here) | (same & ~here)
        same = same & here
        if at == size // 2 - 1:
            same_stem = same
    if longer:
        near = left_out & of_length[0][mask]
    else:
        near = (replaced & of_length[0][mask]) | ((added | same) & of_length[1][mask])
    # Pairs whose first halves agree are found there, the others by their second halves.
    return near & np.where(side == 0, same_stem, ~same_stem)


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near ones: ``word``, ``n_near`` and ``best``, the most usual of them.

    ``words`` has distinct ``word`` with their ``n`` and ``length``. ``best`` has the greatest ``n``,
    of equal ones the first in code-point order, as a struct of ``fewer`` (``-n``) and ``word``.
    """
    names = ["size", "cell", "side", "word", "n", "length", "role"]
    fields = "word string, n_near long, best struct<fewer: long, word: string>"

    def look_up(size: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        rows = {c: table[c].to_numpy() for c in names[1:]}
        row, number, best = _look_up(size, rows)
        near = pa.StructArray.from_arrays(
            [pa.array(-rows["n"][best]), pa.array(rows["word"][best], pa.string())], names=["fewer", "word"]
        )
        columns = [pa.array(rows["word"][row], pa.string()), pa.array(number), near]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "best"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up whole cells of one size together, as soon as enough are there."""
        held, held_rows, held_size = [], 0, None
        for batch in batches:
            while batch.num_rows:
                size, cells = batch["size"].to_numpy(), batch["cell"].to_numpy()
                if held and (held_size != size[0] or held_rows * held_size > INDEX_LETTERS):
                    last = held[-1]["cell"][-1].as_py()
                    same = (cells == last) & (size == held_size)
                    rest = len(cells) if same.all() else int(np.argmin(same))
                    if rest:
                        held.append(batch.slice(0, rest))
                        batch = batch.slice(rest)
                    if batch.num_rows:
                        yield look_up(held_size, held)
                        held, held_rows = [], 0
                    continue
                held_size = int(size[0])
                take = min(int(np.searchsorted(size, held_size, side="right")), INDEX_LETTERS // held_size + 1)
                held.append(batch.slice(0, take))
                held_rows += take
                batch = batch.slice(take)
        if held:
            yield look_up(held_size, held)

    cells = _cells(words).repartition("cell").sortWithinPartitions("size", "cell", F.desc("n"), "word")
    found = cells.select(*names).mapInArrow(run, fields)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of every chain of forms, ``word`` and ``root``.

    Each round doubles the steps taken. Forms are ever more frequent, so chains are short.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = staged(roots.join(onward, "root", "left").select("word", "root", "further"), "form-chains")
        if step.filter(F.col("further").isNotNull()).isEmpty():
            return roots
        roots = step.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(
    occurrences: DataFrame,
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    least_ratio: int = LEAST_RATIO,
    word_col: str = "word",
) -> DataFrame:
    """Count all words and trace each to its usual form.

    One row per distinct word of at least ``least_length`` code points and ``least_count``
    occurrences: ``word``; ``n``, its occurrences; ``n_near``, how many other such words differ
    from it in exactly one code point added, left out or replaced; ``form``, the most frequent of
    these if it is at least ``least_ratio`` times as frequent, else null, with its ``form_n``; and
    ``root``, where the chain of forms ends, the word itself if it has none. Of equally frequent
    forms the first in code-point order counts.

    Null words are left out, repeated rows are occurrences, other columns are dropped, and an
    empty table gives none. ``least_length`` must be 2 or more and ``least_ratio`` over 1.
    """
    if least_length < 2 or least_ratio <= 1:
        raise ValueError("least_length must be at least 2 and least_ratio above 1")
    word = F.col(word_col).alias("word")
    counts = occurrences.select(word).filter(F.char_length("word") >= least_length).groupBy("word")
    words = staged(
        counts.agg(F.count("*").alias("n")).filter(F.col("n") >= least_count).withColumn("length", F.char_length("word")),
        "vocabulary",
    )
    usual = -F.col("best.fewer") >= F.col("n") * least_ratio
    found = staged(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.word")).alias("form"),
            F.when(usual, -F.col("best.fewer")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(found.filter(F.col("form").isNotNull()))
    root = F.coalesce("root", "word").alias("root")
    return found.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")
