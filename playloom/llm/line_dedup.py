"""Removing runs of lines that repeat anywhere in a corpus, by content-defined chunks. Built-in functions only."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.llm.expressions import WHITESPACE_CHARS, let, empty_if_null
from playloom.llm.resources import run_and_checkpoint
from playloom.llm.rows import ROW_KEY, pack_rows, row_key, unpack_rows, join_on_row_key
from playloom.runtime.scratch import materialise

_CHUNK_KEY = [*ROW_KEY, "first"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Where texts are cut: after each line at which a rolling hash of the line hashes has a local minimum.

    The hash covers `window` lines and must be the lowest within `reach` lines, so chunks hold 2 * reach + 1 lines
    on average, and an inserted line moves only the cuts next to it. A stretch of over twice that length, as where
    one line repeats and the hash stays level, is cut evenly from its start. Blank lines do not count and go with the
    line before them. A chunk needs `min_lines` lines to be removed, which spares the short lines that recur by chance.
    """

    window: int = 2
    reach: int = 1
    min_lines: int = 2

    def chunks(self, text: Column | str) -> Column:
        """The removable chunks as structs of `first` line (from 1), number of `lines` and `digest`."""
        hashes = F.transform(
            _split_lines(text),
            lambda line: F.when(line.rlike(f"[^{WHITESPACE_CHARS}]"), F.xxhash64(line)),
        )

        def of_filled(filled: Column) -> Column:
            return let(
                let(self._cuts(filled["hashes"]), self._refined),
                lambda cuts: self._between(cuts, filled),
            )

        return let(let(hashes, _drop_null_hashes), of_filled)

    def _cuts(self, hashes: Column) -> Column:
        """The number of lines before each cut, the start and the end of the text included."""
        count = F.size(hashes)

        def rolling(_: Column, at: Column) -> Column:
            aged = [
                _rotate_left(F.coalesce(F.get(hashes, at - age), F.lit(0)), age)
                for age in range(self.window)
            ]
            return reduce(lambda left, right: left.bitwiseXOR(right), aged)

        def cut_after(rolled: Column, at: Column) -> Column:
            cuts = (at + 1).between(self.min_lines, count - self.min_lines)
            for step in range(1, self.reach + 1):
                cuts &= F.coalesce(rolled[at] < F.get(rolled, at - step), F.lit(True))
                cuts &= F.coalesce(rolled[at] <= F.get(rolled, at + step), F.lit(True))
            return F.when(cuts, at + 1)

        rolled = F.transform(hashes, rolling)
        inner = let(
            rolled, lambda bound: F.transform(bound, lambda _, at: cut_after(bound, at))
        )
        return F.concat(F.array(F.lit(0)), F.array_compact(inner), F.array(count))

    def _refined(self, cuts: Column) -> Column:
        """The cuts, and more of them in overlong stretches. What is left over there joins the last part."""
        step = max(self.reach + 1, self.min_lines)
        longest = max(4 * self.reach + 2, step)

        def parts(start: Column, at: Column) -> Column:
            stop = F.get(cuts, at + 1)
            return F.when(
                stop - start > longest, F.sequence(start, stop - step, F.lit(step))
            ).otherwise(F.array(start))

        return F.flatten(F.transform(cuts, parts))

    def _between(self, cuts: Column, filled: Column) -> Column:
        def chunk(start: Column, at: Column) -> Column:
            stop = cuts[at + 1]
            before = F.when(start > 0, filled["offsets"][start]).otherwise(0)
            place = [
                (before + 1).alias("first"),
                (filled["offsets"][stop] - before).alias("lines"),
            ]
            digest = F.xxhash64(F.slice(filled["hashes"], start + 1, stop - start))
            return F.when(
                stop - start >= self.min_lines, F.struct(*place, digest.alias("digest"))
            )

        return F.array_compact(F.transform(F.slice(cuts, 1, F.size(cuts) - 1), chunk))


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Cut from `text` every chunk whose bytes also form an earlier chunk, in this document or one with a smaller id.

    Returns every row, with `n_lines` before the cut and the numbers of the `removed_lines`, from 1. Lines end at
    line feeds, and empty ones around a chunk are not compared. A null text stays null and, like an empty one, has no
    lines; a text that loses all its lines becomes empty. Rows that agree in id and text are one document, not copies
    of each other. Null ids come last.

    Chunks meet only in aggregations that combine on the map side, so one that is in every document is no burden.
    Only the chunks whose digests collide are shuffled as text.
    """
    removals = run_and_checkpoint(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, chunking)
    )
    joined = join_on_row_key(
        pack_rows(docs, row_key("doc_id", "text")), removals, "left"
    )
    text = F.col("row.text")
    removed = F.col("removed_lines")
    return unpack_rows(
        joined,
        {
            "text": F.when(removed.isNull(), text).otherwise(
                _drop_lines(text, removed)
            ),
            "n_lines": F.when(text != "", F.size(_split_lines(text)))
            .otherwise(0)
            .cast("long"),
            "removed_lines": F.coalesce(removed, F.array().cast("array<int>")),
        },
    )


def _find_lines_to_remove(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """The `removed_lines` of each document that loses any."""
    texts = docs.select(*row_key("doc_id", "text"), "text")
    chunks = materialise(texts.select(*ROW_KEY, F.inline(chunking.chunks("text"))))

    place = F.struct(*_CHUNK_KEY)
    spans = chunks.groupBy("digest").agg(
        F.min(place).alias("earliest"), F.max(place).alias("latest")
    )
    lone = spans.filter(F.col("earliest") == F.col("latest")).select("earliest.*")
    suspects = materialise(
        chunks.join(lone, _CHUNK_KEY, "left_anti").drop("digest").distinct()
    )

    wanted = suspects.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("first", "lines")).alias("chunks")
    )
    contents = join_on_row_key(texts, wanted).select(
        *ROW_KEY, F.inline(_extract_chunk_texts(F.col("text"), F.col("chunks")))
    )
    originals = (
        contents.groupBy("content")
        .agg(F.min(place).alias("earliest"))
        .select("earliest.*")
    )

    numbers = F.sequence("first", F.col("first") + F.col("lines") - 1)
    copies = suspects.join(originals, _CHUNK_KEY, "left_anti")
    return copies.groupBy(*ROW_KEY).agg(
        F.sort_array(F.flatten(F.collect_list(numbers))).alias("removed_lines")
    )


def _extract_chunk_texts(text: Column, chunks: Column) -> Column:
    def content(lines: Column, chunk: Column) -> Column:
        joined = F.btrim(
            F.array_join(F.slice(lines, chunk["first"], chunk["lines"]), "\n"),
            F.lit("\n"),
        )
        return F.struct(
            chunk["first"].alias("first"), joined.cast("binary").alias("content")
        )

    return let(
        _split_lines(text),
        lambda lines: F.transform(chunks, lambda chunk: content(lines, chunk)),
    )


def _drop_lines(text: Column, numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number - 1]), "\n")

    return let(_split_lines(text), remaining)


def _drop_null_hashes(hashes: Column) -> Column:
    """The `hashes` that are not null, and their `offsets`: the number of lines before each, and then of all lines."""
    offsets = F.array_compact(
        F.transform(hashes, lambda value, at: F.when(value.isNotNull(), at))
    )
    return F.struct(
        F.array_compact(hashes).alias("hashes"),
        F.array_append(offsets, F.size(hashes)).alias("offsets"),
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(empty_if_null(text), "\n")


def _rotate_left(bits: Column, places: int) -> Column:
    return (
        F.shiftleft(bits, places).bitwiseOR(F.shiftrightunsigned(bits, 64 - places))
        if places
        else bits
    )
