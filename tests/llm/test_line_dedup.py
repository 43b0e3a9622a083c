"""Test line deduplication against a pure-Python reference implementation."""

import xxhash

from playloom.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_in_plan,
    sort_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_lines(seed: int, count: int) -> list[str]:
    return [generate_text(100_000 * seed + line_no, 6) for line_no in range(count)]


def reference_chunks(lines: list[str]) -> list[range]:
    non_blank = [i for i, line in enumerate(lines) if line.encode().strip()]
    if len(non_blank) < 2:
        return []
    hashes = [xxhash.xxh64_intdigest(lines[i], 42) for i in non_blank]
    unsigned = [
        curr ^ (prev << 1 | prev >> 63) % 2**64
        for curr, prev in zip(hashes, [0, *hashes])
    ]
    rolling = [value - (value >> 63 << 64) for value in unsigned]
    minima = [
        0,
        *(
            i + 1
            for i in range(1, len(non_blank) - 2)
            if rolling[i - 1] > rolling[i] <= rolling[i + 1]
        ),
    ]
    boundaries = []
    for start, stop in zip(minima, [*minima[1:], len(non_blank)]):
        boundaries += range(start, stop - 1, 2) if stop - start > 6 else [start]
    chunk_starts = [0, *(non_blank[boundary] for boundary in boundaries[1:])]
    return list(map(range, chunk_starts, [*chunk_starts[1:], len(lines)]))


def reference_removed_lines(rows: list[tuple]) -> dict[tuple, list[int]]:
    seen, removed = set(), {}
    for doc_id, text in sort_by_id(set(rows)):
        lines, removed[doc_id, text] = (text or "").split("\n"), []
        for chunk in reference_chunks(lines):
            content = "\n".join(lines[i] for i in chunk).strip("\n")
            removed[doc_id, text] += [i + 1 for i in chunk if content in seen]
            seen.add(content)
    return removed


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    passage = generate_lines(1, 40)
    texts = {
        i: [*generate_lines(i + 2, i), *passage, *generate_lines(i + 50, 3)]
        for i in range(10)
    }
    texts |= {
        20: generate_lines(90, 5000),
        21: generate_lines(90, 5000),
        22: generate_lines(91, 20) * 3,
        None: passage,
    }
    # These two documents differ in bytes but share a digest, because the digest ignores blank lines.
    texts |= {30: ["left", "", "right"], 31: ["left", " ", "right"]}
    texts |= {
        32: ["one line"],
        33: ["one line"],
        34: [""] * 9,
        35: [""] * 9,
        36: ["same"] * 50,
        37: [""],
    }
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()]
    rows += [rows[0], rows[1], (38, None)]

    result_df = remove_repeated_chunks(
        with_conflicting_columns(documents(spark, rows), "n_lines", "removed_lines")
    )
    actual = result_df.collect()
    expected = reference_removed_lines(rows)
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    assert_no_python_in_plan(result_df)
    originals = dict(rows)
    for row in actual:
        original = originals[row.doc_id]
        assert row.removed_lines == expected[row.doc_id, original]
        removed, lines = set(row.removed_lines), (
            original.split("\n") if original else []
        )
        assert row.text == (
            original
            and "\n".join(line for i, line in enumerate(lines, 1) if i not in removed)
        )
        assert row.n_lines == len(lines)

    n_removed = {row.doc_id: len(row.removed_lines) for row in actual}
    assert (
        n_removed[0],
        n_removed[20],
        n_removed[21],
        n_removed[31],
        n_removed[33],
    ) == (0, 0, 5000, 0, 0)
    assert all(28 <= n_removed[doc_id] <= 40 for doc_id in (*range(1, 10), 22, None))


def test_deduplicates_paragraphs_separated_by_blank_lines(spark):
    text = "\n\n".join(generate_lines(1, 30))
    docs_df = documents(spark, [(1, text), (2, text), (3, f"\n{text}\n\n")])
    assert {
        row.doc_id: row.text for row in remove_repeated_chunks(docs_df).collect()
    } == {1: text, 2: "", 3: ""}


def test_collapses_repeated_line_and_empties_duplicate_document(spark):
    prefix = generate_lines(1, 5)
    suffix = generate_lines(2, 5)
    text = "\n".join([*prefix, *["again"] * 501, *suffix])
    first, duplicate = (
        remove_repeated_chunks(documents(spark, [(1, text), (2, text)]))
        .orderBy("doc_id")
        .collect()
    )
    kept_lines = first.text.split("\n")
    assert (
        kept_lines[:5] == prefix
        and kept_lines[-5:] == suffix
        and 2 <= kept_lines.count("again") <= 7
    )
    assert duplicate.text == ""


def test_larger_reach_increases_chunk_size(spark):
    docs_df = documents(spark, [(1, "\n".join(generate_lines(1, 2000)))])
    (chunks,) = docs_df.select(ChunkingConfig(window=3, reach=4).chunks("text")).first()
    sizes = [chunk.lines for chunk in chunks]
    assert sum(sizes) == 2000 and min(sizes[1:-1]) >= 5 and 8 < 2000 / len(sizes) < 10


def test_handles_empty_input(spark):
    result_df = remove_repeated_chunks(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", "n_lines", "removed_lines"]
        and result_df.isEmpty()
    )
