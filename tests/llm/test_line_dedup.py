from __future__ import annotations

import random
import re

from causerie.llm.line_dedup import dedup_lines


def by_hand(rows, min_chars):
    """Remember the first place of every window of lines, and mark the lines of all later ones."""
    seen, result = {}, {}
    for doc_id, text in sorted(rows):
        pieces, removed = re.split(r"(?<=\n)|(?<=[.!?] )", text), set()
        lines = [piece[:-1] if re.search(r"\n$|[.!?] $", piece) else piece for piece in pieces]
        for start in range(len(lines)):
            window = next((w for n in (1, 2, 4, 8, 16) if sum(map(len, w := tuple(lines[start:start + n]))) >= min_chars), None)
            if window:
                first_doc, first = seen.setdefault(window, (doc_id, start))
                if (first_doc, first) != (doc_id, start):
                    removed |= set(range(max(start, first + len(window)) if first_doc == doc_id else start, start + len(window)))
        result[doc_id] = ("".join(piece for i, piece in enumerate(pieces) if i not in removed), sorted(removed))
    return result


def test_equals_a_plain_search(documents):
    dice = random.Random(9)
    passage = [f"shared {i}." for i in range(12)]
    rows = []
    for i in range(60):
        lines = [dice.choice(["a", "b.", "c?", "dd", "e. ", ""]) for _ in range(dice.randint(0, 9))]
        start = dice.randint(0, 8)
        lines += passage[start:start + dice.randint(0, 6)] + lines[:4]
        rows.append((i, "".join(line + dice.choice("\n ") for line in lines)))
    for min_chars in (3, 9, 20):
        found = {r.doc_id: (r.text, r.removed_lines) for r in dedup_lines(documents(*rows, extra=True), min_chars).collect()}
        assert found == by_hand(rows, min_chars)


def test_a_passage_inside_running_text_is_found(documents):
    passage = "It was a long and winding passage. " * 2 + "Nobody knew who had written it, yet all had copied it. Some twice."
    docs = documents((1, f"One begins. {passage} One ends."), (2, f"Two begins!\n{passage}\nTwo ends."), (3, "One begins. One ends."))
    assert [r.text for r in dedup_lines(docs).orderBy("doc_id").collect()] == [
        f"One begins. {passage} One ends.", "Two begins!\nTwo ends.", "One begins. One ends."]


def test_odd_rows(documents):
    block = "\n".join(letter * 40 for letter in "abcd")
    docs = documents((1, block), (1, block), (2, None), (3, ""), (4, block + "\nd"), (5, "x" * 10 + "\n\n" * 3000), (6, ("y" * 25 + "\n") * 3000), extra=True)
    found = dedup_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    texts = [(r.doc_id, r.text) for r in found.orderBy("doc_id").collect()]
    assert texts == [(1, block), (1, block), (2, None), (3, ""), (4, "d"), (5, "x" * 10 + "\n\n" * 3000), (6, ("y" * 25 + "\n") * 4)]
    assert dedup_lines(documents()).collect() == []
    assert dedup_lines(documents((None, block), (7, block))).where("text = ''").count() == 1


def test_rows_that_share_an_id_keep_their_own_text(documents):
    block, own = ("\n".join(letter * 40 for letter in word) for word in ("abcde", "vwxyz"))
    for shared in (5, None):
        docs = documents((1, block), (shared, block), (shared, own)) if shared else documents((shared, block), (shared, own), (1, block))
        assert sorted(r.text for r in dedup_lines(docs).collect()) == ["", block, own]


def test_a_long_list_of_short_lines_is_found(documents):
    for gap in ("\n", "\n\n"):
        numbers = gap.join(str(i * 7 % 10) for i in range(130)) + "\n"
        docs = documents((1, f"First list\n{numbers}That was all."), (2, f"Second list\n{numbers}No more."))
        assert [r.text for r in dedup_lines(docs).orderBy("doc_id").collect()][1] == "Second list\nNo more."
