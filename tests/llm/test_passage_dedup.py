from __future__ import annotations

from causerie.llm.passage_dedup import remove_passages, repeated_passages

LONG = "One two three four five six seven eight nine."


def test_later_occurrences_go_with_their_offsets(documents):
    docs = documents((1, f"Start here. {LONG} End."), (2, f"Other words {LONG}\n{LONG.upper()}  Short one."), (3, None), (4, ""), extra=True)
    spans = repeated_passages(docs)
    # The sentence in document 2 runs on from other words, so only its upper-case copy repeats.
    assert [tuple(r) for r in spans.collect()] == [(2, 58, 103, 1)]
    texts = {r.doc_id: r.text for r in remove_passages(docs, spans).collect()}
    assert texts == {1: f"Start here. {LONG} End.", 2: f"Other words {LONG}\n  Short one.", 3: None, 4: ""}


def test_repeats_inside_one_document_and_repeated_rows(documents):
    assert [(r.start, r.first_id) for r in repeated_passages(documents((5, f"{LONG} {LONG}"))).collect()] == [(46, 5)]
    assert repeated_passages(documents((5, LONG), (5, LONG), (None, LONG))).collect() == []
    assert repeated_passages(documents()).collect() == []


def test_long_text(documents):
    filler = " ".join(f"w{i}" for i in range(50_000))
    spans = repeated_passages(documents((1, LONG), (2, f"{filler}. {LONG}")))
    assert [(r.doc_id, r.end - r.start) for r in spans.collect()] == [(2, len(LONG))]


def test_passages_of_short_sentences_go_and_single_ones_stay(documents):
    passage = "It rained. Nobody came.\nWe waited. Then we left. It was late. So it goes."
    docs = documents((1, f"One. {passage} Yes."), (2, f"Two. {passage} No."), (3, "It rained. Who knows? It was late."),
                     (4, f"{LONG} Of course."), (5, f"Well. {LONG} Of course. Not now."))
    spans = repeated_passages(docs)
    assert {r.first_id for r in spans.collect()} == {1, 4}
    texts = {r.doc_id: r.text for r in remove_passages(docs, spans).collect()}
    assert texts == {1: f"One. {passage} Yes.", 2: "Two.  No.", 3: "It rained. Who knows? It was late.", 4: f"{LONG} Of course.",
                     5: "Well.  Not now."}


def test_one_short_sentence_over_and_over_keeps_its_first_run(documents):
    docs = documents((1, "Go on. " * 40), (2, "Go on. " * 3))
    assert {r.doc_id: r.text for r in remove_passages(docs, repeated_passages(docs)).collect()} == {1: "Go on. " * 4 + " ", 2: "Go on. " * 3}
