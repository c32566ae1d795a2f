"""Texts that once gave wrong or endless results. All of them are made up for these tests."""

import time

import pytest

from wirewatch.llm import decontamination, html_text, pieces, repeats


def test_texts_that_share_no_long_string_are_kept(spark):
    texts = [
        "tBM9.iWvuG-YMZQvXh2dJcMtkuobDDb9x5WRwyn8TN0eBGN9RkEOneP8Tkwf,Fezj",
        "tBM9.iWvuG-YMZQ6Xh2dHcM4kuobDDb9x5WRwyn8TN0eBGN9RkEOneP8Tkwf,Fezj",
    ]
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_segmenting_a_long_run_of_one_sign_takes_no_time():
    lattice = pieces.Lattice(pieces.read_vocabulary(pieces.default_model()))
    start = time.monotonic()
    scores = [s for s, _ in lattice.n_best("=" * 40_000, 4)]
    assert len(scores) == 4 and scores == sorted(scores, reverse=True)
    assert time.monotonic() - start < 5


def test_parts_with_common_names_are_left_out():
    parts = "".join(f"<div class='{name}'>Not the story</div>" for name in ("comments-area", "related-posts", "ad-slot", "sidebar-left", "post-comments"))
    text = lambda html: [t for t, _ in html_text.page_blocks(html)]
    assert text(f"<body><p>Story</p>{parts}</body>") == ["Story"]
    assert text(f"<body><article><p>Story</p>{parts}</article></body>") == ["Story"]
    assert text(f"<body class='has-sidebar'><div class='content-sidebar-wrap'><p>Story</p>{parts}</div></body>") == ["Story"]


@pytest.mark.parametrize("text, found", [
    ("So: what is 12 times 12? It is 144.", True), ("WHAT IS 12 TIMES 12", True), ("somewhat is 12 times 12", False), ("what is 12 times 125", False),
])
def test_short_test_items_are_found_as_whole_words(text, found):
    search = decontamination.ItemSearch([(1, "What is 12 times 12?")], decontamination.ERROR_RATE, decontamination.SHORT_ITEM)
    assert bool(search.search(decontamination.folded(text)[0])) == found


def test_each_single_replaced_word_is_found():
    words = "a seven day walk along the northern coast path begins at the small stone bridge".split()
    search = decontamination.ItemSearch([(1, " ".join(words))], decontamination.ERROR_RATE, decontamination.SHORT_ITEM)
    for i in range(len(words)):
        changed = " ".join(words[:i] + ["another"] + words[i + 1 :])
        assert search.search(f"he wrote that {changed} over the river")
