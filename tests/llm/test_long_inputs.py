"""Pages and texts with very long lists, nested drawings or runs of white space.

All pages and texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest

from fleetpulse.llm import main_text, packing
from tests.llm.test_corpus_operators import prose

ARTICLE = f"<article><h1>Title</h1><p>{prose(1)}</p><p>{prose(2)}</p></article>"
WANTED = f"Title {prose(1)} {prose(2)}"


@pytest.fixture(scope="module")
def field():
    return main_text.train_field([prose(i, 3) for i in range(20)])


@pytest.mark.parametrize("items", [20, 60, 3000])
def test_article_behind_a_long_unclosed_menu(field, items):
    menu = "".join(f"<li><p><a href='/{i}'>Part {i}</a>" for i in range(items))
    nested = "".join(f"<ul><li><a href='/{i}'>Part {i}</a>" for i in range(items))
    for inner in (f"<ul>{menu}</ul>", nested):
        page = f"<html><body><nav class='menu'>{inner}</nav>{ARTICLE}</body></html>"
        assert main_text.main_text(page, field) == WANTED


def test_nested_drawings_stay_hidden(field):
    drawing = "<svg><g><svg><text>inner</text></svg><text>outer</text></g></svg>"
    page = f"<html><body>{ARTICLE.replace('</h1>', '</h1>' + drawing)}</body></html>"
    assert main_text.main_text(page, field) == WANTED


def test_two_million_spaces_are_packed(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(1)
    texts = ["a" + " " * 2_000_000 + "b", "plain " * draw.randint(5, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids: dict[int, list] = {0: [], 1: []}
    for row in sorted(packing.pack_documents(docs).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids[row.doc_id] += row.ids
    for doc, text in enumerate(texts):
        assert ids[doc] == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]
