"""Main text of web pages, by a conditional random field over their text blocks.

A page is read into leaf blocks: stretches of text without a block-level tag between them.
Features of a block are the tags, classes and ids of its ancestors and the
length, link share and ending of its text. A linear-chain field labels the
blocks of a page together, and those labelled as content are joined.

The field is trained on labelled pages: texts from a sample of at most ``SAMPLE_PAGES`` real
pages, set in many layouts whose content and side boxes are known. Every page is then
read whole. A null or empty page, or one without content, gives an empty text.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.chain_field import ChainField

SAMPLE_PAGES = 100
SAMPLE_CHARS = 100_000  # longer pages are not used for training
LAYOUTS = 400

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style template noscript title textarea select svg iframe object".split())
# Tags that end an open element of the same kind.
SIBLINGS = {t: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",))
            for t in group}
# Tags that structure a text but do not say what kind of box it is in.
PARTS = frozenset(
    f"<{t}>" for t in "p li ul ol dl dt dd h1 h2 h3 h4 h5 h6 table tbody tr td th blockquote pre".split()
)
_TOKEN = re.compile(r"[a-z]+")


class BlockReader(HTMLParser):
    """Collects ``(ancestry, text, linked characters)`` of the leaf blocks of a page.

    ``grow(parent, tokens)`` makes the ancestry of an element from its parent's.
    """

    def __init__(self, root, grow: Callable):
        super().__init__(convert_charrefs=True)
        self.grow = grow
        self.open: list[tuple[str, object]] = [("", root)]
        self.blocks: list[tuple[object, str, int]] = []
        self.text: list[str] = []
        self.counts: Counter[str] = Counter()  # open elements by tag
        self.hidden, self.depth, self.links, self.linked = "", 0, 0, 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][1], text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden:
            self.depth += tag == self.hidden
            return
        if tag in HIDDEN:
            self.hidden, self.depth = tag, 1
            return
        if tag in INLINE:
            self.links += tag == "a"
            return
        self.flush()
        self.links = 0
        if tag in VOID:
            return
        if self.open[-1][0] == "p":
            self.close_last()
        if self.open[-1][0] in SIBLINGS.get(tag, ()):
            self.close_last()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        tokens = [f"<{tag}>"] if tag not in ("div", "section", "body", "html") else []
        self.open.append((tag, self.grow(self.open[-1][1], tokens + _TOKEN.findall(names))))
        self.counts[tag] += 1

    def close_last(self) -> str:
        tag = self.open.pop()[0]
        self.counts[tag] -= 1
        return tag

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = ""
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.flush()
        # Each element is closed once, so that long unclosed lists stay cheap.
        while self.counts[tag] and self.close_last() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str, root, grow: Callable) -> list[tuple[object, str, int]]:
    reader = BlockReader(root, grow)
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def nearest(tokens: list[str]) -> list[str]:
    """Features that say which box an element opens; none if it opens no box."""
    return [f"in {t}" for t in tokens if t not in PARTS]


def text_features(text: str, linked: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    size = "long" if words >= 30 else "middle" if words >= 8 else "short"
    link = "all" if linked * 10 >= len(text) * 9 else "some" if linked else "none"
    return f"size {size}", f"links {link}", f"stops {text[-1] in '.!?'}"


# Boxes that hold the article, and boxes that hold anything else, as tag and class or id.
CONTENT_BOXES = (
    "div|", "article|", "article|post", "main|", "main|content", "div|content", "div|article", "div|post body",
    "div|entry content", "div|story", "div|main", "section|article body", "div|text",
)
SIDE_BOXES = (
    "nav|", "nav|menu", "header|", "header|site header", "footer|", "footer|site footer", "aside|",
    "aside|sidebar", "form|", "form|search", "div|nav", "div|menu", "div|navbar", "div|header", "div|footer",
    "div|sidebar", "div|breadcrumb", "div|ad", "div|ads", "div|advert", "div|advertisement",
    "div|banner", "div|sponsored", "div|promo", "div|cookie", "div|cookie notice", "div|notice",
    "div|consent", "div|popup", "div|modal", "div|alert", "div|newsletter", "div|subscribe", "div|share",
    "div|social", "div|related", "div|widget", "div|login", "div|copyright", "div|pagination",
    "div|comments", "section|comments", "div|comment", "ol|comment list", "ul|comments", "div|replies",
)


def labelled_page(texts: list[str], draw: random.Random) -> tuple[str, list[int]]:
    """A page in a random layout and the label of each of its blocks (1: content)."""
    labels: list[int] = []

    def leaf(tag: str, label: int, link: bool = False) -> str:
        words = draw.choice(texts).split()
        at = draw.randrange(len(words))
        text = " ".join(words[at : at + draw.choice((1, 3, 10, 40, 200))])
        labels.append(label)
        text = text.replace("&", "&amp;").replace("<", "&lt;")
        return f"<{tag}>" + (f'<a href="/x">{text}</a>' if link else text) + f"</{tag}>"

    def box(kind: str, inside: Callable[[], str]) -> str:
        tag, names = kind.split("|")
        attribute = draw.choice(("class", "id")) if names else ""
        return f"<{tag}" + (f' {attribute}="{names}"' if names else "") + f">{inside()}</{tag}>"

    def side() -> str:
        def inside() -> str:
            if draw.random() < 0.4:
                return "<ul>" + "".join(leaf("li", 0, True) for _ in range(draw.randint(1, 6))) + "</ul>"
            tags = ("p", "div", "h3", "li")
            return "".join(leaf(draw.choice(tags), 0) for _ in range(draw.randint(1, 4)))

        return box(draw.choice(SIDE_BOXES), inside)

    def article() -> str:
        out = [leaf("h1", 1)] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 12)):
            out.append(leaf(draw.choice(("p", "p", "p", "p", "h2", "li", "td", "blockquote", "pre")), 1))
            if draw.random() < 0.15:
                out.append(side())
        return "".join(out)

    parts = [side() for _ in range(draw.randint(0, 4))]
    parts.append(box(draw.choice(CONTENT_BOXES), article))
    parts += [side() for _ in range(draw.randint(0, 4))]
    return "<html><body>" + "".join(parts) + "</body></html>", labels


def train_field(texts: list[str]) -> ChainField:
    """Train on ``LAYOUTS`` labelled pages set from ``texts``."""
    draw = random.Random(11)
    texts = [t for t in texts if t.split()] or ["text"]
    chains, labels = [], []
    for _ in range(LAYOUTS):
        html, own = labelled_page(texts, draw)
        blocks = read_blocks(
            html, ((), ()), lambda up, tokens: ((*up[0], *tokens), nearest(tokens) or up[1])
        )
        chains.append([
            (*set(path), *box, *text_features(text, linked)) for (path, box), text, linked in blocks
        ])
        labels.append(own)
    return ChainField().fit(chains, labels)


def main_text(html: str, field: ChainField) -> str:
    """The blocks of ``html`` that the field labels as content, joined by a space."""

    def weigh(features) -> tuple[float, float]:
        found = [field.weights[f] for f in features if f in field.weights]
        return sum(a for a, _ in found), sum(b for _, b in found)

    def grow(parent, tokens):
        # Each name counts once, however deep it is nested.
        seen, (a, b), box = parent
        new = {t for t in tokens if t in field.weights} - seen
        if new:
            more = weigh(new)
            seen, a, b = seen | new, a + more[0], b + more[1]
        inner = nearest(tokens)
        return seen, (a, b), weigh(inner) if inner else box

    blocks = read_blocks(html, (frozenset(), (0.0, 0.0), (0.0, 0.0)), grow)
    scores = [
        tuple(map(sum, zip(path, box, weigh(text_features(text, linked)))))
        for (_, path, box), text, linked in blocks
    ]
    return " ".join(text for (_, text, _), label in zip(blocks, field.decode(scores)) if label)


def fit_pages(pages: DataFrame) -> ChainField:
    """Train the field with texts of a bounded sample of ``pages (page_id, html)``."""
    short = pages.filter(F.length("html") <= SAMPLE_CHARS)
    # Ids are chosen first, so that only the sample itself leaves its tasks.
    ids = short.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    chosen = short.join(F.broadcast(ids), "page_id", "left_semi").select("html").limit(SAMPLE_PAGES)
    pages_read = sorted(r.html for r in chosen.collect())
    blocks = [read_blocks(html, (), lambda parent, tokens: ()) for html in pages_read]
    return train_field([text for page in blocks for _, text, _ in page])


def extract_main_text(pages: DataFrame, field: ChainField) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", field) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages, fit_pages(pages))
