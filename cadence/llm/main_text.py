"""The main text of web pages, by belief propagation over the DOM tree.

Every element and every run of text is a node that is content or not. What a node looks like (tag,
class names, length, share of links) speaks for one or the other, and a child tends to be what
its parent is. The tree carries sum-product messages from the leaves to the root and back,
which gives each run of text its exact probability of being content given the whole page.
All potentials are counted on labelled pages.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre
section select summary table tbody td tfoot th thead tr ul button label textarea caption""".split())
#: Never text of a page. A head may lack its end tag and holds no other text, so it needs no entry.
HIDDEN = frozenset("title script style noscript template svg math iframe object canvas audio video datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that begins ends an open one of these, up to the container named second.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"})}
#: Parts of class names, ids and roles that name what is not the article, and what is.
ASIDE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
cookie cookies copyright disqus footer header login masthead menu modal nav navbar navigation newsletter notice
popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor
sponsored subscribe tags toolbar widget alert complementary contentinfo recommended""".split())
ARTICLE = frozenset("article body content entry main post story text".split())
_WORDS = re.compile(r"[a-z]+")


def _hint(attrs: list[tuple[str, str | None]]) -> str:
    named = {w for key, value in attrs if key in ("class", "id", "role") and value
             for w in _WORDS.findall(value.lower())}
    return "aside" if named & ASIDE else "article" if named & ARTICLE else ""


class PageTree(HTMLParser):
    """Nodes of a page in page order: parent, look, text (None for elements) and label.

    Labels come from the attribute ``data-content`` of training pages and hold for all below.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.looks, self.texts, self.labels = [-1], ["page"], [None], [0]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.hidden, self.links = "", 0
        self.run: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_run()

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split()) if self.run else ""
        if text:
            words = text.count(" ") + 1
            look = f"text {min(words, 64).bit_length()} {2 * self.linked > len(text)}"
            self._add(look, text, self.labels[self.open[-1][1]])
        self.run, self.linked = [], 0

    def _add(self, look: str, text: str | None, label: int) -> int:
        self.parents.append(self.open[-1][1])
        self.looks.append(look)
        self.texts.append(text)
        self.labels.append(label)
        return len(self.looks) - 1

    def _close_open(self, tags: Iterable[str], within: Iterable[str] = ()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "body" and len(self.open) > 2:
            return
        elif tag in BLOCKS:
            self.end_run()
            self.links = 0
            self._close_open({"p"}, {"div", "article", "section", "td", "li", "blockquote", "body"})
            if tag in ENDS:
                self._close_open(*ENDS[tag])
            if tag not in VOID:
                given = dict(attrs).get("data-content")
                label = int(given) if given else self.labels[self.open[-1][1]]
                self.open.append((tag, self._add(f"{tag} {_hint(attrs)}", None, label)))
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.run.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden or (tag == "head" and len(self.open) <= 2):
                self.hidden = ""
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS and any(tag == t for t, _ in self.open):
            self.end_run()
            self._close_open({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.links:
                self.linked += len(data)


@dataclass
class PageModel:
    """Log-odds of each look for content, and how likely a child of either kind of parent is content.

    Elements and runs of text have shares of their own: an article may hold an element that is none of its
    text, but the text right in an element is nearly always what the element is.
    """

    looks: dict[str, float] = field(default_factory=dict)
    under_content: tuple[float, float] = (0.95, 0.99)
    under_other: tuple[float, float] = (0.05, 0.01)

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability of content for each node, given the whole page."""
        parents, n = tree.parents, len(tree.parents)
        shares = [(self.under_content[text is not None], self.under_other[text is not None]) for text in tree.texts]
        below = [self.looks.get(look, 0.0) for look in tree.looks]
        message = [0.0] * n
        for i in range(n - 1, 0, -1):
            odds = exp(max(-60.0, min(60.0, below[i])))
            a, b = shares[i]
            message[i] = log((1 - a + a * odds) / (1 - b + b * odds))
            below[parents[i]] += message[i]
        belief = [0.0] * n
        belief[0] = below[0] + log(self.under_other[0] / (1 - self.under_other[0]))
        for i in range(1, n):
            rest = max(-60.0, min(60.0, belief[parents[i]] - message[i]))
            parent = 1 / (1 + exp(-rest))
            a, b = shares[i]
            prior = a * parent + b * (1 - parent)
            belief[i] = below[i] + log(prior / (1 - prior))
        return [1 / (1 + exp(-max(-60.0, min(60.0, x)))) for x in belief]

    def main_text(self, html: str) -> str:
        """Text runs that are rather content than not, one a line, in page order."""
        tree = PageTree(html)
        return "\n".join(text for text, p in zip(tree.texts, self.marginals(tree))
                         if text is not None and p > 0.5)


def train(pages: Iterable[str]) -> PageModel:
    """Count potentials on pages whose elements carry ``data-content="1"`` or ``"0"``."""
    looks, kinds, children = (Counter(), Counter()), Counter(), Counter()
    for html in pages:
        tree = PageTree(html)
        for i in range(1, len(tree.looks)):
            label = tree.labels[i]
            looks[label][tree.looks[i]] += 1
            kinds[label] += 1
            children[tree.labels[tree.parents[i]], tree.texts[i] is not None, label] += 1
    seen = set(looks[0]) | set(looks[1])
    score = {look: log((looks[1][look] + 0.5) / (kinds[1] + 0.5 * len(seen)))
             - log((looks[0][look] + 0.5) / (kinds[0] + 0.5 * len(seen))) for look in seen}
    other, content = (tuple((children[k, text, 1] + 1) / (children[k, text, 0] + children[k, text, 1] + 2)
                            for text in (False, True)) for k in (0, 1))
    return PageModel(score, content, other)


def labelled_pages(count: int = 2000, seed: int = 3) -> Iterator[str]:
    """Labelled pages made up by rule: common layouts around articles of any length."""
    rng = random.Random(seed)
    pick = rng.choice
    known = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(2000)]

    def words(low: int, high: int) -> str:
        return " ".join(rng.choices(known, k=rng.randint(low, high)))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def aside(tag: str, names: list[str], inner: str) -> str:
        return f'<{tag} class="{pick(names)}" data-content="0">{inner}</{tag}>'

    def extra() -> str:
        return pick([
            lambda: aside("div", ["ad", "advert", "ad-banner", "sponsored"], words(3, 40)),
            lambda: aside("aside", ["", "sidebar", "widget"], pick([
                words(5, 40), f"<p>{words(5, 40)}</p>", f"<h3>{words(1, 4)}</h3>{links(rng.randint(2, 8))}"])),
            lambda: aside("footer", ["", "footer"], pick([words(3, 40), f"<p>{words(3, 40)}</p>"])),
            lambda: aside("nav", ["", "menu"], links(rng.randint(2, 9))),
            lambda: aside("div", ["comment", "comments", "reply"], f"<p>{words(2, 60)}</p>"),
            lambda: aside("div", ["cookie-notice", "notice", "newsletter", "consent"], f"<p>{words(5, 40)}</p><button>{words(1, 2)}</button>"),
            lambda: aside("form", ["", "search", "login"], f"<label>{words(1, 3)}</label><button>{words(1, 2)}</button>"),
            lambda: aside("div", ["share", "social", "related", "tags"], links(rng.randint(2, 6))),
        ])()

    for _ in range(count):
        body = [pick(["<p>{}</p>"] * 12 + ["<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul>*</ul>", "<ul>*</ul>",
                                           "<ol>*</ol>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>",
                                         "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>"])
                .replace("*", "".join(f"<li>{words(1, 20)}</li>" for _ in range(rng.randint(2, 9))))
                .format(words(*pick([(1, 5), (5, 30), (30, 120)]))) for _ in range(rng.randint(1, 25))]
        for _ in range(pick([0, 0, 1, 2])):
            body.insert(rng.randrange(len(body) + 1), extra())
        title = pick(["<h1>{}</h1>", "<header><h1>{}</h1></header>"]).format(words(2, 14))
        tag, name = pick([("article", ""), ("article", "post"), ("main", ""), ("div", "content"),
                          ("div", "entry-content"), ("div", "post"), ("section", "article-body"),
                          ("section", ""), ("div", "")])
        comments = aside(pick(["section", "div"]), ["comments", "comment-list", "replies"], "".join(
            f'<div class="comment"><p>{words(2, 60)}</p></div>' for _ in range(rng.randint(1, 6))))
        if rng.random() < 0.15:
            yield f'<div data-content="1">{title}{"".join(body)}</div>'.replace("<div", "<html", 1)
            continue
        yield ("<html><body>" + pick(["", aside("header", ["", "site-header"], f"<div>{words(1, 4)}</div>")])
               + pick([aside("nav", ["", "menu"], links(rng.randint(2, 9))), aside("div", ["menu", "navbar"], links(5)), ""])
               + "".join(extra() for _ in range(rng.randint(0, 2)))
               + f'<{tag} class="{name}" data-content="1">{title}{"".join(body)}</{tag}>'
               + pick(["", "", comments]) + "".join(extra() for _ in range(rng.randint(0, 2)))
               + aside("footer", ["", "site-footer"], pick([words(2, 20), f"<p>{words(2, 20)}</p>{links(3)}"]))
               + "</body></html>")


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return train(labelled_pages())


def extract_main_text(pages: DataFrame, html_col: str = "html", model: PageModel | None = None) -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``main_text``; all rows and other columns stay.

    Character references are decoded, white space within a block becomes one space, and blocks stand on lines
    of their own. Menus, headers, footers, notices, forms, scripts and comments are left out. A null,
    empty or contentless page has an empty text. ``model`` defaults to one trained on :func:`labelled_pages`.
    """
    model = model or default_model()
    kept = [c for c in pages.columns if c not in (html_col, "main_text")]
    rows = pages.select(*kept, html_col)
    schema = rows.drop(html_col).withColumn("main_text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(html) if html else "" for html in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, "main_text"])
    return rows.mapInArrow(run, schema)
