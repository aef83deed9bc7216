"""Main text of web pages by the layout that the pages of a host agree on.

Every page scores its containers by the text that lies in them, and votes for the generalised path
(tags and classes from the body down) of the best one. Votes are counted per host in Spark. Pages
are then read again and give the text of the containers on their host's winning path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from pyspark.sql import DataFrame, functions as F

from matchlake.llm.texts import map_texts

#: A tag ends before the next one begins, so text with many unclosed tags is read once.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>]*)((?>[^<>"']+|"[^"]*"|'[^']*')*+)>|<!--.*?(?:-->|\Z)|<[!?][^<>]*>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Their content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: Elements that never belong to an article's text.
LEFT_OUT = RAW | {"head", "nav", "header", "footer", "aside", "menu", "button", "select", "svg", "dialog", "object"}
#: Words in a class, id or role that mark such an element, unless it turns out to hold the page's text.
MARKS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent cookie cookies contentinfo disclaimer disqus footer form header menu modal nav navbar navigation newsletter notice notices
notification popup promo promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes an open element of the same kind, up to the list or table that holds it.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table"}


class Page:
    """Containers and text blocks of a page. Broken markup is read as browsers do: nothing is lost."""

    def __init__(self, html: str):
        self.paths, self.parents, self.main = [""], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self._marked: dict[int, bool] = {}  # container: whether its class, id and role say nothing else
        self._articles: set[int] = set()  # not those inside another article
        self._apart: set[int] = set()
        self._stack = [("", 0, False)]  # tag, container, left out
        self._text: list[str] = []
        self._links, self._in_link = 0, False
        self._read(html)
        self._judge_marked()

    def _read(self, html: str) -> None:
        at = search = 0
        while found := TAG.search(html, search):
            self._add(html[at:found.start()])
            at = search = found.end()
            name = (found[2] or "").lower()
            if not name:
                continue
            if name in INLINE or name in VOID:
                if name == "a":
                    self._in_link = not found[1]
                elif name in ("br", "hr", "img"):
                    self._text.append(" ")
            elif found[1]:
                self._close(name)
            elif name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = search = end.end() if end else len(html)
            else:
                self._open(name, found[3])
        self._add(html[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if text and not self._stack[-1][2]:
            self._text.append(text)
            self._links += len(text) * self._in_link

    def _flush(self) -> None:
        if self._text:
            if text := " ".join(unescape("".join(self._text)).split()):
                self.blocks.append((self._stack[-1][1], text, self._links))
            self._text, self._links = [], 0

    def _open(self, name: str, attributes: str) -> None:
        self._flush()
        closes = SIBLINGS.get(name, ())
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self._stack[depth][0]
            if tag == "p" or tag in closes:
                del self._stack[depth:]
                if tag != "td" and tag != "th":
                    break
            elif tag in HOLDERS or not closes:
                break
        _, parent, out = self._stack[-1]
        marks = {k.lower(): (a or b or c).lower() for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        words = set(re.findall("[a-z]+", " ".join(marks.values()))) if marks else set()
        out = out or name in LEFT_OUT
        main = name in ("article", "main") or marks.get("role") == "main"
        comment = name == "article" and not words.isdisjoint(("comment", "comments", "reply"))
        marked = comment or name == "form" or not (main or name in ("html", "body") or MARKS.isdisjoint(words))
        if not marked and (name == "p" or re.fullmatch("h[1-6]|li|blockquote|pre|td|th|tr|tbody|dt|dd", name)):
            self._stack.append((name, parent, out))
            return
        kind = ".".join([name, *sorted(set(re.sub(r"\d+", "#", marks.get("class", "")).split()))])
        self.paths.append(f"{self.paths[parent]}>{kind}")
        self.parents.append(parent)
        self.main.append(main)
        if marked:
            self._marked[len(self.paths) - 1] = name != "form" and words <= MARKS
        elif main and not out and all(tag != "article" for tag, _, _ in self._stack):
            self._articles.add(len(self.paths) - 1)
        self._stack.append((name, len(self.paths) - 1, out))

    def _close(self, name: str) -> None:
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth][0] == name:
                self._flush()
                del self._stack[depth:]
                return

    def _judge_marked(self) -> None:
        """Leave out marked elements, but none that holds an article or main element.

        A mark may also speak of the layout (``has-sidebar``). So an element that is called other
        things too, and holds most of the text, is read like any other. Marked elements that are
        kept for their article alone stand apart: their text does not count for what is around them.
        """
        if not self._marked:
            return
        sizes, articles = [0] * len(self.paths), set()
        for container, text, _ in self.blocks:
            sizes[container] += len(text)
        total, gone = sum(sizes), set()
        for c in range(len(self.paths) - 1, 0, -1):
            if c in self._articles and sizes[c]:
                articles.add(c)
            if c in self._marked and (self._marked[c] or 2 * sizes[c] <= total):
                if c not in articles:
                    gone.add(c)
                    total -= sizes[c]
                    continue
                if 2 * sizes[c] <= total:
                    self._apart.add(c)
            sizes[self.parents[c]] += sizes[c]
            if c in articles:
                articles.add(self.parents[c])
        for c in range(1, len(self.paths)):
            if self.parents[c] in gone:
                gone.add(c)
        self.blocks = [block for block in self.blocks if block[0] not in gone]

    def best(self) -> tuple[str, int]:
        """Path and score of the containers with most text at any depth, the innermost if equal.

        Text in links counts against a container, so one grows by its neighbours only if they read
        like text. Articles count double, and elements that stand apart by half.
        """
        gains = [0] * len(self.paths)
        for container, text, links in self.blocks:
            gains[container] += len(text) - 2 * links
        for c in range(len(self.paths) - 1, 0, -1):
            if c not in self._apart:
                gains[self.parents[c]] += gains[c]
        scores: dict[str, float] = defaultdict(float)
        weights = [1.0] * len(self.paths)
        for c, path in enumerate(self.paths):
            weights[c] = weights[self.parents[c]] * (0.5 if c in self._apart else 1)
            scores[path] += gains[c] * weights[c] * (1 + self.main[c])
        top = max(reversed(scores), key=scores.__getitem__)
        return (top, int(scores[top])) if scores[top] > 0 else ("", 0)

    def text(self, path: str) -> str:
        """Blocks inside the containers on ``path``, in page order."""
        inside = [False] * len(self.paths)
        for c, own in enumerate(self.paths):
            inside[c] = own == path or (c > 0 and c not in self._apart and inside[self.parents[c]])
        return " ".join(text for container, text, _ in self.blocks if inside[container])

    def main_text(self, path: str | None) -> str:
        """Text on the host's ``path``, or on the page's own best one if that is wider or the other has none."""
        own, score = self.best()
        if path and not (score and path.startswith(f"{own}>")) and (text := self.text(path)):
            return text
        return self.text(own)


def host(url: str = "url"):
    """Lower-case host of an absolute address, else null."""
    found = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and the ``path`` that most of its pages vote for, the more text and then the first path if equal."""
    def rows(hosts: list, pages: list[str]) -> dict:
        best = [Page(html).best() for html in pages]
        return {"host": hosts, "path": [p for p, _ in best], "chars": [n for _, n in best]}

    votes = map_texts(pages.select(host().alias("host"), "html").where("host is not null"), ["host", "html"],
                      "host string, path string, chars long", rows)
    counted = votes.where("chars > 0").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), -F.col("chars"), "path")).alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A page without a host, or without its host's winning path, gives the text of its own best
    container, as does one whose text reaches beyond that path. A null or empty page, and one with nothing but left-out elements, has an empty text.
    """
    def rows(ids: list, urls: list, paths: list, pages: list[str]) -> dict:
        texts = [Page(html).main_text(path) for path, html in zip(paths, pages)]
        return {"page_id": ids, "url": urls, "text": texts, "n_chars": list(map(len, texts))}

    known = pages.select("page_id", "url", "html", host().alias("host")).join(host_paths(pages), "host", "left")
    return map_texts(known, ["page_id", "url", "path", "html"], "page_id long, url string, text string, n_chars long", rows)
