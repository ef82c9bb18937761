"""Main text of web pages by wrappers inferred from pages of the same host.

A page becomes a tree of its block elements. Trees of a host are aligned one by
one: what only some pages have becomes optional, equal neighbours become a
repeated group, and text that differs becomes a slot. The result is a regular
expression without unions, the host's wrapper. It tells which element holds the
article and which text around it is the same on every page.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.session import materialize

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][a-z0-9:-]*+)([^>]*+)>|<[!?][^>]*+>""", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

#: Elements inside a line of text; all others divide blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one ends an open one of the same kind.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
NOT_CONTENT = frozenset("head nav footer aside form menu dialog header object canvas audio video".split())
#: Elements that are never marked by their names: a page's frame, and what says itself that it is the article.
FRAME = frozenset("html body main article".split())
#: Class, id and role names of something other than the article.
NOT_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr menu modal nav navbar navigation newsletter notice notification overlay pagination popup promo promoted recommended related replies search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that such a name may be joined with (``site-footer``, ``comment-list``). Others, as in ``has-sidebar`` or
#: ``comments-open``, say something about an element that may well hold the article.
JOINED_WORDS = frozenset(
    "area article articles bar block bottom box button buttons center container entries entry form global group holder icon icons inner item items left link links "
    "list main mobile outer page panel post posts primary right secondary section site slot stories story top unit wrap wrapper x".split())

#: Pages that must agree on a text before it counts as part of the template.
TEMPLATE_PAGES = 5
LONGEST_GROUP = 3
#: Elements nested deeper hang on the element at this depth.
DEEPEST = 60


def parse(page: str) -> dict:
    """The page's tree. A node has a ``label``, the ``words`` of its names, ``nodes`` and, if it is a text, ``text``."""
    root = {"label": "page", "words": [], "nodes": []}
    stack, run = [root], []

    def end_run() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            stack[-1]["nodes"].append({"label": "#", "words": [], "text": text, "nodes": []})

    at = 0
    for m in MARKUP.finditer(page):
        run.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name or name in INLINE:
            continue
        end_run()
        closing = m[2] or m[5]
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i]["name"] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in VOID:
            if name in SELF_ENDING and stack[-1].get("name") == name:
                stack.pop()
            elif name not in SELF_ENDING and stack[-1].get("name") == "p":
                stack.pop()
            label, words = _label(name, m[4] or m[7] or "")
            if len(stack) > DEEPEST and stack[-1]["label"].endswith("!"):
                label = f"{name}!"  # it will not hang on the element that it is in
            node = {"name": name, "label": label, "words": words, "nodes": []}
            stack[min(len(stack), DEEPEST) - 1]["nodes"].append(node)
            stack.append(node)
    run.append(page[at:])
    end_run()
    return root


def _label(name: str, attributes: str) -> tuple[str, list[str]]:
    """Element name, and the words of its class, id and role.

    Behind the name, ``!`` marks what isn't article text and ``~`` a header, which is if it stands in the article.
    """
    words: list[str] = []
    other = name in NOT_CONTENT and name != "header"
    for key, value in ATTRIBUTE.findall(attributes):
        key = key.lower()
        other |= key == "hidden" and name not in ("html", "body")
        for given in value.strip("\"'").split() if key in ("class", "id", "role") else ():
            parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", given).lower())
            words += parts
            other |= name not in FRAME and not NOT_CONTENT_WORDS.isdisjoint(parts) and (NOT_CONTENT_WORDS | JOINED_WORDS).issuperset(parts)
    return name + ("!" if other else "~" * (name == "header")), sorted(set(words))


def _same(a: dict, b: dict) -> bool:
    """Whether two elements can be one: a page's frame by its name, others if they share a word of their names or have none."""
    return a["label"] == b["label"] and (a["label"] in FRAME or a["words"] == b["words"] or any(w in b["words"] for w in a["words"]))


def generalize(node: dict) -> dict:
    """A page's tree as a wrapper of its own: equal neighbours become repeated groups."""
    if "text" in node:
        return {"label": "#", "words": [], "text": node["text"][:200], "size": len(node["text"]), "pages": 1, "nodes": []}
    return {"label": node["label"], "words": node["words"], "pages": 1, "nodes": _fold([generalize(x) for x in node["nodes"]])}


def _fold(nodes: list[dict]) -> list[dict]:
    """Turn runs of one to three nodes that repeat into one repeated copy of each."""
    out: list[dict] = []
    kinds = lambda nodes: [(x["label"], x["words"]) for x in nodes]
    for node in nodes:
        out.append(node)
        for n in range(1, LONGEST_GROUP + 1):
            if len(out) >= 2 * n and kinds(out[-n:]) == kinds(out[-2 * n : -n]):
                again = out[-n:]
                del out[-n:]
                out[-n:] = [_join(a, b, repeated=True) for a, b in zip(out[-n:], again, strict=True)]
                break
    return out


def _join(a: dict, b: dict, repeated: bool = False) -> dict:
    """One node for two of the same label, on one page (``repeated``) or on different ones."""
    node = {"label": a["label"], "words": [w for w in a["words"] if w in b["words"]], "pages": max(a["pages"], b["pages"]) if repeated else a["pages"] + b["pages"], "nodes": merge(a["nodes"], b["nodes"], repeated)}
    if repeated or a.get("repeated") or b.get("repeated"):
        node["repeated"] = True
    if a.get("optional") or b.get("optional"):
        node["optional"] = True
    if a["label"] == "#":
        node |= {"text": a["text"] if a["text"] == b["text"] else None, "size": a["size"] + b["size"]}
    return node


def merge(a: list[dict], b: list[dict], repeated: bool = False) -> list[dict]:
    """Align two sequences of nodes; those without a partner become optional.

    Of their names' words the joined nodes keep those that all pages have. Single nodes that stand between the
    same neighbours are one even if their names differ wholly, as where a class is a category.
    """
    if len(a) == len(b) and all(map(_same, a, b)):
        return [_join(x, y, repeated) for x, y in zip(a, b, strict=True)]
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            common[i][j] = 1 + common[i + 1][j + 1] if _same(a[i], b[j]) else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    only_a: list[dict] = []
    only_b: list[dict] = []

    def settle() -> None:
        if len(only_a) == len(only_b) == 1 and only_a[0]["label"] == only_b[0]["label"]:
            out.append(_join(only_a[0], only_b[0], repeated))
        else:
            out.extend(x | {"optional": True} for x in only_a + only_b)
        only_a.clear()
        only_b.clear()

    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and _same(a[i], b[j]):
            settle()
            out.append(_join(a[i], b[j], repeated))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and common[i + 1][j] >= common[i][j + 1]:
            only_a.append(a[i])
            i += 1
        else:
            only_b.append(b[j])
            j += 1
    settle()
    return _fold(out)


def expression(nodes: list[dict]) -> str:
    """The wrapper as a readable regular expression; ``#`` is a slot for text."""
    parts = []
    for x in nodes:
        inner = json.dumps(x["text"], ensure_ascii=False) if x.get("text") else "#" if x["label"] == "#" else f"<{'.'.join([x['label'], *x['words']])}>{expression(x['nodes'])}</>"
        mark = {(True, True): "*", (True, False): "+", (False, True): "?"}.get((bool(x.get("repeated")), bool(x.get("optional"))), "")
        parts.append(f"({inner}){mark}" if mark else inner)
    return "".join(parts)


def main_element(wrapper: dict) -> tuple[str, list[str]]:
    """Way to the element that holds the article, and the texts in it that every page repeats."""
    article: list[dict] = []

    def size(node: dict, way: tuple = ()) -> int:
        """Text in slots, without what isn't content."""
        if node["label"][-1] in "!~":
            return 0
        own = node["size"] if node["label"] == "#" and not _is_template(node) else 0
        total = own + sum(size(x, (*way, [x["label"], x["words"]])) for x in node["nodes"])
        if node["label"] in ("article", "main") and total:
            article.append(node | {"total": total, "way": way})
        return total

    all_text = size(wrapper)
    node, way = max(article, key=lambda x: (x["label"] == "article", x["total"]), default=None), []
    if node is not None:
        way = list(node["way"])
    else:  # go down while one child holds nearly all of the text
        node = wrapper
        while all_text and (inner := [x for x in node["nodes"] if x["label"] != "#" and not x.get("repeated") and size(x) >= 0.7 * all_text]):
            node = inner[0]
            way.append([node["label"], node["words"]])
    fixed, fixed_size, slot_size = [], 0, 0
    todo = [node]
    while todo:
        x = todo.pop()
        todo += x["nodes"]
        if x["label"] == "#" and _is_template(x) and x["pages"] >= node["pages"]:
            fixed.append(x["text"])
            fixed_size += x["size"]
        elif x["label"] == "#":
            slot_size += x["size"]
    # where most of the text is the same, the pages are copies of one article, not a template around different ones
    return json.dumps(way), sorted(fixed) if fixed_size < slot_size else []


def _is_template(node: dict) -> bool:
    return node["text"] is not None and node["pages"] >= TEMPLATE_PAGES and node["size"] < 200 * node["pages"]


def article_text(page: str, element: str, fixed: list[str]) -> str:
    """Blocks of the page's article, one per line."""
    tree = parse(page)
    found = [tree]
    for label, words in json.loads(element or "[]"):
        found = [x for node in found for x in node["nodes"] if x["label"] == label and set(words) <= set(x["words"])]
    if not found:  # the page is built unlike the others of its host
        found = _named(tree, "article") or _named(tree, "main")
    blocks: list[str] = []

    def read(node: dict, inside: bool) -> None:
        if "text" in node:
            blocks.append(node["text"])
        elif not node["label"].endswith("!") and (inside or not node["label"].endswith("~")):
            for x in node["nodes"]:
                read(x, inside)

    for node in found or [tree]:
        for x in node["nodes"]:
            read(x, node["label"] not in ("page", "html", "body"))
    template = set(fixed)
    return "\n".join(b for b in blocks if b not in template)


def _named(node: dict, label: str) -> list[dict]:
    """The outermost elements of a label."""
    return [node] if node["label"] == label else [found for x in node["nodes"] for found in _named(x, label)]


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per ``host``: its ``wrapper`` as an expression, the article's ``element`` and the ``fixed`` texts in it.

    Every page takes part. Tasks first align the pages of a host that they read,
    so that of a large host only one partial wrapper per task is gathered. Pages
    without a host form one group.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = generalize(parse(page or ""))
                known[host] = _join(known[host], own) if host in known else own
        rows = sorted(known.items())
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in rows], pa.string()), pa.array([json.dumps(w) for _, w in rows], pa.string())], ["host", "tree"])

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        trees = [json.loads(x) for x in sorted(rows["tree"])]
        wrapper = trees[0]
        for tree in trees[1:]:
            wrapper = _join(wrapper, tree)
        element, fixed = main_element(wrapper)
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [expression(wrapper["nodes"])], "element": [element], "fixed": [fixed]})

    partials = pages.select(_host(url_col).alias("host"), F.col(html_col)).mapInArrow(partial, "host string, tree string")
    return materialize(partials.groupBy("host").applyInPandas(whole, "host string, wrapper string, element string, fixed array<string>"))


def extract_articles(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with their html replaced by the main text in ``text_col``.

    Blocks of text come in page order, one per line, with character references
    decoded and white space reduced to single spaces. Menus, headers, footers,
    sidebars, notices, adverts, forms, comments and scripts are left out, and so
    are short texts that all pages of a host have in the article's place. NULL or
    empty html gives an empty text. Repeated rows are treated alike.
    """
    wrappers = infer_wrappers(pages, url_col, html_col).select(F.col("host").alias("__host"), F.col("element").alias("__element"), F.col("fixed").alias("__fixed"))
    rows = pages.withColumn("__host", _host(url_col)).join(wrappers, "__host", "left").drop("__host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (html_col, "__element", "__fixed")]
            texts = [article_text(page or "", element or "", fixed or []) for page, element, fixed in zip(*columns, strict=True)]
            kept = batch.drop_columns([html_col, "__element", "__fixed"] + [text_col] * (text_col in batch.schema.names and text_col != html_col))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())], [*kept.schema.names, text_col])

    schema = pages.drop(html_col, text_col).withColumn(text_col, F.lit("")).schema
    return rows.mapInArrow(extract, schema)


def _host(url_col: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
