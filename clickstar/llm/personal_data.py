"""Personal data in texts, by a skip-chain conditional random field over the tokens that may hold some.

Fixed patterns find what is written in full. The field adds mentions that the patterns miss: tokens with
digits or an at sign are its nodes, tokens in a row are linked, and so are distant ones with the same text.
Tokens that look alike (the same last seven digits, or the same address) are linked to one shared node, which
has the label of the known mention among them. Loopy message passing lets them agree within a document.
Weights are learned from the corpus, with the patterns' finds as labels; what looks like a known mention in
its document but is none counts neither for nor against it. How strongly look-alikes agree is fixed, so that
it does not depend on the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import texts

LABELS = ("other", "email", "ip", "card", "phone")
#: Least probability of a label for a span that no pattern finds.
SURE = 0.9
_ROUNDS = 8
_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
_SHAPES = 4096
_NEXT, _SAME, _ALIKE = _SHAPES, _SHAPES + 1, _SHAPES + 2
#: Log odds against two labels for look-alikes, and the least log weight of a label for what looks like a known mention.
_DISAGREE, _DOUBT = -12.0, -5.0
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_OUTER = re.compile(r"[^0-9A-Za-z+(]*(.*?)[^0-9A-Za-z)]*", re.DOTALL)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find email and IP addresses, card and phone numbers in every text.

    Returns one row per row of ``docs``: the id, ``known`` (spans found by patterns) and ``spans`` (with those
    the field adds, which touch no known one). A span has ``kind``, ``start`` and ``end`` in code points, end
    exclusive; spans are ordered by kind, then start. A null or empty text has none.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    weights = _learned(source)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_spans(t.decode("utf-8", "replace"), weights.value) for t in texts(batch, "text")]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[i]] for f in found], _SPANS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "known", "spans"])

    span = "array<struct<kind:string,start:int,end:int>>"
    return source.mapInArrow(find, f"id long, known {span}, spans {span}").withColumnRenamed("id", id_col)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every piece of personal data in the text replaced by its kind, as ``[EMAIL]``. A null text stays null."""
    weights, at = _learned(docs.select(F.col(text_col).alias("text"))), docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = batch.column(at).to_pylist()
            clean = [None if t is None else _mask(t, _spans(t, weights.value)[1]) for t in plain]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def _learned(source: DataFrame) -> Broadcast:
    """The field's weights from all texts; their number is fixed."""
    counts = source.select("text").mapInArrow(_count, "factor int, a int, b int, n long").groupBy("factor", "a", "b").agg(F.sum("n").alias("n")).toArrow()
    return source.sparkSession.sparkContext.broadcast(_weights(*(counts[c].to_numpy() for c in ("factor", "a", "b", "n"))))


def _spans(text: str, weights: np.ndarray) -> tuple[list[tuple], list[tuple]]:
    """Known spans, and all of them."""
    known = pattern_spans(text)
    return known, sorted(known + _added(text, known, weights), key=lambda s: (LABELS.index(s[0]), s[1]))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, leftmost first and without overlap within a kind."""
    out, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        start = at + _LOCAL.search(text[max(at, sign - 1000) : sign]).start() + max(0, sign - 1000 - at)
        domain = _DOMAIN.match(text, sign + 1)
        if start < sign and domain:
            while start > at and _LOCAL.fullmatch(text[start - 1]):
                start -= 1
            out.append(("email", start, domain.end()))
        at = domain.end() if start < sign and domain else sign + 1
    if re.search("[0-9]", text):
        out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or "0") < 256 for x in m[0].split("."))]
        out += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(re.sub("[^0-9]", "", m[0]))]
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def _is_card(digits: str) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _graph(text: str, base: list[tuple]) -> tuple | None:
    """Tokens with place and shape, labels of them and of the shared nodes after them, links (node, node, factor), and which tokens look like a known mention."""
    if not re.search("[0-9@]", text):
        return None
    places, shapes, labels, links, last, alike = [], [], [], [], {}, {}
    # Spans of each kind, the next one last, so that tokens and spans are walked once.
    known = [[(s, e) for k, s, e in reversed(base) if k == kind] for kind in LABELS]
    before = -2
    for i, m in enumerate(_TOKEN.finditer(text)):
        token = m[0]
        if not re.search("[0-9@]", token):
            continue
        node = len(places)
        digits = re.sub("[^0-9]", "", token)
        a, b = _OUTER.fullmatch(token).span(1)
        places.append((m.start() + a, m.start() + b))
        marks = sum(1 << j for j, c in enumerate("@.-()+:") if c in token[a:b])
        shapes.append(min(len(digits), 31) * 128 + marks)
        label = 0
        for i, spans in enumerate(known):
            while spans and spans[-1][1] <= m.start():
                spans.pop()
            if not label and spans and spans[-1][0] < m.end():
                label = i
        labels.append(label)
        if before == i - 1:
            links.append((node - 1, node, _NEXT))
        look = digits[-7:] if len(digits) >= 7 else token[a:b].lower()
        if len(digits) >= 7 or "@" in look[1:]:
            alike.setdefault(look, []).append(node)
        elif look in last:
            links.append((last[look], node, _SAME))
        last[look], before = node, i
    resembles = np.zeros(len(places), bool)
    for group in alike.values():
        if len(group) > 1:
            label = next((labels[node] for node in group if labels[node]), 0)
            links += [(len(labels), node, _ALIKE) for node in group]
            labels.append(label)
            resembles[group] = label > 0
    return places, np.array(shapes), np.array(labels), np.array(links, int).reshape(-1, 3), resembles


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each shape has each label, and each kind of link each pair of labels."""
    counts = np.zeros((_ALIKE, len(LABELS), len(LABELS)), np.int64)
    for batch in batches:
        for raw in texts(batch, "text"):
            text = raw.decode("utf-8", "replace")
            if graph := _graph(text, pattern_spans(text)):
                _, shapes, labels, links, resembles = graph
                sure = ~resembles | (labels[: shapes.size] > 0)
                np.add.at(counts, (shapes[sure], labels[: shapes.size][sure], 0), 1)
                links = links[links[:, 2] != _ALIKE]
                links = links[sure[links[:, 0]] & sure[links[:, 1]]]
                np.add.at(counts, (links[:, 2], labels[links[:, 0]], labels[links[:, 1]]), 1)
    factor, a, b = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in (factor, a, b)] + [pa.array(counts[factor, a, b])], ["factor", "a", "b", "n"])


def _weights(factor: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log weights: of labels by shape, and of pairs of labels over what their frequencies alone give."""
    counts = np.zeros((_ALIKE + 1, len(LABELS), len(LABELS)))
    counts[factor, a, b] = n
    weights = np.zeros_like(counts)
    single = counts[:_SHAPES, :, 0] + np.array([1, 0.1, 0.1, 0.1, 0.1])
    weights[:_SHAPES, :, 0] = np.log(single / single.sum(axis=1, keepdims=True))
    for link in (_NEXT, _SAME):
        pairs = counts[link] + counts[link].T + 0.5
        share = pairs.sum(axis=1) / pairs.sum()
        weights[link] = np.log(pairs / pairs.sum() / np.outer(share, share))
    weights[_ALIKE] = np.where(np.eye(len(LABELS)), 0, _DISAGREE)
    return weights


def _added(text: str, base: list[tuple], weights: np.ndarray) -> list[tuple]:
    """Spans of tokens outside the known ones whose label message passing is sure of."""
    graph = _graph(text, base)
    if not graph or not (graph[2] > 0).any() or (graph[2] > 0).all():
        return []
    places, shapes, labels, links, resembles = graph
    own = np.zeros((labels.size, len(LABELS)))
    own[: shapes.size] = weights[shapes, :, 0]
    own[: shapes.size][resembles] = np.maximum(own[: shapes.size][resembles], _DOUBT)
    own[labels > 0] = -50
    own[labels > 0, labels[labels > 0]] = 0
    source, target = np.concatenate([links[:, :2], links[:, 1::-1]]).T
    pair, back = weights[np.tile(links[:, 2], 2)], np.roll(np.arange(source.size), len(links))
    sent = np.zeros((source.size, len(LABELS)))
    belief = own
    for _ in range(_ROUNDS):
        sent = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
        sent -= np.logaddexp.reduce(sent, axis=1)[:, None]
        belief = own.copy()
        np.add.at(belief, target, sent)
    belief = np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])
    sure = np.where((labels == 0) & (belief.max(axis=1) >= SURE), belief.argmax(axis=1), 0)[: shapes.size]
    joined = {(u, v) for u, v, kind in links.tolist() if kind == _NEXT}
    out = []
    for node in np.flatnonzero(sure):
        kind, (start, end) = LABELS[sure[node]], places[node]
        if (node - 1, node) in joined and sure[node - 1] == sure[node]:
            out[-1] = (kind, out[-1][1], end)
        else:
            out.append((kind, start, end))
    return out


def _mask(text: str, spans: list[tuple]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
